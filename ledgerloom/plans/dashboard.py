"""All panels of the till dashboard in one table, for all time, every month and every day.

The dashboard's day and month slicers then only pick rows of this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import scaled_decimal
from ledgerloom.plans.pos import line_sales
from ledgerloom.sources import read_table, replace_table

#: The columns that panels break the figures down by.
_ITEMS = {"category": "product_category", "size": "size", "product": "product_name", "store": "store_location"}
#: Lines that one task breaks down at most, on average; each of them gives a row per panel.
_TASK_LINES = 100_000


def dashboard(p: DataFrame) -> DataFrame:
    """Visits, units and sales per ``period``, ``panel`` and ``item``.

    Periods are ``all``, months (``2023-05``) and days (``2023-05-07``). Panels are ``total``
    (no item), ``hour`` (0 to 23), ``weekday`` (1 Sunday to 7), ``category``, ``size``, ``product``
    and ``store``. ``footfall`` counts distinct transactions, ``quantity`` and ``sales`` add up to
    those of ``total`` in every panel. Lines sent twice count once.

    The lines are shuffled once, by transaction, to as many tasks as keep the share of each
    small, since nearly every row of a panel is a group of its own. A transaction is reduced to
    one row per panel, item and day, which is marked if it is the transaction's first in its
    month or at all. Sums of these marks are the distinct visits of every period, so months and
    all time are added up from the days.
    """
    tasks = p.count() // _TASK_LINES + 1
    lines = p.select("line_id", "transaction_id", "sold_at", "quantity", (line_sales() * 100).cast("long").alias("_cents"),
                     *_ITEMS.values()).repartition(tasks, "transaction_id").distinct()
    item = lambda panel, value: F.struct(F.lit(panel).alias("panel"), value.cast("string").alias("item"))
    panels = F.array(item("total", F.lit(None)), item("hour", F.hour("sold_at")), item("weekday", F.dayofweek("sold_at")),
                     *[item(panel, F.col(column)) for panel, column in _ITEMS.items()])
    visits = lines.select("transaction_id", F.to_date("sold_at").alias("_day"), "quantity", "_cents", F.explode(panels).alias("_p")).select(
        "transaction_id", "_day", "quantity", "_cents", "_p.*").groupBy("transaction_id", "panel", "item", "_day").agg(
        F.sum("quantity").alias("quantity"), F.sum("_cents").alias("_cents"))
    before = F.lag("_day").over(Window.partitionBy("transaction_id", "panel", "item").orderBy("_day"))
    marked = visits.withColumn("_before", before)
    month = lambda c: F.trunc(c, "month")
    days = marked.groupBy("panel", "item", "_day").agg(
        F.count("transaction_id").alias("_in_day"),
        F.count(F.when(F.col("_before").isNull() | (month("_before") < month("_day")), F.col("transaction_id"))).alias("_in_month"),
        F.count(F.when(F.col("_before").isNull(), F.col("transaction_id"))).alias("_ever"),
        F.sum("quantity").alias("quantity"), F.sum("_cents").alias("_cents"))
    period = lambda name, footfall: F.struct(name.alias("period"), F.col(footfall).alias("footfall"))
    periods = F.array(period(F.date_format("_day", "yyyy-MM-dd"), "_in_day"), period(F.date_format("_day", "yyyy-MM"), "_in_month"),
                      period(F.lit("all"), "_ever"))
    return days.select("panel", "item", "quantity", "_cents", F.explode(periods).alias("_q")).groupBy("_q.period", "panel", "item").agg(
        F.sum("_q.footfall").alias("footfall"), F.sum("quantity").alias("quantity"),
        scaled_decimal(F.sum("_cents"), 2).alias("sales"))


POS_DASHBOARD_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM pos_sales),
p AS (SELECT *, unnest(['all', strftime(sold_at, '%Y-%m'), strftime(sold_at, '%Y-%m-%d')]) AS period FROM l),
i AS (SELECT *, unnest(['total', 'hour', 'weekday', 'category', 'size', 'product', 'store']) AS panel,
             unnest([NULL, CAST(hour(sold_at) AS VARCHAR), CAST(dayofweek(sold_at) + 1 AS VARCHAR), product_category, size,
                     product_name, store_location]) AS item FROM p)
SELECT period, panel, item, count(DISTINCT transaction_id) AS footfall, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS sales
FROM i GROUP BY 1, 2, 3
"""


def pos_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the panels to the table ``pos.dashboard``, which the dashboard reads."""
    return replace_table(dashboard(read_table(spark, root, "pos_sales")), "pos", "dashboard")
