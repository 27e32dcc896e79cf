"""Coffee-shop till dashboard over ``pos_sales``.

Tills resend some lines; rows equal in ``line_id`` are copies, so every
figure is computed over lines deduplicated by ``line_id``. The deduplication
is a hash aggregate that combines copies map-side before its shuffle. A
line's sales are ``quantity * unit_price`` in exact decimals, and footfall
counts distinct transactions (one transaction is one customer visit).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import half_up_ratio, half_up_units, scaled_decimal, sum_exact
from ledgerloom.operators.analytics import apply_slicers, share_of_total, top_k
from ledgerloom.sources import read_table, replace_table

#: English weekday names, Sunday (1) to Saturday (7).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_LINE_SALES = "quantity * unit_price"


def line_sales():
    """A line's sales, exact: quantity times unit price."""
    return F.col("quantity") * F.col("unit_price")


def dedupe_lines(p: DataFrame) -> DataFrame:
    """One row per ``line_id`` (rows with the same ``line_id`` are copies)."""
    return p.dropDuplicates(["line_id"])


def stage_lines(p: DataFrame) -> DataFrame:
    """Deduplicated lines with their sale date, hour of day and exact sales; late lines kept."""
    return dedupe_lines(p).select(
        *p.columns, F.to_date("sold_at").alias("sale_date"),
        F.hour("sold_at").alias("sale_hour"),
        line_sales().cast("decimal(19,2)").alias("sales"))


STAGE_POS_SALES_SQL = f"""
SELECT DISTINCT ON (line_id) *, CAST(sold_at AS DATE) AS sale_date,
       CAST(hour(sold_at) AS INTEGER) AS sale_hour, CAST({_LINE_SALES} AS DECIMAL(19,2)) AS sales
FROM pos_sales
"""


def _total_sales():
    return sum_exact(line_sales(), 2)


def kpis(lines: DataFrame) -> DataFrame:
    """Total sales, footfall, average bill and average items per visit, over deduplicated lines.

    Averages are rounded once, half-up, to 2 places; NULL when there are no visits.
    """
    agg = lines.agg(_total_sales().alias("total_sales"),
                    F.count_distinct("transaction_id").alias("footfall"),
                    F.sum("quantity").alias("_items"))
    return agg.select(
        "total_sales", "footfall",
        scaled_decimal(half_up_units(F.col("total_sales") * 100, F.col("footfall"), 0), 2)
        .cast("decimal(38,2)").alias("avg_bill"),
        half_up_ratio(F.col("_items"), F.col("footfall"), 2).cast("decimal(38,2)").alias("avg_items"))


def _kpi_sql(where: str = "") -> str:
    return f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM pos_sales {where}),
a AS (SELECT CAST(sum({_LINE_SALES}) AS DECIMAL(38,2)) AS total_sales,
             CAST(count(DISTINCT transaction_id) AS BIGINT) AS footfall, sum(quantity) AS items
      FROM l)
SELECT total_sales, footfall,
  CASE WHEN footfall > 0 THEN CAST(CAST((2 * CAST(total_sales * 100 AS HUGEINT) + footfall)
       // (2 * footfall) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_bill,
  CASE WHEN footfall > 0 THEN CAST(CAST((2 * CAST(items * 100 AS HUGEINT) + footfall)
       // (2 * footfall) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_items
FROM a
"""


POS_KPIS_SQL = _kpi_sql()


def quantity_by_hour(lines: DataFrame) -> DataFrame:
    """Units sold per hour of the day, all days and stores pooled."""
    return lines.groupBy(F.hour("sold_at").alias("sale_hour")).agg(
        F.sum("quantity").cast("bigint").alias("quantity"))


QUANTITY_BY_HOUR_SQL = """
SELECT CAST(hour(sold_at) AS INTEGER) AS sale_hour, CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT DISTINCT ON (line_id) * FROM pos_sales) GROUP BY 1
"""


def category_mix(lines: DataFrame) -> DataFrame:
    """Sales per product category and each category's share of all sales."""
    per = lines.groupBy("product_category").agg(_total_sales().alias("sales"))
    return per.withColumn("share", share_of_total("sales"))


CATEGORY_MIX_SQL = f"""
WITH c AS (SELECT product_category, CAST(sum({_LINE_SALES}) AS DECIMAL(38,2)) AS sales
           FROM (SELECT DISTINCT ON (line_id) * FROM pos_sales) GROUP BY 1)
SELECT product_category, sales, CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) AS share
FROM c
"""


def size_mix(lines: DataFrame) -> DataFrame:
    """Ordered lines per portion size (NULL is its own row) and each size's share."""
    per = lines.groupBy("size").agg(F.count(F.lit(1)).alias("orders"))
    return per.withColumn("share", share_of_total("orders"))


SIZE_MIX_SQL = """
WITH c AS (SELECT size, count(*) AS orders FROM (SELECT DISTINCT ON (line_id) * FROM pos_sales)
           GROUP BY 1)
SELECT size, CAST(orders AS BIGINT) AS orders,
       CAST(orders AS DOUBLE) / CAST(sum(orders) OVER () AS DOUBLE) AS share FROM c
"""


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by sales, ties broken by name."""
    per = lines.groupBy("product_name").agg(_total_sales().alias("sales"))
    return top_k(per, [F.col("sales").desc(), F.col("product_name").asc()], k)


TOP_POS_PRODUCTS_SQL = f"""
SELECT product_name, CAST(sum({_LINE_SALES}) AS DECIMAL(38,2)) AS sales
FROM (SELECT DISTINCT ON (line_id) * FROM pos_sales) GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 5
"""


def store_performance(lines: DataFrame) -> DataFrame:
    """Footfall and sales per store."""
    return lines.groupBy("store_location").agg(
        F.count_distinct("transaction_id").alias("footfall"), _total_sales().alias("sales"))


STORE_PERFORMANCE_SQL = f"""
SELECT store_location, CAST(count(DISTINCT transaction_id) AS BIGINT) AS footfall,
       CAST(sum({_LINE_SALES}) AS DECIMAL(38,2)) AS sales
FROM (SELECT DISTINCT ON (line_id) * FROM pos_sales) GROUP BY 1
"""


def orders_by_weekday(lines: DataFrame) -> DataFrame:
    """Visits per weekday, Sunday (1) to Saturday (7); a visit's day is that of its first line."""
    visits = lines.groupBy("transaction_id").agg(F.min("sold_at").alias("_first"))
    day = F.dayofweek("_first")
    per = visits.groupBy(day.alias("weekday_no")).agg(F.count(F.lit(1)).alias("orders"))
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return per.select("weekday_no", F.element_at(names, F.col("weekday_no")).alias("weekday"),
                      F.col("weekday_no").isin(1, 7).alias("is_weekend"), "orders")


ORDERS_BY_WEEKDAY_SQL = """
WITH v AS (SELECT transaction_id, CAST(dayofweek(min(sold_at)) + 1 AS INTEGER) AS weekday_no
           FROM (SELECT DISTINCT ON (line_id) * FROM pos_sales) GROUP BY 1)
SELECT weekday_no,
  ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][weekday_no] AS weekday,
  weekday_no IN (1, 7) AS is_weekend, CAST(count(*) AS BIGINT) AS orders
FROM v GROUP BY 1
"""


def orders_by_period(lines: DataFrame, grain: str = "day") -> DataFrame:
    """Visits and sales per day (``grain='day'``) or per month (first day of the month)."""
    if grain == "day":
        period = F.to_date("sold_at")
    elif grain == "month":
        period = F.trunc(F.to_date("sold_at"), "month")
    else:
        raise ValueError("grain must be 'day' or 'month'")
    return lines.groupBy(period.alias("period")).agg(
        F.count_distinct("transaction_id").alias("orders"), _total_sales().alias("sales"))


def _period_sql(grain: str) -> str:
    period = "CAST(sold_at AS DATE)" if grain == "day" else "CAST(date_trunc('month', sold_at) AS DATE)"
    return f"""
SELECT {period} AS period, CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
       CAST(sum({_LINE_SALES}) AS DECIMAL(38,2)) AS sales
FROM (SELECT DISTINCT ON (line_id) * FROM pos_sales) GROUP BY 1
"""


ORDERS_BY_PERIOD_SQL = _period_sql("day")
ORDERS_BY_MONTH_SQL = _period_sql("month")


def sliced_kpis(p: DataFrame, months: Sequence[int] = (), weekdays: Sequence[int] = (),
                stores: Sequence[str] = (), categories: Sequence[str] = (),
                days: Sequence[date] = ()) -> DataFrame:
    """The headline figures under dashboard slicers; an empty list means all.

    Store and category filters reach the Parquet scan; months, weekdays and
    calendar days are taken from ``sold_at``. Lines are deduplicated after filtering, which
    is safe because copies pass or fail together.
    """
    derived = {"month": F.month("sold_at"), "weekday": F.dayofweek("sold_at"),
               "day": F.to_date("sold_at")}
    sliced = apply_slicers(p, {"month": months, "weekday": weekdays, "store_location": stores,
                               "product_category": categories, "day": days}, derived)
    return kpis(dedupe_lines(sliced))


POS_SLICED_KPIS_SQL = _kpi_sql("WHERE month(sold_at) IN (3, 4) AND store_location IN ('Harbor Point') "
                               "AND product_category IN ('Coffee', 'Tea')")
POS_WEEKEND_KPIS_SQL = _kpi_sql("WHERE CAST(sold_at AS DATE) IN (DATE '2023-03-04', DATE '2023-03-05')")


# --------------------------------------------------------------------------- jobs

def _lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The deduplicated lines, or only the named columns of them.

    Copies are equal in every column, so with few columns ``distinct`` finds them by
    hashing, where carrying text columns along a key would sort all lines.
    """
    lines = read_table(spark, root, "pos_sales")
    return lines.select("line_id", *columns).distinct() if columns else dedupe_lines(lines)


def stage_pos_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage deduplicated till lines into the replaced table ``pos.sales_lines``.

    The table is partitioned by ``sale_date``, so dashboard slices by day or
    month read only their folders. Lines are first range-partitioned on
    (sale_date, line_id): each task then writes a contiguous run of days, so
    the file count stays near tasks plus days, and a busy day still spreads
    over several tasks.
    """
    lines = stage_lines(read_table(spark, root, "pos_sales"))
    ordered = lines.repartitionByRange(F.col("sale_date"), F.col("line_id"))
    return replace_table(ordered, "pos", "sales_lines", partition_by=["sale_date"])


def pos_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis(_lines(spark, root))


def quantity_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return quantity_by_hour(_lines(spark, root))


def category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return category_mix(_lines(spark, root, "product_category", "quantity", "unit_price"))


def size_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return size_mix(_lines(spark, root, "size"))


def top_pos_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_lines(spark, root, "product_name", "quantity", "unit_price"), 5)


def store_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return store_performance(_lines(spark, root, "store_location", "transaction_id", "quantity", "unit_price"))


def orders_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_weekday(_lines(spark, root))


def orders_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_period(_lines(spark, root), "day")


def orders_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_period(_lines(spark, root), "month")


def pos_weekend_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures of the first weekend in March 2023."""
    return sliced_kpis(read_table(spark, root, "pos_sales"), days=(date(2023, 3, 4), date(2023, 3, 5)))


def pos_sliced_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return sliced_kpis(read_table(spark, root, "pos_sales"), months=(3, 4),
                       stores=("Harbor Point",), categories=("Coffee", "Tea"))
