"""Daily sales next to what is usual, so that outages and exceptional days stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import sum_exact
from ledgerloom.plans.pos import dedupe_lines, line_sales
from ledgerloom.sources import read_table

_PANEL = ["store_location", "product_category"]


def sales_watch(p: DataFrame) -> DataFrame:
    """Sales of each store and product category on every day of business, and the median of that weekday.

    A day of business is one on which any store sold anything. Pairs of store and category that
    sold nothing on it have sales of 0, and such days count in the median too. Lines sent twice
    count once.
    """
    daily = dedupe_lines(p).groupBy(*_PANEL, F.to_date("sold_at").alias("sale_date")).agg(sum_exact(line_sales(), 2).alias("sales"))
    # The days of business are as many as the calendar has, however many lines there are.
    days = p.select(F.sort_array(F.collect_set(F.to_date("sold_at")))).scalar()
    sold = daily.groupBy(*_PANEL).agg(F.map_from_entries(F.collect_list(F.struct("sale_date", "sales"))).alias("_sold"))
    every = sold.select(*_PANEL, "_sold", F.explode(days).alias("sale_date")).select(
        *_PANEL, "sale_date", F.coalesce(F.col("_sold")[F.col("sale_date")], F.lit(0)).cast("decimal(38,2)").alias("sales"))
    weekday = Window.partitionBy(*_PANEL, F.dayofweek("sale_date"))
    return every.withColumn("usual_sales", F.median(F.col("sales").cast("double")).over(weekday))


SALES_WATCH_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) *, CAST(sold_at AS DATE) AS sale_date FROM pos_sales),
s AS (SELECT store_location, product_category, sale_date, sum(quantity * unit_price) AS sales FROM l GROUP BY ALL),
e AS (SELECT * FROM (SELECT DISTINCT store_location, product_category FROM l), (SELECT DISTINCT sale_date FROM l)),
w AS (SELECT e.*, CAST(coalesce(sales, 0) AS DECIMAL(38,2)) AS sales
      FROM e LEFT JOIN s USING (store_location, product_category, sale_date))
SELECT *, median(CAST(sales AS DOUBLE)) OVER (PARTITION BY store_location, product_category, dayofweek(sale_date)) AS usual_sales
FROM w
"""


def sales_watch_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_watch(read_table(spark, root, "pos_sales"))
