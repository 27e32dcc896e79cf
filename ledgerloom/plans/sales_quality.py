"""Prepare the order lines for analysis: each line once, unusable ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import spread_join
from ledgerloom.sources import read_table, replace_tables, stage

FLAGS = ("no_date", "unknown_customer", "unknown_product")


def checked_sales(f: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct order line with its number of ``copies`` and three flags that are never NULL.

    ``no_date`` marks lines without order date, ``unknown_customer`` and ``unknown_product`` those
    whose key is NULL or missing from its dimension. Reports silently drop such lines. A key
    that a dimension holds several times does not repeat a line.
    """
    known = lambda dimension, key: dimension.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    lines = f.groupBy(*f.columns).agg(F.count(F.lit(1)).alias("copies"))
    lines = lines.withColumn("no_date", F.col("order_date").isNull())
    lines = lines.join(known(products, "product_key"), "product_key", "left").withColumn(FLAGS[2], F.col("_known").isNull()).drop("_known")
    # Spark judges the customers by their compressed file and would broadcast more keys than the driver can hold.
    lines = spread_join(lines, known(customers, "customer_key").hint("merge"), "customer_key").withColumn(
        FLAGS[1], F.col("_known").isNull())
    return lines.select(*f.columns, "copies", *FLAGS)


CLEAN_SALES_SQL = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       count(*) AS copies, order_date IS NULL AS no_date,
       customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL) AS unknown_customer,
       product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL) AS unknown_product
FROM fact_sales GROUP BY ALL
"""


def load_clean_sales(f: DataFrame, customers: DataFrame, products: DataFrame, namespace: str = "sales") -> DataFrame:
    """Replace the tables ``clean_lines`` and ``quarantined_lines`` as one load; returns the rows of both.

    Lines without any flag are clean. The lines are computed once and written to a staged
    table, from which both tables are made, so a failure leaves the earlier tables as they were.
    """
    spark = f.sparkSession
    checked = stage(checked_sales(f, customers, products), "checked_sales")
    flagged = F.col(FLAGS[0]) | F.col(FLAGS[1]) | F.col(FLAGS[2])
    tables = {"clean_lines": checked.where(~flagged), "quarantined_lines": checked.where(flagged)}
    replace_tables(spark, namespace, tables)
    clean, quarantined = (spark.table(f"`{namespace}`.`{name}`") for name in tables)
    return clean.unionByName(quarantined)


def clean_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return load_clean_sales(*(read_table(spark, root, t) for t in ("fact_sales", "dim_customers", "dim_products")))
