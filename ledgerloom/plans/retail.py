"""Retail order-book dashboard over ``retail_orders``: trends, regions, customers, pivots.

Lines are unique by (order_id, line_no), so figures sum lines directly.
Customers are identified by ``customer_id``; names can repeat across ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import scaled_decimal, sum_exact
from ledgerloom.operators.analytics import apply_slicers, pivot_sum, share_of_total, top_k
from ledgerloom.sources import read_table

#: Order years shown as columns of the category pivot.
PIVOT_YEARS = (2020, 2021, 2022, 2023, 2024)


def _sales():
    return sum_exact("sales", 2).alias("sales")


def sales_by_product(r: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """Sales per product within its category, optionally only for chosen categories."""
    return (apply_slicers(r, {"category": categories})
            .groupBy("category", "product_name").agg(_sales()))


SALES_BY_PRODUCT_SQL = """
SELECT category, product_name, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM retail_orders GROUP BY 1, 2
"""


TECHNOLOGY_SALES_BY_PRODUCT_SQL = """
SELECT category, product_name, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM retail_orders WHERE category IN ('Technology') GROUP BY 1, 2
"""


def sales_by_year(r: DataFrame) -> DataFrame:
    """Yearly sales trend."""
    return r.groupBy(F.year("order_date").alias("year")).agg(_sales())


RETAIL_SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM retail_orders GROUP BY 1
"""


def sales_by_state(r: DataFrame) -> DataFrame:
    """Sales per state and each state's share of all sales."""
    per = r.groupBy("state").agg(_sales())
    return per.withColumn("share", share_of_total("sales"))


SALES_BY_STATE_SQL = """
WITH s AS (SELECT state, CAST(sum(sales) AS DECIMAL(38,2)) AS sales FROM retail_orders GROUP BY 1)
SELECT state, sales, CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) AS share FROM s
"""


def customers_by_year(r: DataFrame) -> DataFrame:
    """Distinct buying customers (by id) per year."""
    return r.groupBy(F.year("order_date").alias("year")).agg(
        F.count_distinct("customer_id").alias("customers"))


CUSTOMERS_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM retail_orders GROUP BY 1
"""


def top_customers_by_profit(r: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most profitable customers by id; ties broken by id.

    Customers whose profit is unknown on every line never qualify; a
    customer with several names is shown under the smallest.
    """
    per = (r.groupBy("customer_id")
           .agg(F.min("customer_name").alias("customer_name"),
                sum_exact("profit", 2).alias("profit"))
           .where(F.col("profit").isNotNull()))
    return top_k(per, [F.col("profit").desc(), F.col("customer_id").asc()], k)


TOP_CUSTOMERS_BY_PROFIT_SQL = """
SELECT customer_id, min(customer_name) AS customer_name,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit
FROM retail_orders GROUP BY 1 HAVING sum(profit) IS NOT NULL
ORDER BY profit DESC, customer_id ASC LIMIT 5
"""


def monthly_sales(r: DataFrame) -> DataFrame:
    """Monthly sales trend."""
    return r.groupBy(F.year("order_date").alias("year"),
                     F.month("order_date").alias("month")).agg(_sales())


MONTHLY_RETAIL_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM retail_orders GROUP BY 1, 2
"""


def category_year_pivot(r: DataFrame, years: Sequence[int] = PIVOT_YEARS) -> DataFrame:
    """Sales with categories as rows and order years as ``sales_YYYY`` columns.

    Every category with lines gets a row; a year without lines is NULL.
    """
    # Cents are summed as bigint and turned back into decimals once per cell.
    cents = (F.col("sales") * 100).cast("bigint")
    out = pivot_sum(r, ["category"], F.year("order_date"), list(years), cents, name="sales_{}")
    return out.select("category", *[scaled_decimal(F.col(f"sales_{y}"), 2).alias(f"sales_{y}")
                                     for y in years])


CATEGORY_YEAR_PIVOT_SQL = "SELECT category, " + ", ".join(
    f"CAST(sum(sales) FILTER (WHERE year(order_date) = {y}) AS DECIMAL(38,2)) AS sales_{y}"
    for y in PIVOT_YEARS) + " FROM retail_orders GROUP BY 1"


def profit_by_category_state(r: DataFrame, years: Sequence[int] = (),
                             categories: Sequence[str] = ()) -> DataFrame:
    """Sales, profit and distinct orders per (category, state) under year and category slicers."""
    sliced = apply_slicers(r, {"year": years, "category": categories},
                           {"year": F.year("order_date")})
    return sliced.groupBy("category", "state").agg(
        _sales(), sum_exact("profit", 2).alias("profit"),
        F.count_distinct("order_id").alias("orders"))


RETAIL_PROFIT_BY_CATEGORY_STATE_SQL = """
SELECT category, state, CAST(sum(sales) AS DECIMAL(38,2)) AS sales,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM retail_orders GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- jobs

def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_orders")


def sales_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_product(_orders(spark, root))


def technology_sales_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Product sales under the category slicer set to Technology."""
    return sales_by_product(_orders(spark, root), ["Technology"])


def retail_sales_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_year(_orders(spark, root))


def sales_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_state(_orders(spark, root))


def customers_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_year(_orders(spark, root))


def top_customers_by_profit_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_profit(_orders(spark, root), 5)


def monthly_retail_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales(_orders(spark, root))


def category_year_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return category_year_pivot(_orders(spark, root))


def retail_profit_by_category_state_job(spark: SparkSession, root: str) -> DataFrame:
    return profit_by_category_state(_orders(spark, root))
