"""What customers buy together, whether they come back, how many are active, and how much hangs on the best of them.

All figures come from the order lines alone, so customers and products that are
missing from the dimensions count as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.keys import add_running_sums
from ledgerloom.sources import read_table, replace_table

#: Products that one row holds when an order's products are paired.
PART = 64
#: Size of a day's customer summary: two to this power, in bytes.
SKETCH_BITS = 14


def products_bought_together(f: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often they meet than by chance.

    ``orders_both`` counts the orders with both products, ``orders_a`` and ``orders_b``
    those with either. ``lift`` is above 1 for products that attract each other. Repeated lines
    count once; lines without an order number or product are left out.

    An order's products are split into parts of about ``PART`` by a hash, and every pair
    of parts is a row of its own. So an order of thousands of products is spread over
    many tasks, and no row makes more than a few thousand pairs.
    """
    bought = f.where("order_number IS NOT NULL AND product_key IS NOT NULL").select("order_number", "product_key").distinct()
    large = bought.groupBy("order_number").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > PART)
    parts = F.coalesce(F.ceil(F.col("_n") / PART), F.lit(1)).cast("int")
    dealt = bought.join(large, "order_number", "left").select(
        "order_number", "product_key", F.pmod(F.xxhash64("product_key"), parts).cast("int").alias("_part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("_other"))
    first, second = F.least("_part", "_other"), F.greatest("_part", "_other")
    met = dealt.groupBy("order_number", first.alias("_first"), second.alias("_second")).agg(
        F.collect_list(F.when(F.col("_part") <= F.col("_other"), F.col("product_key"))).alias("_left"),
        F.collect_list(F.when(F.col("_part") >= F.col("_other"), F.col("product_key"))).alias("_right"))
    within = F.col("_first") == F.col("_second")
    pairs = met.select(within.alias("_within"), F.explode("_left").alias("_a"), "_right").select(
        "_within", "_a", F.explode("_right").alias("_b")).where("NOT _within OR _a < _b")
    both = pairs.groupBy(F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders_both"))
    alone = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("_orders"))
    orders = bought.select(F.count_distinct("order_number")).scalar()
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.join(alone.toDF("product_a", "orders_a"), "product_a").join(
        alone.toDF("product_b", "orders_b"), "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL),
c AS (SELECT product_key, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, ca.n AS orders_a, cb.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_number) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.product_key = product_a JOIN c cb ON cb.product_key = product_b
"""


def customer_retention(f: DataFrame) -> DataFrame:
    """Per month of first purchase: how many customers buy again in each later month, and for how much.

    ``month_no`` counts calendar months since the first purchase. Lines are reduced to one
    row per customer and month first, so an account with a tenth of all lines is a few
    dozen rows by the time that customers are compared. Lines without date or customer are left out.
    """
    monthly = f.where("order_date IS NOT NULL AND customer_key IS NOT NULL").groupBy(
        "customer_key", F.trunc("order_date", "month").alias("_month")).agg(F.sum("sales_amount").alias("_sales"))
    since = monthly.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_key")))
    months = lambda c: F.year(c) * 12 + F.month(c)
    cohorts = since.groupBy("cohort_month", (months("_month") - months("cohort_month")).alias("month_no")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_sales").alias("sales"))
    # Everybody buys in month 0, and nobody is missing there.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month_no", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "sales")


CUSTOMER_RETENTION_SQL = """
WITH l AS (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m, sales_amount FROM fact_sales
           WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM l GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS month_no, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_key) AS customers, count(DISTINCT customer_key) / any_value(cohort_size) AS retention,
       CAST(sum(sales_amount) AS BIGINT) AS sales
FROM l JOIN c USING (customer_key) JOIN s USING (cohort_month) GROUP BY 1, 2
"""


def daily_customers(f: DataFrame) -> DataFrame:
    """One summary per order date of who bought, from which any range of days can be counted.

    A summary is a HyperLogLog sketch of a few kilobytes at most, whatever the number of
    customers. Counts of merged summaries have a standard error of 0.8 percent.
    """
    return f.where("order_date IS NOT NULL").groupBy("order_date").agg(
        F.hll_sketch_agg("customer_key", F.lit(SKETCH_BITS)).alias("customers"))


def customers_between(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Approximate distinct customers from ``first`` to ``last``, both included, from daily summaries."""
    merged = daily.where(F.col("order_date").between(first, last)).agg(F.hll_union_agg("customers").alias("_all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("double").alias("active_customers"))


def active_customers(daily: DataFrame, lengths: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Approximate distinct customers in the ``days`` up to each order date, from daily summaries.

    Summaries of 2, 4, 8, ... days are merged from two of half the length. Any length is
    covered by two of these that may overlap, since a customer in both counts once. So a year
    costs no more merges per day than a few. The table has one row per calendar day.
    """
    merged = daily.groupBy("order_date").agg(F.hll_union_agg("customers").alias("_1"))
    span = daily.agg(F.min("order_date").alias("_from"), F.max("order_date").alias("_to")).where("_from IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("_from", "_to")).alias("order_date"))
    days = calendar.join(merged, "order_date", "left").withColumn("_sold", F.col("_1").isNotNull())
    order = Window.orderBy("order_date")
    both = lambda a, b: F.coalesce(F.hll_union(a, b), a, b)
    size = 1
    while size * 2 <= max(lengths):
        days = days.withColumn(f"_{size * 2}", both(F.col(f"_{size}"), F.lag(f"_{size}", size).over(order)))
        size *= 2
    counts = []
    for n in lengths:
        half = 1 << (n.bit_length() - 1)
        whole = both(F.col(f"_{half}"), F.lag(f"_{half}", n - half).over(order)) if n > half else F.col(f"_{half}")
        counts.append(F.struct(F.lit(n).alias("days"), F.hll_sketch_estimate(whole).cast("double").alias("active_customers")))
    counted = days.withColumn("_counts", F.array(*counts)).where("_sold")
    return counted.select("order_date", F.explode("_counts").alias("_n")).select(
        F.col("order_date").alias("end_date"), "_n.days", "_n.active_customers")


# --------------------------------------------------------------------------- jobs

def sales_concentration(f: DataFrame) -> DataFrame:
    """Sales of the best 1 to 100 percent of customers and of products, and their share of all sales.

    A customer or product counts if it has a sales amount. ``members`` is the
    percentage of their number, rounded up.

    Members with equal totals become one row before the totals are ranked, so
    that however many spent the same, no task sorts them.
    """
    def totals(kind: str) -> DataFrame:
        key = f"{kind}_key"
        each = f.where(f"{key} IS NOT NULL AND sales_amount IS NOT NULL").groupBy(key).agg(F.sum("sales_amount").alias("_total"))
        return each.groupBy(F.lit(kind).alias("kind"), (-F.col("_total")).alias("_debt")).agg(F.count(F.lit(1)).alias("n"))

    levels = totals("customer").union(totals("product")).withColumn("sales", -F.col("_debt") * F.col("n"))
    ranked = add_running_sums(levels, ["n", "sales"], "kind", "_debt")
    # The percentages whose last member has this total.
    first = F.expr("100 * before_n DIV all_n + 1")
    last = F.expr("100 * (before_n + n) DIV all_n")
    cut = ranked.where(first <= last).withColumn("top_percent", F.explode(F.sequence(first, last)))
    members = F.expr("(top_percent * all_n + 99) DIV 100")
    sales = F.col("before_sales") - (members - F.col("before_n")) * F.col("_debt")
    return cut.select("kind", F.col("top_percent").cast("int"), members.alias("members"), sales.alias("sales"),
                      (sales.cast("double") / F.nullif("all_sales", F.lit(0))).alias("share"))


SALES_CONCENTRATION_SQL = """
WITH t AS (SELECT 'customer' AS kind, customer_key AS k, sum(sales_amount) AS total FROM fact_sales
           WHERE customer_key IS NOT NULL AND sales_amount IS NOT NULL GROUP BY 2
           UNION ALL
           SELECT 'product', product_key, sum(sales_amount) FROM fact_sales
           WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL GROUP BY 2),
r AS (SELECT kind, row_number() OVER best AS members, sum(total) OVER best AS sales,
             count(*) OVER (PARTITION BY kind) AS n, sum(total) OVER (PARTITION BY kind) AS whole
      FROM t WINDOW best AS (PARTITION BY kind ORDER BY total DESC, k ROWS UNBOUNDED PRECEDING))
SELECT kind, CAST(p AS INTEGER) AS top_percent, members, CAST(sales AS BIGINT) AS sales,
       CAST(sales AS DOUBLE) / CAST(nullif(whole, 0) AS DOUBLE) AS share
FROM r, range(1, 101) AS x(p) WHERE members = (p * n + 99) // 100
"""


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(read_table(spark, root, "fact_sales"))


def customer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(read_table(spark, root, "fact_sales"))


def active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries in the table ``sales.daily_customers`` and count week, month and year from it."""
    daily = daily_customers(read_table(spark, root, "fact_sales"))
    return active_customers(replace_table(daily, "sales", "daily_customers"))


def sales_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_concentration(read_table(spark, root, "fact_sales"))
