"""Sales reporting over the star schema: fact_sales with customer and product dimensions.

Design notes for large fact tables:

* Order lines are aggregated to one row per customer or product *before* the
  join with a dimension. A dimension key that appears on several rows
  multiplies its facts, exactly as a row-level join would, so the
  multiplicity is carried as a count. The billions of fact rows are then
  reduced map-side, which also absorbs a customer that holds a large share
  of all lines, and the join only sees one row per key on each side.
* Windows over the whole table (running totals, overall sums) only run on
  monthly or category aggregates, whose size does not grow with the data.
* Report figures are exact: averages and percentages are rounded once,
  half away from zero, from integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import (completed_months, concat_skip_null, floor_div, half_up_ratio,
                                  half_up_units)
from ledgerloom.operators.analytics import running_total
from ledgerloom.operators.cleaning import conform_schema
from ledgerloom.plans import _sql
from ledgerloom.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from ledgerloom.sources import create_tables, load_csv, publish_view, read_table, replace_tables

#: Date the reports are computed as of when the caller does not pin one.
AS_OF = dt.date(2025, 7, 1)


def _as_of(as_of: "dt.date | str | None") -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("order_date").isNotNull())


# --------------------------------------------------------------------------- monthly trends

def sales_by_month(sales: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per month of the year, all years pooled.

    Undated lines are dropped; repeated lines count each time.
    """
    return (_dated(sales)
            .groupBy(F.month("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


SALES_BY_MONTH_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1
"""


def approx_customers_by_month(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Lines and an estimate of distinct buying customers per calendar month.

    The estimate comes from a HyperLogLog sketch of 2 ** ``lg_k`` registers, which
    keeps its standard error below 1%: it is merged map-side and never ships customer keys through the
    shuffle, so it stays cheap however many lines a month holds.
    """
    return (_dated(sales)
            .groupBy(F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)).cast("double")
                 .alias("approx_customers")))


def running_sales(sales: DataFrame, order: str = "total") -> DataFrame:
    """Monthly sales, a running total and the cumulative mean of monthly mean prices.

    ``order='total'`` accumulates months in order of their own total (months
    with equal totals share one value; NULL totals last), the report's default
    definition; ``order='time'`` accumulates in calendar
    order. ``moving_average_price`` is the plain mean of the monthly mean
    prices so far in calendar order, rounded once to 2 places: each monthly
    mean is carried exactly to 18 places as an integer count of units.
    """
    monthly = (_dated(sales)
               .groupBy(F.year("order_date").alias("order_year"),
                        F.month("order_date").alias("order_month"))
               .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"),
                    F.sum("price").alias("_price_sum"), F.count("price").alias("_price_n")))
    mean_units = half_up_units(F.col("_price_sum"), F.col("_price_n"), 18)
    calendar = Window.orderBy("order_year", "order_month")
    if order == "total":
        run_order = [F.col("total_sales").asc_nulls_last()]
    elif order == "time":
        run_order = [F.col("order_year"), F.col("order_month")]
    else:
        raise ValueError("order must be 'total' or 'time'")
    withmean = monthly.withColumn("_mean_units", mean_units)
    # A mean may be short by half a unit; one unit a month keeps exact ties from rounding down.
    total, months = F.sum("_mean_units").over(calendar), F.count("_mean_units").over(calendar)
    total = total + F.when(total < 0, -months).otherwise(months)
    moving = half_up_ratio(total.cast("decimal(38,0)"),
                           F.count("_mean_units").over(calendar).cast("decimal(38,0)")
                           * F.lit(10 ** 18).cast("decimal(38,0)"), 2)
    return withmean.select(
        "order_year", "order_month", "total_sales",
        running_total("total_sales", run_order).cast("bigint").alias("running_total_sales"),
        moving.alias("moving_average_price"))


def _running_sales_sql(order: str) -> str:
    run_order = "total_sales ASC NULLS LAST" if order == "total" else "order_year, order_month"
    cal = "ORDER BY order_year, order_month"
    return f"""
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         sum(price) AS ps, count(price) AS pc
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
x AS (SELECT *, {_sql.half_up_units('ps', 'NULLIF(pc, 0)', 18)} AS mu FROM m)
SELECT order_year, order_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY {run_order}) AS BIGINT) AS running_total_sales,
       {_sql.half_up(f'(sum(mu) OVER ({cal}) + CASE WHEN sum(mu) OVER ({cal}) < 0 THEN -1 ELSE 1 END * count(mu) OVER ({cal}))', f'CAST(count(mu) OVER ({cal}) AS HUGEINT) * 1000000000000000000')}
         AS moving_average_price
FROM x
"""


RUNNING_SALES_SQL = _running_sales_sql("total")
RUNNING_SALES_BY_TIME_SQL = _running_sales_sql("time")


# --------------------------------------------------------------------------- products

def _yearly_sales_per_name(sales: DataFrame, products: DataFrame) -> DataFrame:
    per_key = (_dated(sales)
               .groupBy("product_key", F.year("order_date").alias("order_year"))
               .agg(F.sum("sales_amount").alias("_sales")))
    joined = per_key.join(products.select("product_key", "product_name"), "product_key")
    return joined.groupBy("order_year", "product_name").agg(
        F.sum("_sales").cast("bigint").alias("current_sales"))


def yearly_product_performance(sales: DataFrame, products: DataFrame,
                               consecutive: bool = False) -> DataFrame:
    """Yearly sales per product name against the name's mean year and previous year.

    Products sharing a name are merged. ``py_sales`` is the previous year that
    has sales (NULL for the first); with ``consecutive`` it is exactly the
    calendar year before, NULL after a gap. Both windows share one
    partitioning by product name, so the yearly rows are shuffled once.
    """
    yearly = _yearly_sales_per_name(sales, products)
    whole = Window.partitionBy("product_name")
    by_year = Window.partitionBy("product_name").orderBy("order_year")
    cs = F.col("current_sales")
    avg = half_up_ratio(F.sum(cs).over(whole), F.count(cs).over(whole), 2)
    prev = F.lag(cs).over(by_year)
    if consecutive:
        prev = F.when(F.lag("order_year").over(by_year) == F.col("order_year") - 1, prev)
    out = yearly.select("order_year", "product_name", "current_sales",
                        avg.alias("average_sales"), prev.cast("bigint").alias("py_sales"))
    diff_avg = (F.col("current_sales").cast("decimal(38,2)") - F.col("average_sales")) \
        .cast("decimal(38,2)")
    diff_py = (F.col("current_sales") - F.col("py_sales")).cast("bigint")
    return out.select(
        "order_year", "product_name", "current_sales", "average_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg")
        .alias("avg_change"),
        "py_sales", diff_py.alias("diff_py"),
        F.when(diff_py > 0, "Increased").when(diff_py < 0, "Decreased").otherwise("No Change")
        .alias("change_in_sales"))


def _yearly_sql(consecutive: bool) -> str:
    prev = "lag(current_sales) OVER w"
    if consecutive:
        prev = f"CASE WHEN lag(order_year) OVER w = order_year - 1 THEN {prev} END"
    return f"""
WITH y AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
a AS (
  SELECT order_year, product_name, current_sales,
    {_sql.half_up('sum(current_sales) OVER (PARTITION BY product_name)',
                  'count(current_sales) OVER (PARTITION BY product_name)')} AS average_sales,
    CAST({prev} AS BIGINT) AS py_sales
  FROM y WINDOW w AS (PARTITION BY product_name ORDER BY order_year))
SELECT order_year, product_name, current_sales, average_sales,
  CAST(CAST(current_sales AS DECIMAL(38,2)) - average_sales AS DECIMAL(38,2)) AS diff_avg,
  CASE WHEN current_sales - average_sales > 0 THEN 'Above Avg'
       WHEN current_sales - average_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
  py_sales, CAST(current_sales - py_sales AS BIGINT) AS diff_py,
  CASE WHEN current_sales - py_sales > 0 THEN 'Increased'
       WHEN current_sales - py_sales < 0 THEN 'Decreased' ELSE 'No Change' END AS change_in_sales
FROM a
"""


YEARLY_PRODUCT_PERFORMANCE_SQL = _yearly_sql(False)
YEARLY_PRODUCT_PERFORMANCE_CONSECUTIVE_SQL = _yearly_sql(True)


def category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales, the overall total and its share as text such as ``12.50 %``.

    All lines count, dated or not; a NULL category is its own row and a NULL
    share is written ``' %'``.
    """
    per_key = sales.groupBy("product_key").agg(F.sum("sales_amount").alias("_sales"))
    joined = per_key.join(products.select("product_key", "category"), "product_key")
    cats = joined.groupBy("category").agg(F.sum("_sales").cast("bigint").alias("total_sales"))
    overall = F.sum("total_sales").over(Window.partitionBy()).cast("bigint")
    withall = cats.withColumn("overall_sales", overall)
    pct = half_up_ratio(F.col("total_sales") * 100, F.col("overall_sales"), 2)
    return withall.select("category", "total_sales", "overall_sales",
                          F.concat_ws("", pct.cast("string"), F.lit(" %"))
                          .alias("percentage_of_total"))


CATEGORY_SHARE_SQL = f"""
WITH c AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1),
o AS (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM c)
SELECT category, total_sales, overall_sales,
  coalesce(CAST({_sql.half_up('total_sales * 100', 'overall_sales')} AS VARCHAR), '') || ' %'
    AS percentage_of_total
FROM o
"""


def cost_segments(products: DataFrame, bounds: tuple[int, int, int] = (100, 500, 1000)) -> DataFrame:
    """Count products per cost band; a NULL cost falls in the top band."""
    low, mid, high = bounds
    cost = F.col("cost")
    band = (F.when(cost < low, f"Below {low}")
            .when(cost.between(low, mid), f"{low}-{mid}")
            .when(cost <= high, f"{mid}-{high}")
            .otherwise(f"Above {high}"))
    return products.groupBy(band.alias("cost_range")).agg(
        F.count("product_key").alias("total_products"))


COST_SEGMENTS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       CAST(count(product_key) AS BIGINT) AS total_products
FROM dim_products GROUP BY 1
"""


def _with_distinct_orders(dated: DataFrame, key: str) -> DataFrame:
    """Per-``key`` line aggregates plus ``_dorders``, the number of distinct non-NULL orders.

    The lines are first reduced to one row per (key, order), mostly map-side,
    and then to one row per key, which counts the orders; this avoids the
    Expand that a second distinct count in the same aggregate would need.
    """
    per_order = dated.groupBy(key, "order_number").agg(
        F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q"),
        F.count("order_number").alias("_o"), F.count("product_key").alias("_p"),
        F.min("order_date").alias("_f"), F.max("order_date").alias("_l"))
    rollup = {"_sales": F.sum("_s"), "_qty": F.sum("_q"), "_orders": F.sum("_o"),
              "_products": F.sum("_p"), "_first": F.min("_f"), "_last": F.max("_l")}
    return per_order.groupBy(key).agg(*[v.alias(n) for n, v in rollup.items()],
                                      F.count("order_number").alias("_dorders"))


# --------------------------------------------------------------------------- customers

def _segment(lifespan: Column, spending: Column, min_months: int, spend: int,
             inclusive: bool) -> Column:
    regular = spending <= spend if inclusive else spending < spend
    return (F.when((lifespan >= min_months) & (spending > spend), "VIP")
            .when((lifespan >= min_months) & regular, "Regular")
            .otherwise("New"))


def customer_segments(sales: DataFrame, customers: DataFrame, min_months: int = 12,
                      spend: int = 5000, inclusive: bool = False) -> DataFrame:
    """Count customers per segment: VIP, Regular or New by lifespan and spending.

    All lines count, dated or not. Lifespan is completed months from first to
    last dated order. By default spending of exactly ``spend`` is New (the
    segments' default definition); ``inclusive`` makes it Regular.
    """
    per_cust = sales.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("_sales"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"))
    mult = customers.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_mult"))
    joined = per_cust.join(mult, "customer_key")
    segment = _segment(completed_months("_first", "_last"), F.col("_sales") * F.col("_mult"),
                       min_months, spend, inclusive)
    return joined.groupBy(segment.alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("total_customers"))


def _segments_sql(inclusive: bool) -> str:
    regular = "<=" if inclusive else "<"
    return f"""
WITH c AS (
  SELECT f.customer_key, sum(f.sales_amount) AS spending,
         {_sql.months('min(f.order_date)', 'max(f.order_date)')} AS lifespan
  FROM fact_sales f JOIN dim_customers d ON f.customer_key = d.customer_key
  GROUP BY f.customer_key)
SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spending {regular} 5000 THEN 'Regular' ELSE 'New' END
         AS customer_segment,
       CAST(count(*) AS BIGINT) AS total_customers
FROM c GROUP BY 1
"""


CUSTOMER_SEGMENTS_SQL = _segments_sql(False)
CUSTOMER_SEGMENTS_INCLUSIVE_SQL = _segments_sql(True)

#: Default age bands of the customer report: there is no 30-39 band, so ages
#: 30 to 39 fall in '50 and Above' together with unknown ages.
REPORT_AGE_BANDS = ((None, 19, "Below 20"), (20, 29, "20-29"), (40, 49, "40-49"))
#: Age bands with the 30-39 band that the report intends.
INTENDED_AGE_BANDS = ((None, 19, "Below 20"), (20, 29, "20-29"), (30, 39, "30-39"),
                      (40, 49, "40-49"))


def customer_report(sales: DataFrame, customers: DataFrame, as_of: "dt.date | str | None" = AS_OF,
                    distinct_counts: bool = False, exact_average: bool = False,
                    age_bands=REPORT_AGE_BANDS, inclusive: bool = False,
                    on_zero: str = "total") -> DataFrame:
    """One row per buying customer: demographics, segment, totals, recency and averages.

    Undated lines are dropped. Defaults give the report's standing definitions;
    the options give the corrected ones: ``distinct_counts`` counts distinct
    orders and products, ``exact_average`` gives a 2-place average order
    value instead of a truncated one, ``age_bands`` sets the bands,
    ``inclusive`` makes spending of exactly 5000 Regular and
    ``on_zero='null'`` returns NULL instead of the total for zero divisors.
    """
    day = _as_of(as_of)
    dated = _dated(sales)
    base = [F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_qty"),
            F.count("order_number").alias("_orders"), F.count("product_key").alias("_products"),
            F.min("order_date").alias("_first"), F.max("order_date").alias("_last")]
    if distinct_counts:
        per_cust = _with_distinct_orders(dated, "customer_key").join(
            dated.groupBy("customer_key").agg(F.count_distinct("product_key").alias("_dproducts")),
            "customer_key")
    else:
        per_cust = dated.groupBy("customer_key").agg(*base)
    age = F.floor(completed_months("birthdate", day) / 12).cast("int")
    # Rows of one key are counted map-side first, so a key loaded many times
    # never lands in one task; the join then sees one row per key.
    dim = (customers.select(
        "customer_key", "customer_number",
        concat_skip_null("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("age"))
        .groupBy("customer_key", "customer_number", "customer_name", "age")
        .agg(F.count(F.lit(1)).alias("_mult")))
    j = per_cust.join(dim, "customer_key")
    m = F.col("_mult")
    total_sales = (F.col("_sales") * m).cast("bigint")
    orders = F.col("_dorders") if distinct_counts else F.col("_orders") * m
    products = F.col("_dproducts") if distinct_counts else F.col("_products") * m
    lifespan = completed_months("_first", "_last")
    j = j.select("customer_key", "customer_number", "customer_name", "age",
                 total_sales.alias("total_sales"), orders.cast("bigint").alias("total_orders"),
                 products.cast("bigint").alias("total_products"),
                 (F.col("_qty") * m).cast("bigint").alias("total_quantity_purchased"),
                 F.col("_last").alias("last_order_date"), lifespan.cast("int").alias("lifespan"),
                 completed_months("_last", day).cast("int").alias("recency"))
    band = F.lit("50 and Above")
    for lo, hi, label in reversed(age_bands):
        test = F.col("age") <= hi if lo is None else F.col("age").between(lo, hi)
        band = F.when(test, label).otherwise(band)
    ts, to, life = F.col("total_sales"), F.col("total_orders"), F.col("lifespan")
    aov = half_up_ratio(ts, to, 2) if exact_average else floor_div(ts, to)
    ams = half_up_ratio(ts, life, 2)
    if on_zero == "total":
        aov = F.when(to == 0, ts).otherwise(aov)
        ams = F.when(life == 0, ts).otherwise(ams)
    elif on_zero != "null":
        raise ValueError("on_zero must be 'total' or 'null'")
    aov = aov.cast("decimal(38,2)" if exact_average else "bigint")
    return j.select(
        "customer_key", "customer_number", "customer_name", "age", band.alias("age_group"),
        _segment(life, ts, 12, 5000, inclusive).alias("customer_segment"),
        "total_orders", "total_sales", "total_quantity_purchased", "total_products",
        "last_order_date", "recency", "lifespan",
        aov.alias("avg_order_value"), ams.cast("decimal(38,2)").alias("avg_monthly_spend"))


def _report_sql(intended: bool) -> str:
    orders = "count(DISTINCT f.order_number)" if intended else "count(f.order_number)"
    products = "count(DISTINCT f.product_key)" if intended else "count(f.product_key)"
    band30 = "WHEN age BETWEEN 30 AND 39 THEN '30-39'" if intended else ""
    regular = "<=" if intended else "<"
    if intended:
        aov = _sql.half_up("total_sales", "NULLIF(total_orders, 0)")
        ams = _sql.half_up("total_sales", "NULLIF(lifespan, 0)")
    else:
        aov = (f"CASE WHEN total_orders = 0 THEN total_sales "
               f"ELSE {_sql.floor_div('total_sales', 'total_orders')} END")
        ams = (f"CASE WHEN lifespan = 0 THEN CAST(total_sales AS DECIMAL(38,2)) "
               f"ELSE {_sql.half_up('total_sales', 'lifespan')} END")
    day = "DATE '2025-07-01'"
    return f"""
WITH b AS (
  SELECT f.*, d.customer_number,
         coalesce(d.first_name, '') || ' ' || coalesce(d.last_name, '') AS customer_name,
         CAST(floor({_sql.months('d.birthdate', day)} / 12) AS INTEGER) AS age
  FROM fact_sales f JOIN dim_customers d ON f.customer_key = d.customer_key
  WHERE f.order_date IS NOT NULL),
a AS (
  SELECT customer_key, customer_number, customer_name, age,
         CAST({orders} AS BIGINT) AS total_orders,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_purchased,
         CAST({products} AS BIGINT) AS total_products,
         max(order_date) AS last_order_date,
         CAST({_sql.months('min(order_date)', 'max(order_date)')} AS INTEGER) AS lifespan,
         CAST({_sql.months('max(order_date)', day)} AS INTEGER) AS recency
  FROM b f GROUP BY 1, 2, 3, 4)
SELECT customer_key, customer_number, customer_name, age,
  CASE WHEN age < 20 THEN 'Below 20' WHEN age BETWEEN 20 AND 29 THEN '20-29' {band30}
       WHEN age BETWEEN 40 AND 49 THEN '40-49' ELSE '50 and Above' END AS age_group,
  CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
       WHEN lifespan >= 12 AND total_sales {regular} 5000 THEN 'Regular' ELSE 'New' END
    AS customer_segment,
  total_orders, total_sales, total_quantity_purchased, total_products, last_order_date,
  recency, lifespan, {aov} AS avg_order_value, {ams} AS avg_monthly_spend
FROM a
"""


CUSTOMER_REPORT_SQL = _report_sql(False)
CUSTOMER_REPORT_INTENDED_SQL = _report_sql(True)


def product_report(sales: DataFrame, products: DataFrame,
                   as_of: "dt.date | str | None" = AS_OF, distinct_counts: bool = False,
                   exact_average: bool = False, on_zero: str = "total") -> DataFrame:
    """One row per sold product: attributes, performance segment, totals, recency, averages.

    Undated lines are dropped. By default ``total_orders`` counts lines (not
    distinct orders), the average order revenue is truncated to a whole
    amount and a zero divisor gives the total itself (the report's standing
    definitions); ``distinct_counts``, ``exact_average`` and
    ``on_zero='null'`` give the corrected ones. ``total_customers`` always
    counts distinct customers.
    """
    day = _as_of(as_of)
    dated = _dated(sales)
    base = [F.count("order_number").alias("_orders"), F.sum("sales_amount").alias("_sales"),
            F.sum("quantity").alias("_qty"), F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last")]
    customers = F.count_distinct("customer_key").alias("_customers")
    if distinct_counts:
        per_prod = _with_distinct_orders(dated, "product_key").join(
            dated.groupBy("product_key").agg(customers), "product_key")
    else:
        per_prod = dated.groupBy("product_key").agg(*base, customers)
    dim = (products
           .groupBy("product_key", "product_name", "category", "subcategory", "cost")
           .agg(F.count(F.lit(1)).alias("_mult")))
    j = per_prod.join(dim, "product_key")
    m = F.col("_mult")
    ts = (F.col("_sales") * m).cast("bigint")
    to = (F.col("_dorders") if distinct_counts else F.col("_orders") * m).cast("bigint")
    life = completed_months("_first", "_last").cast("int")
    segment = (F.when(ts > 50000, "High Performer").when(ts >= 10000, "Mid Range")
               .otherwise("Low Performer"))
    aor = half_up_ratio(ts, to, 2) if exact_average else floor_div(ts, to)
    amr = half_up_ratio(ts, life, 2)
    if on_zero == "total":
        aor = F.when(to == 0, ts).otherwise(aor)
        amr = F.when(life == 0, ts).otherwise(amr)
    elif on_zero != "null":
        raise ValueError("on_zero must be 'total' or 'null'")
    return j.select(
        "product_key", "product_name", "category", "subcategory", "cost",
        to.alias("total_orders"), ts.alias("total_sales"), segment.alias("product_segment"),
        (F.col("_qty") * m).cast("bigint").alias("total_quantity_sold"),
        F.col("_customers").cast("bigint").alias("total_customers"),
        life.alias("lifespan"), F.col("_last").alias("last_order_date"),
        completed_months("_last", day).cast("int").alias("recency"),
        aor.cast("decimal(38,2)" if exact_average else "bigint").alias("avg_order_revenue"),
        amr.cast("decimal(38,2)").alias("avg_monthly_revenue"))


def _product_report_sql(intended: bool) -> str:
    orders = "count(DISTINCT f.order_number)" if intended else "count(f.order_number)"
    if intended:
        aor = _sql.half_up("total_sales", "NULLIF(total_orders, 0)")
        amr = _sql.half_up("total_sales", "NULLIF(lifespan, 0)")
    else:
        aor = (f"CASE WHEN total_orders = 0 THEN total_sales "
               f"ELSE {_sql.floor_div('total_sales', 'total_orders')} END")
        amr = (f"CASE WHEN lifespan = 0 THEN CAST(total_sales AS DECIMAL(38,2)) "
               f"ELSE {_sql.half_up('total_sales', 'lifespan')} END")
    return f"""
WITH a AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         CAST({orders} AS BIGINT) AS total_orders,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
         CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers,
         CAST({_sql.months('min(f.order_date)', 'max(f.order_date)')} AS INTEGER) AS lifespan,
         max(f.order_date) AS last_order_date
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT product_key, product_name, category, subcategory, cost, total_orders, total_sales,
  CASE WHEN total_sales > 50000 THEN 'High Performer' WHEN total_sales >= 10000 THEN 'Mid Range'
       ELSE 'Low Performer' END AS product_segment,
  total_quantity_sold, total_customers, lifespan, last_order_date,
  CAST({_sql.months('last_order_date', "DATE '2025-07-01'")} AS INTEGER) AS recency,
  {aor} AS avg_order_revenue, {amr} AS avg_monthly_revenue
FROM a
"""


PRODUCT_REPORT_SQL = _product_report_sql(False)
PRODUCT_REPORT_INTENDED_SQL = _product_report_sql(True)


# --------------------------------------------------------------------------- loading

#: The star schema's tables and their declared schemas.
STAR_SCHEMA = {"dim_customers": DIM_CUSTOMERS, "dim_products": DIM_PRODUCTS,
               "fact_sales": FACT_SALES}


def load_star_schema(spark: SparkSession, sources: dict[str, str], namespace: str = "gold",
                     root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Full refresh of the star schema from Parquet or CSV sources with declared types.

    The namespace and typed tables are declared first. Each source is read
    with its declared schema (CSV with a header row, columns bound by
    position, an empty field read as NULL); a value that does not fit fails
    the whole load and leaves the earlier tables in place. Rows are never
    dropped or merged. Returns the row count of each table now loaded.
    """
    create_tables(spark, namespace, STAR_SCHEMA, root)
    frames = {}
    for table, schema in STAR_SCHEMA.items():
        if fmt == "csv":
            typed = load_csv(spark, sources[table], schema)
        elif fmt == "parquet":
            raw = spark.read.parquet(sources[table])
            typed = conform_schema(raw, {f.name: f.dataType for f in schema.fields})
        else:
            raise ValueError("fmt must be 'parquet' or 'csv'")
        frames[table] = typed.select(*[f.name for f in schema.fields])
    replace_tables(spark, namespace, frames, root)
    counts = [spark.table(f"`{namespace}`.`{t}`").agg(F.count(F.lit(1)).alias("rows_loaded"))
              .select(F.lit(t).alias("table_name"), "rows_loaded") for t in STAR_SCHEMA]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LOAD_STAR_SCHEMA_SQL = """
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM dim_customers
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM dim_products
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact_sales
"""


# --------------------------------------------------------------------------- jobs

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def sales_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_month(*_tables(spark, root, "fact_sales"))


def approx_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_customers_by_month(*_tables(spark, root, "fact_sales"))


def running_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return running_sales(*_tables(spark, root, "fact_sales"), order="total")


def running_sales_by_time_job(spark: SparkSession, root: str) -> DataFrame:
    return running_sales(*_tables(spark, root, "fact_sales"), order="time")


def yearly_product_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_product_performance(*_tables(spark, root, "fact_sales", "dim_products"))


def yearly_product_performance_consecutive_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_product_performance(*_tables(spark, root, "fact_sales", "dim_products"),
                                      consecutive=True)


def category_share_job(spark: SparkSession, root: str) -> DataFrame:
    return category_share(*_tables(spark, root, "fact_sales", "dim_products"))


def cost_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_segments(*_tables(spark, root, "dim_products"))


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(*_tables(spark, root, "fact_sales", "dim_customers"))


def customer_segments_inclusive_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(*_tables(spark, root, "fact_sales", "dim_customers"), inclusive=True)


def customer_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The customer report as of 2025-07-01, published as the view ``customer_report``."""
    report = customer_report(*_tables(spark, root, "fact_sales", "dim_customers"), as_of=AS_OF)
    return publish_view(report, "customer_report")


def customer_report_intended_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_report(*_tables(spark, root, "fact_sales", "dim_customers"), as_of=AS_OF,
                           distinct_counts=True, exact_average=True,
                           age_bands=INTENDED_AGE_BANDS, inclusive=True, on_zero="null")


def product_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The product report as of 2025-07-01, published as the view ``product_report``."""
    report = product_report(*_tables(spark, root, "fact_sales", "dim_products"), as_of=AS_OF)
    return publish_view(report, "product_report")


def product_report_intended_job(spark: SparkSession, root: str) -> DataFrame:
    """The product report with distinct order counts, exact averages and NULL on zero divisors."""
    return product_report(*_tables(spark, root, "fact_sales", "dim_products"), as_of=AS_OF,
                          distinct_counts=True, exact_average=True, on_zero="null")


def load_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerloom.sources.tables import table_path
    return load_star_schema(spark, {t: table_path(root, t) for t in STAR_SCHEMA})
