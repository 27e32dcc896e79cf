"""Grocery inventory: clean the raw listing export, then answer pricing and stock questions.

Cleaning adds a consecutive key in load order without a single-partition
sort (see :func:`ledgerloom.operators.keys.add_surrogate_key`), casts to the
declared types while enforcing lengths, precision and NOT NULL, and
rescales prices from paise to rupees exactly. Analyses that never show the
key skip its range shuffle; their rows are otherwise identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import scaled_decimal
from ledgerloom.functions.numeric import half_up_units
from ledgerloom.operators import cleaning as cln
from ledgerloom.operators.analytics import top_k
from ledgerloom.operators.keys import add_surrogate_key
from ledgerloom.operators.profiling import (distinct_values, null_rows, repeated_values,
                                            value_counts, zero_rows)
from ledgerloom.sources import read_table, stage

#: Declared types of the cleaned listing columns.
DECLARED_TYPES = {
    "category": "string", "name": "string", "mrp": "decimal(8,2)",
    "discountPercent": "decimal(5,2)", "availableQuantity": "int",
    "discountedSellingPrice": "decimal(8,2)", "weightInGms": "int", "outOfStock": "string",
    "quantity": "int",
}
#: Declared maximum text lengths, in characters.
DECLARED_LENGTHS = {"category": 120, "name": 150}
PRICES = ("mrp", "discountedSellingPrice")
CLEAN_COLUMNS = ("sku_id", "category", "name", "mrp", "discountPercent", "availableQuantity",
                 "discountedSellingPrice", "weightInGms", "outOfStock", "quantity")


def clean_inventory(raw: DataFrame, drop_ids: Sequence[int] = (), drop_zero_price: bool = False,
                    with_key: bool = True) -> DataFrame:
    """Clean the raw listing export.

    In order: number rows 1..n by ``load_order`` as ``sku_id``; cast to the
    declared types, failing on a value that breaks a length, a precision or
    NOT NULL; delete rows whose ``sku_id`` is in ``drop_ids`` (or, with
    ``drop_zero_price``, rows with a zero price, leaving gaps in the keys);
    divide both prices by 100, exactly. Repeated listings stay.
    ``with_key=False`` leaves out ``sku_id`` (only allowed without
    ``drop_ids``) for analyses that do not show it.
    """
    if drop_ids and not with_key:
        raise ValueError("drop_ids needs the key")
    df = add_surrogate_key(raw, "sku_id", ["load_order"]) if with_key else raw
    df = cln.conform_schema(df, DECLARED_TYPES, DECLARED_LENGTHS, not_null=["name"])
    checked = list(dict.fromkeys([*DECLARED_TYPES, *DECLARED_LENGTHS, "name"]))
    if drop_ids:
        df = cln.delete_where(df, F.col("sku_id").isin(list(drop_ids)), checked)
    if drop_zero_price:
        df = cln.delete_where(df, (F.col("mrp") == 0) | (F.col("discountedSellingPrice") == 0), checked)
    df = cln.rescale(df, PRICES, 100)
    return df.select(*[c for c in CLEAN_COLUMNS if with_key or c != "sku_id"])


def _clean_sql(key: bool = True, zero: bool = False) -> str:
    sku = "CAST(row_number() OVER (ORDER BY load_order) AS BIGINT) AS sku_id, " if key else ""
    where = "WHERE mrp <> 0 AND discountedSellingPrice <> 0" if zero else ""
    return f"""i AS (
  SELECT * FROM (
    SELECT {sku}category, name,
           CAST(CAST(mrp AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) AS mrp,
           CAST(discountPercent AS DECIMAL(5,2)) AS discountPercent, availableQuantity,
           CAST(CAST(discountedSellingPrice AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2))
             AS discountedSellingPrice,
           weightInGms, outOfStock, quantity,
           mrp AS raw_mrp, discountedSellingPrice AS raw_dsp
    FROM inventory)
  {where.replace('mrp', 'raw_mrp').replace('discountedSellingPrice', 'raw_dsp')})"""


CLEAN_INVENTORY_SQL = f"WITH {_clean_sql()} SELECT * EXCLUDE (raw_mrp, raw_dsp) FROM i"
CLEAN_INVENTORY_DROP_ZERO_PRICE_SQL = (f"WITH {_clean_sql(zero=True)} "
                                       "SELECT * EXCLUDE (raw_mrp, raw_dsp) FROM i")
_I = f"WITH {_clean_sql()}\n"


def top_discounts(i: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distinct (name, mrp, discount) triples with the highest discount."""
    triples = i.select("name", "mrp", "discountPercent").distinct()
    return top_k(triples, [F.col("discountPercent").desc(), F.col("name").asc(),
                           F.col("mrp").asc()], k)


TOP_DISCOUNTS_SQL = _I + """
SELECT DISTINCT name, mrp, discountPercent FROM i
ORDER BY discountPercent DESC, name ASC, mrp ASC LIMIT 10
"""


def out_of_stock(i: DataFrame, min_mrp: "Decimal | float | None" = None) -> DataFrame:
    """Distinct unavailable products (``outOfStock`` is TRUE in any case), dearest first.

    No price threshold applies unless ``min_mrp`` is given.
    """
    rows = i.where(F.upper("outOfStock") == "TRUE")
    if min_mrp is not None:
        rows = rows.where(F.col("mrp") > F.lit(Decimal(str(min_mrp))))
    return (rows.select("name", "mrp").distinct()
            .select("name", "mrp", F.lit("TRUE").alias("outOfStock"))
            .orderBy(F.col("mrp").desc()))


OUT_OF_STOCK_PRODUCTS_SQL = _I + """
SELECT DISTINCT name, mrp, 'TRUE' AS outOfStock FROM i WHERE upper(outOfStock) = 'TRUE'
"""
OUT_OF_STOCK_PREMIUM_SQL = _I + """
SELECT DISTINCT name, mrp, 'TRUE' AS outOfStock FROM i
WHERE upper(outOfStock) = 'TRUE' AND mrp > 500.00
"""


def category_revenue(i: DataFrame, weight_by: str | None = None) -> DataFrame:
    """Estimated revenue per category: the sum of selling prices.

    By default quantity on hand is ignored (a listed-price estimate);
    ``weight_by='availableQuantity'`` multiplies each price by the stock.
    """
    price = F.col("discountedSellingPrice")
    if weight_by:
        return i.groupBy("category").agg(
            F.sum(price * F.col(weight_by)).cast("decimal(28,2)").alias("estimated_revenue"))
    return i.groupBy("category").agg(F.sum(price).cast("decimal(18,2)").alias("estimated_revenue"))


CATEGORY_REVENUE_SQL = _I + """
SELECT category, CAST(sum(discountedSellingPrice) AS DECIMAL(18,2)) AS estimated_revenue
FROM i GROUP BY 1
"""
CATEGORY_REVENUE_BY_STOCK_SQL = _I + """
SELECT category, CAST(sum(discountedSellingPrice * availableQuantity) AS DECIMAL(28,2))
  AS estimated_revenue FROM i GROUP BY 1
"""


def premium_low_discount(i: DataFrame, mrp: "Decimal | float" = Decimal("500.00"),
                         discount: "Decimal | float" = Decimal("10.00")) -> DataFrame:
    """Distinct products above a price with a discount below a threshold, dearest first."""
    rows = i.where((F.col("mrp") > F.lit(Decimal(str(mrp))))
                   & (F.col("discountPercent") < F.lit(Decimal(str(discount)))))
    return (rows.select("name", "mrp", "discountPercent").distinct()
            .orderBy(F.col("mrp").desc(), F.col("discountPercent").desc()))


PREMIUM_LOW_DISCOUNT_SQL = _I + """
SELECT DISTINCT name, mrp, discountPercent FROM i WHERE mrp > 500.00 AND discountPercent < 10.00
"""


def top_discount_categories(i: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the highest mean discount, ranked on the 2-place rounded mean."""
    # discountPercent has two places: its sum times 100 is a whole number.
    total = F.sum(F.col("discountPercent") * 100)
    means = i.groupBy("category").agg(
        scaled_decimal(half_up_units(total, F.count("discountPercent"), 0), 2).cast("decimal(9,2)")
        .alias("average_discount_percentage"))
    return top_k(means, [F.col("average_discount_percentage").desc(), F.col("category").asc()], k)


TOP_DISCOUNT_CATEGORIES_SQL = _I + """
, m AS (SELECT category, sum(discountPercent * 100) AS s, count(discountPercent) AS n
        FROM i GROUP BY 1)
SELECT category,
  CAST(CAST((2 * CAST(s AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2))
    AS average_discount_percentage
FROM m ORDER BY 2 DESC, 1 ASC LIMIT 5
"""


def price_per_gram(i: DataFrame, min_grams: int = 100) -> DataFrame:
    """Distinct selling prices per gram for products of at least ``min_grams``, cheapest first.

    The ratio is exact and rounded once, half-up, to 2 places.
    """
    rows = i.where(F.col("weightInGms") >= min_grams)
    paise, grams = (F.col(c).cast("bigint") * 100 for c in ("discountedSellingPrice", "weightInGms"))
    ppg = scaled_decimal(half_up_units(paise, grams, 2), 2)
    return (rows.select("name", "discountedSellingPrice", "weightInGms",
                        ppg.cast("decimal(12,2)").alias("price_per_gram"))
            .distinct().orderBy("price_per_gram"))


PRICE_PER_GRAM_SQL = _I + """
SELECT DISTINCT name, discountedSellingPrice, weightInGms,
  CAST(CAST((2 * CAST(discountedSellingPrice * 100 AS HUGEINT) + weightInGms) // (2 * weightInGms)
       AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS price_per_gram
FROM i WHERE weightInGms >= 100
"""


def weight_classes(i: DataFrame, bounds: tuple[int, int] = (1000, 5000)) -> DataFrame:
    """Label every listing Low, Medium or Bulk by weight; NULL weight is Bulk."""
    low, high = bounds
    w = F.col("weightInGms")
    label = F.when(w <= low, "Low").when(w <= high, "Medium").otherwise("Bulk")
    return i.select("sku_id", "name", "weightInGms", label.alias("weight_category"))


WEIGHT_CLASSES_SQL = _I + """
SELECT sku_id, name, weightInGms,
  CASE WHEN weightInGms <= 1000 THEN 'Low' WHEN weightInGms <= 5000 THEN 'Medium' ELSE 'Bulk' END
    AS weight_category
FROM i
"""


def inventory_weight(i: DataFrame) -> DataFrame:
    """Total stocked weight per category, in 64-bit arithmetic, largest first."""
    weight = F.col("weightInGms").cast("bigint") * F.col("availableQuantity").cast("bigint")
    return (i.groupBy("category").agg(F.sum(weight).alias("weight_per_category"))
            .orderBy(F.col("weight_per_category").desc_nulls_last()))


INVENTORY_WEIGHT_SQL = _I + """
SELECT category, CAST(sum(CAST(weightInGms AS BIGINT) * availableQuantity) AS BIGINT)
  AS weight_per_category FROM i GROUP BY 1
"""


def stock_status_counts(i: DataFrame) -> DataFrame:
    """Listings per stock status, compared ignoring case and shown upper-cased."""
    return value_counts(i, F.upper("outOfStock"), "outOfStock", "listings")


STOCK_STATUS_COUNTS_SQL = _I + """
SELECT upper(outOfStock) AS outOfStock, CAST(count(*) AS BIGINT) AS listings FROM i GROUP BY 1
"""


def repeated_names(i: DataFrame) -> DataFrame:
    """Product names on more than one listing, most repeated first."""
    return repeated_values(i, "name", "number_of_repetitions")


REPEATED_PRODUCT_NAMES_SQL = _I + """
SELECT name, CAST(count(*) AS BIGINT) AS number_of_repetitions FROM i GROUP BY 1 HAVING count(*) > 1
"""


def zero_price_listings(i: DataFrame) -> DataFrame:
    """Listings with a zero list or selling price, to review before deletion."""
    return zero_rows(i, list(PRICES))


ZERO_PRICE_LISTINGS_SQL = _I + """
SELECT * EXCLUDE (raw_mrp, raw_dsp) FROM i WHERE mrp = 0 OR discountedSellingPrice = 0
"""


def missing_quantity(i: DataFrame) -> DataFrame:
    """Listings with no pack quantity."""
    return null_rows(i, ["quantity"])


MISSING_QUANTITY_LISTINGS_SQL = _I + """
SELECT * EXCLUDE (raw_mrp, raw_dsp) FROM i WHERE quantity IS NULL
"""


def distinct_categories(raw: DataFrame) -> DataFrame:
    """The raw category domain."""
    return distinct_values(raw, "category")


DISTINCT_INVENTORY_CATEGORIES_SQL = "SELECT DISTINCT category FROM inventory"


# --------------------------------------------------------------------------- jobs

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory")


def _clean(spark: SparkSession, root: str, with_key: bool = False) -> DataFrame:
    return clean_inventory(_raw(spark, root), with_key=with_key)


def clean_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the cleaned listing table from raw and write it once to staging."""
    return stage(clean_inventory(_raw(spark, root)), "inventory_clean")


def clean_inventory_drop_zero_price_job(spark: SparkSession, root: str) -> DataFrame:
    return stage(clean_inventory(_raw(spark, root), drop_zero_price=True),
                 "inventory_clean_no_zero_price")


def top_discounts_job(spark: SparkSession, root: str) -> DataFrame:
    return top_discounts(_clean(spark, root), 10)


def out_of_stock_products_job(spark: SparkSession, root: str) -> DataFrame:
    return out_of_stock(_clean(spark, root))


def out_of_stock_premium_job(spark: SparkSession, root: str) -> DataFrame:
    return out_of_stock(_clean(spark, root), Decimal("500.00"))


def category_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue(_clean(spark, root))


def category_revenue_by_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue(_clean(spark, root), weight_by="availableQuantity")


def premium_low_discount_job(spark: SparkSession, root: str) -> DataFrame:
    return premium_low_discount(_clean(spark, root))


def top_discount_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return top_discount_categories(_clean(spark, root), 5)


def price_per_gram_job(spark: SparkSession, root: str) -> DataFrame:
    return price_per_gram(_clean(spark, root), 100)


def weight_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return weight_classes(_clean(spark, root, with_key=True))


def inventory_weight_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_weight(_clean(spark, root))


def stock_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_status_counts(_clean(spark, root))


def repeated_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_names(_clean(spark, root))


def zero_price_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return zero_price_listings(_clean(spark, root, with_key=True))


def missing_quantity_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_quantity(_clean(spark, root, with_key=True))


def distinct_inventory_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_categories(_raw(spark, root))
