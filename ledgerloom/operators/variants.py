"""Values of a column that may be spellings of the same thing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bare_form(c: str) -> Column:
    """A text in lower case without anything but letters and digits, of any script."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")


def _shortened(c: str) -> Column:
    """The text itself and every text that one removed character makes of it."""
    places = F.sequence(F.lit(1), F.length(c))
    without = F.transform(places, lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), without))


def _beginnings(c: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.substring(c, F.lit(1), i))


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairs of values of each column that may mean the same, with the rows that hold them.

    Two values are variants if their bare forms (see :func:`bare_form`) are equal, if one
    begins with the other, or if one inserted, removed or replaced character makes them equal.
    NULL and values without letters and digits are left out. ``value_a`` comes first in code-point order.

    Values are counted first. Forms one character apart share a form with at most one character removed,
    so they are found by a join on these, and beginnings by a join on all beginnings. Forms
    that have nothing in common never meet.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    values = df.select(F.explode(cells).alias("_c")).groupBy("_c.column_name", "_c.value").agg(F.count(F.lit(1)).alias("rows"))
    values = values.withColumn("_form", bare_form("value")).where("_form != ''")
    forms = values.select("column_name", "_form").distinct()
    short = forms.select("column_name", "_form", F.explode(_shortened("_form")).alias("_key"))
    other = lambda keyed: keyed.withColumnRenamed("_form", "_near")
    close = short.join(other(short), ["column_name", "_key"]).where(
        (F.col("_form") < F.col("_near")) & (F.levenshtein("_form", "_near") <= 1))
    longer = forms.select("column_name", F.col("_form").alias("_near"), F.explode(_beginnings("_form")).alias("_form"))
    begun = longer.join(forms, ["column_name", "_form"])  # every form begins with itself, too
    ways = lambda pairs: pairs.select("column_name", F.least("_form", "_near").alias("_a"), F.greatest("_form", "_near").alias("_b"))
    pairs = ways(close).unionByName(ways(begun)).distinct()
    side = lambda x: values.select("column_name", F.col("_form").alias(f"_{x}"), F.struct("value", "rows").alias(f"_{x}_value"))
    met = pairs.join(side("a"), ["column_name", "_a"]).join(side("b"), ["column_name", "_b"])
    a, b = F.least("_a_value", "_b_value"), F.greatest("_a_value", "_b_value")
    # Values of one form meet in both orders; those of two forms meet once.
    kept = F.when(F.col("_a") == F.col("_b"), F.col("_a_value.value") < F.col("_b_value.value")).otherwise(True)
    return met.where(kept).select("column_name", a["value"].alias("value_a"), b["value"].alias("value_b"),
                                  a["rows"].alias("rows_a"), b["rows"].alias("rows_b"))
