"""Cleaning operators: pure transforms that replace in-place UPDATE/DELETE edits.

Each takes a DataFrame and returns a new one, so a cleaning pipeline is a
``df.transform(...)`` chain that Catalyst collapses into few stages, and the
raw table is never modified.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from ledgerloom.functions._cols import col
from ledgerloom.functions.dates import parse_month_day_year
from ledgerloom.operators.analytics import repeat_rows
from ledgerloom.operators.keys import number_within_groups


def find_duplicates(df: DataFrame, keys: Sequence[str] | None = None,
                    row_num: str = "row_num") -> DataFrame:
    """Rows beyond the first of each group of rows equal on ``keys`` (default: all columns).

    Rows are numbered 1..n within each group (NULLs compare equal) and the
    rows numbered 2..n are returned with ``row_num``, so a group of n rows
    gives n - 1 rows. Within a group rows are numbered in the order of the
    remaining columns. Equal rows are first counted with a partial (map-side)
    aggregation, so a group holding a large share of the table is never
    gathered into one task: with all columns as keys the counts are simply
    re-expanded; with a key subset the copies are expanded and numbered with
    :func:`ledgerloom.operators.keys.number_within_groups`.
    """
    cols = df.columns
    keys = list(keys) if keys else cols
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    if set(keys) == set(cols):
        extra = groups.withColumn("_copies", F.col("_copies") - 1)
        return repeat_rows(extra, "_copies", row_num, start=2).select(*cols, row_num)
    copies = repeat_rows(groups, "_copies", "_copy")
    others = [c for c in cols if c not in keys]
    numbered = number_within_groups(copies, row_num, keys, [*others, "_copy"])
    return numbered.where(F.col(row_num) > 1).select(*cols, F.col(row_num).cast("int").alias(row_num))


def drop_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of rows equal on ``keys`` (default: all columns).

    Planned as a hash aggregate with map-side combining, so repeated rows are
    collapsed before the shuffle. With a key subset, which row survives is
    arbitrary; use it only when rows equal on the keys are copies.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (spaces only, not tabs)."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def canonicalize_prefix(df: DataFrame, column: str, prefix: str, label: str) -> DataFrame:
    """Replace every value starting with ``prefix`` (ignoring case) by ``label``."""
    c = F.col(column)
    return df.withColumn(column, F.when(F.lower(c).startswith(prefix.lower()), F.lit(label))
                         .otherwise(c))


def strip_trailing(df: DataFrame, column: str, char: str, prefix: str | None = None) -> DataFrame:
    """Remove all trailing ``char`` from values, optionally only from values
    starting with ``prefix`` (ignoring case)."""
    c = F.col(column)
    stripped = F.rtrim(c, F.lit(char))
    if prefix is None:
        return df.withColumn(column, stripped)
    return df.withColumn(column, F.when(F.lower(c).startswith(prefix.lower()), stripped)
                         .otherwise(c))


def parse_dates(df: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Retype ``M/D/YYYY`` text as a date; NULL stays NULL.

    With ``strict`` any other non-NULL text fails the job; otherwise it
    becomes NULL.
    """
    return df.withColumn(column, parse_month_day_year(column, strict))


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn the empty string into NULL."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def fill_from_peers(df: DataFrame, key: str, column: str,
                    peers: DataFrame | None = None) -> DataFrame:
    """Fill NULLs in ``column`` from another row with the same ``key``.

    The donor is the smallest non-NULL value among rows with the same
    non-NULL key, which makes the result repeatable. Rows without a donor,
    or with a NULL key, keep NULL; the row count never changes. Donors are
    reduced to one row per key before the join, and adaptive execution
    splits the join partition of a key that holds a large share of rows.
    ``peers`` gives the rows to take donors from, if not ``df`` itself: the rows
    before deduplication have the same donors and need not be deduplicated again.
    """
    donors = ((df if peers is None else peers).where(F.col(key).isNotNull() & F.col(column).isNotNull())
              .groupBy(key).agg(F.min(column).alias("_donor")))
    filled = df.join(donors, key, "left")
    return filled.select(*[F.coalesce(F.col(c), F.col("_donor")).alias(c) if c == column
                           else F.col(c) for c in df.columns])


def _after_checks(keep: Column, checked: Sequence[str]) -> Column:
    """``keep``, but only once the values of ``checked`` have been computed.

    Spark would otherwise skip a failing check in a row that the filter deletes. No
    hash is below the smallest integer, so the first branch only asks for the values.
    """
    if not checked:
        return keep
    return F.when(F.xxhash64(*checked) < F.lit(-2 ** 63), F.lit(False)).otherwise(keep)


def drop_if_all_null(df: DataFrame, cols: Sequence[str], checked: Sequence[str] = ()) -> DataFrame:
    """Delete rows where every one of ``cols`` is NULL.

    Checks behind the columns in ``checked`` also fail on rows that are deleted.
    """
    keep = None
    for c in cols:
        keep = F.col(c).isNotNull() if keep is None else keep | F.col(c).isNotNull()
    return df.where(_after_checks(keep, checked))


def reshape_columns(df: DataFrame, add: Mapping[str, Column] | None = None,
                    drop: Iterable[str] = ()) -> DataFrame:
    """Add helper columns and drop others."""
    out = df.withColumns(dict(add)) if add else df
    drop = list(drop)
    return out.drop(*drop) if drop else out


def enforce(df: DataFrame, max_lengths: Mapping[str, int] | None = None,
            not_null: Iterable[str] = ()) -> DataFrame:
    """Fail the job on a value longer than its declared length or a NULL in a
    NOT NULL column. Values pass through unchanged."""
    checks: dict[str, Column] = {}
    for c, limit in (max_lengths or {}).items():
        checks[c] = F.when(F.length(F.col(c)) > limit, F.raise_error(
            F.lit(f"value longer than {limit} characters in column {c}"))).otherwise(F.col(c))
    for c in not_null:
        base = checks.get(c, F.col(c))
        checks[c] = F.when(F.col(c).isNull(), F.raise_error(
            F.lit(f"NULL in NOT NULL column {c}"))).otherwise(base)
    return df.withColumns(checks) if checks else df


def conform_schema(df: DataFrame, types: Mapping[str, "str | DataType"],
                   max_lengths: Mapping[str, int] | None = None,
                   not_null: Iterable[str] = ()) -> DataFrame:
    """Cast columns to declared types and enforce lengths and NOT NULL.

    A value that does not fit its type (for example a price too large for
    ``decimal(8,2)``) fails the job, whatever the session's ANSI setting, and so does
    a number that the cast would change, such as 3.7 for an ``int``.
    """
    casts, given = {}, {f.name: f.dataType for f in df.schema}
    for c, t in types.items():
        # try_cast returns NULL on overflow; a non-NULL input that turns NULL is an error.
        casted = F.col(c).try_cast(t)
        fits = casted.isNotNull()
        if isinstance(given[c], NumericType) and df.select(casted).schema[0].dataType.typeName() != "string":
            fits = fits & (casted == F.col(c))
        casts[c] = F.when(F.col(c).isNotNull() & ~fits, F.raise_error(
            F.lit(f"value does not fit the declared type of column {c}"))).otherwise(casted)
    return enforce(df.withColumns(casts), max_lengths, not_null)


def delete_where(df: DataFrame, predicate: Column, checked: Sequence[str] = ()) -> DataFrame:
    """Delete rows where ``predicate`` is true; rows where it is NULL stay.

    Checks behind the columns in ``checked`` also fail on rows that are deleted.
    """
    return df.where(_after_checks(~F.coalesce(predicate, F.lit(False)), checked))


def rescale(df: DataFrame, cols: Iterable[str], divisor: int = 100) -> DataFrame:
    """Divide amounts by ``divisor`` (minor to major currency units), keeping each column's type.

    The division is exact as long as the type has room for the extra places,
    as a ``decimal(8,2)`` holding whole minor units does.
    """
    types = dict(df.dtypes)
    return df.withColumns({c: (F.col(c) / F.lit(divisor)).cast(types[c]) for c in cols})
