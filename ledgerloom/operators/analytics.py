"""Table-level analytic building blocks: top-k, shares, running totals, slicers.

All of them run on already-aggregated rows where they use a global window,
so the single partition such a window needs stays small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions._cols import col


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a distributed take-ordered.

    Callers append tiebreak columns to ``order`` so the cut is repeatable.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    method: str = "row_number", rank_col: str | None = None) -> DataFrame:
    """Rows ranked ``<= k`` within each group.

    ``method`` is ``row_number`` (exactly k rows, order must break ties),
    ``rank`` or ``dense_rank`` (ties kept, so a group may give more than k).
    Spark plans the filter as a group limit before and after the shuffle.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    name = rank_col or "_rank"
    ranked = df.withColumn(name, fn().over(Window.partitionBy(*group).orderBy(*order)))
    ranked = ranked.where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def share_of_total(value: "str | Column") -> Column:
    """``value`` divided by its total over all rows, as a double fraction.

    Use on aggregated rows (one per category, state, ...): the total is a
    window over the whole frame.
    """
    # The total is summed in the value's own (exact) type and only then
    # converted, so the fraction does not depend on summation order.
    v = col(value)
    return v.cast("double") / F.sum(v).over(Window.partitionBy()).cast("double")


def running_total(value: "str | Column", order: Sequence[Column]) -> Column:
    """Sum of ``value`` over this row and all rows before it in ``order``.

    Rows tied in ``order`` share one value (a range frame); NULLs add nothing.
    """
    return F.sum(col(value)).over(Window.orderBy(*order))


def explode_count(df: DataFrame, items: Column, name: str, count_name: str) -> DataFrame:
    """Count occurrences of each element of an array column, one row per element."""
    return (df.select(F.explode(items).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias(count_name)))


def apply_slicers(df: DataFrame, selections: Mapping[str | Column, Iterable[object]],
                  columns: Mapping[str, Column] | None = None) -> DataFrame:
    """Dashboard slicers: keep rows matching one value of every non-empty selection.

    ``selections`` maps a column (or a name in ``columns``, for derived fields
    such as a month) to the chosen values; an empty selection means all.
    Values are OR-ed within a field and fields are AND-ed, and the filter is
    pushed to the scan where the field is a stored column.
    """
    derived = columns or {}
    cond = None
    for field, values in selections.items():
        values = list(values)
        if not values:
            continue
        c = derived[field] if isinstance(field, str) and field in derived else col(field)
        test = c.isin(values)
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


_PIVOT_AGGS = {"sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max}


def pivot_table(df: DataFrame, rows: Sequence[str], pivot: Column, values: Sequence[object],
                measure: Column, agg: str = "sum", name: str = "{}") -> DataFrame:
    """Cross-tabulate ``agg(measure)`` with one output column per pivot value.

    Written as conditional aggregation over the listed ``values``: one pass, no
    extra job to discover the values, and every group gets a row even when
    none of its rows falls in a listed value (those cells are NULL, or 0 for
    ``count``). ``agg`` is one of sum, count, avg, min, max.
    """
    fn = _PIVOT_AGGS[agg]
    aggs = [fn(F.when(pivot == F.lit(v), measure)).alias(name.format(v)) for v in values]
    return df.groupBy(*rows).agg(*aggs)


def pivot_sum(df: DataFrame, rows: Sequence[str], pivot: Column, values: Sequence[object],
              measure: Column, name: str = "{}") -> DataFrame:
    """:func:`pivot_table` with ``sum``."""
    return pivot_table(df, rows, pivot, values, measure, "sum", name)


def repeat_rows(df: DataFrame, count: str, index: str, start: int = 1,
                chunk: int = 1 << 20) -> DataFrame:
    """Emit each row ``count`` times, numbering the copies ``start ..`` in ``index``.

    Rows with a count below 1 vanish. A row with a huge count is first split
    into chunks that are hashed over all partitions, so one hot row never
    makes a single task emit all of its copies.
    """
    keep = [c for c in df.columns if c != count]
    n = F.col(count).cast("long")
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.floor((n - 1) / chunk).cast("long"))))
              .repartition(F.col("_chunk"), *[F.col(c) for c in keep]))
    lo = F.col("_chunk") * chunk
    hi = F.least(lo + chunk, n) - 1
    return (chunks.withColumn(index, F.explode(F.sequence(lo + start, hi + start)))
            .select(*keep, F.col(index).cast("int").alias(index)))
