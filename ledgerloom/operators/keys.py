"""Consecutive numbering without a single-partition sort.

Rows are range-partitioned on the numbering order and sorted within each
range; a row's position inside its range comes from
``monotonically_increasing_id``, and a prefix sum over per-range counts
turns positions into numbers. The positioned rows are written once with a
reliable ``checkpoint()`` (to the folder named by ``spark.checkpoint.dir``)
before they are used twice: Spark samples range bounds with a seed tied to
the plan, so two separately planned range shuffles of the same rows may cut
them differently, while a checkpointed table is the same for every reader and
survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import use_checkpoints

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _positioned(df: DataFrame, keys: Sequence[str], buckets: int | None) -> DataFrame:
    use_checkpoints(df.sparkSession)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in keys]
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.select(
        *df.columns, F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_bucket"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_pos"))
    return ranged.checkpoint()


def add_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str],
                      buckets: int | None = None) -> DataFrame:
    """Prepend a key numbering the rows 1, 2, ... n in ``order_by`` order, without gaps.

    ``order_by`` must identify rows uniquely, which makes the numbering
    repeatable. One shuffle moves the data; the per-range offsets are one row
    per range partition (a size fixed by ``buckets``) and are broadcast.
    """
    ranged = _positioned(df, order_by, buckets)
    counts = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), "_bucket")
    return keyed.select((F.col("_offset") + F.col("_pos") + 1).alias(name), *df.columns)


def number_within_groups(df: DataFrame, name: str, group: Sequence[str], order: Sequence[str],
                         buckets: int | None = None) -> DataFrame:
    """Add ``name`` numbering rows 1..n within each group in ``order`` order.

    ``group + order`` must identify rows uniquely; NULL group values form
    their own group. Unlike a window
    ``row_number`` this never gathers a group into one task: a group holding
    a third of the table spans many ranges, each range numbers its rows
    locally, and a prefix sum over the small (group, range) count table gives
    each range its offset within the group.
    """
    ranged = _positioned(df, [*group, *order], buckets)
    stats = ranged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_pos").alias("_first"))
    before = (Window.partitionBy(*group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = stats.select(*group, "_bucket", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # NULL group values form a group too, so the offsets join is NULL-safe.
    renamed = offsets.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                             F.col("_bucket").alias("_b"), "_first", "_offset")
    cond = [ranged["_bucket"] == renamed["_b"]] + [
        ranged[g].eqNullSafe(renamed[f"_g{i}"]) for i, g in enumerate(group)]
    keyed = ranged.join(renamed, cond)
    return keyed.select(*[ranged[c] for c in df.columns],
                        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias(name))


def add_running_sums(df: DataFrame, sums: Sequence[str], group: str, order: str,
                     buckets: int | None = None) -> DataFrame:
    """For each column of ``sums`` add its sum over the group's earlier rows and over the whole group.

    They are named ``before_`` and ``all_`` with the column's name behind. ``group`` and
    ``order`` must identify rows uniquely and not be NULL. A group spans many ranges: each adds up
    its own rows, and the sums of the ranges before it are added from a small table.
    """
    ranged = _positioned(df, [group, order], buckets)
    ranges = ranged.groupBy(group, "_bucket").agg(*[F.sum(c).alias(c) for c in sums])
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(group, "_bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums],
                            *[F.sum(c).over(whole).alias(f"all_{c}") for c in sums])
    local = Window.partitionBy(group, "_bucket").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumns({f"before_{c}": F.coalesce(F.sum(c).over(local), F.lit(0)) for c in sums})
    return summed.join(F.broadcast(offsets), [group, "_bucket"]).select(
        *df.columns, *[(F.col(f"before_{c}") + F.col(f"_{c}")).alias(f"before_{c}") for c in sums], *[f"all_{c}" for c in sums])
