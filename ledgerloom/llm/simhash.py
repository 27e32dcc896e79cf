"""Near-duplicate documents: fingerprints within a few bits, found by vantage-point trees.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles. Two fingerprints that differ in at most k bits differ in at most one
bit within one of k // 2 + 1 parts. Each part has its own vantage-point tree:
every level splits the values by their Hamming distance to one vantage point, and
a leaf is a shard. By the triangle inequality a neighbour one bit away lies one
step nearer to or farther from each vantage point, which prunes all branches but
those at the boundary. A fingerprint is stored in its own shard, asks its own and
the overlapping ones, and full distances decide the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.frames import row_name
from ledgerloom.operators.joins import spread_join
from ledgerloom.session import use_checkpoints
from ledgerloom.sources.tables import table_path

#: Levels of a tree; distances of up to 64 take seven bits each in a shard's number.
LEVELS, _DIGIT = 8, 7
#: Hashes whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Fingerprint of a whole text; 0 for a text without words.

    A-Z count as lower case, words end at ASCII white space, and a text of fewer
    than ``shingle`` words is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), "<u8", n)
    ones = sum(np.unpackbits(hashes[i:i + _BLOCK].view("u1").reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype="i8") for i in range(0, n, _BLOCK))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """A column function: text column to its fingerprint as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8"))
    return of


def _parts(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each part."""
    n = max_bits // 2 + 1
    cuts = [i * 64 // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _vantage_points(part: int, width: int) -> np.ndarray:
    """The fixed vantage points of a part's tree, well spread over its values."""
    x = (np.arange(1, LEVELS + 1, dtype="u8") + np.uint64(part * LEVELS)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))) & np.uint64((1 << width) - 1)


def shards(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Per fingerprint its own shard in each part, and all shards that it asks.

    Of two values one bit apart only the one with the bit unset asks the other.
    """
    own, asked = [], []
    digits = np.uint64(1) << (np.uint64(_DIGIT) * np.arange(LEVELS, dtype="u8"))
    for part, (first, width) in enumerate(_parts(max_bits)):
        value = (prints >> np.uint64(first)) & np.uint64((1 << width) - 1)
        differs = value[:, None] ^ _vantage_points(part, width)
        home = (np.bitwise_count(differs).astype("u8") * digits).sum(axis=1, dtype="u8")
        home = home | np.uint64(part << (_DIGIT * LEVELS))
        own.append(home)
        asked.append(home)
        for bit in map(np.uint64, range(width)):
            nearer = ((differs >> bit) & np.uint64(1)).astype("u8")
            step = ((np.uint64(1) - np.uint64(2) * nearer) * digits).sum(axis=1, dtype="u8")
            asked.append(np.where((value >> bit) & np.uint64(1), home, home + step))
    return np.stack(own, axis=1), np.stack(asked, axis=1)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a < b between the distinct values of ``print`` within ``max_bits`` bits."""
    def place(asking: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), 20_000):
                    x = batch["print"].to_numpy("i8")[i:i + 20_000]
                    found = shards(x.view("u8"), max_bits)[asking]
                    found = np.sort(found, axis=1)
                    first = np.ones(found.shape, bool)
                    first[:, 1:] = found[:, 1:] != found[:, :-1]
                    yield pd.DataFrame({"shard": found[first].view("i8"),
                                        "p": np.repeat(x, first.sum(axis=1))})
        return run

    stored = prints.mapInPandas(place(False), "shard long, p long").withColumnRenamed("p", "a")
    asking = prints.mapInPandas(place(True), "shard long, p long").withColumnRenamed("p", "b")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    pairs = stored.alias("s").join(asking.alias("q"), (F.col("s.shard") == F.col("q.shard")) & near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(df: DataFrame, shingle: int = 3, max_bits: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows whose fingerprints are linked, directly or through others.

    Returns ``key``, ``row`` (see :func:`~ledgerloom.llm.frames.row_name`), ``print`` (signed), ``component_id``, the smallest key in the
    group, and ``root``, the group's smallest fingerprint. One row per input row,
    repeated ones too; texts without words share the fingerprint 0. Copies share a
    fingerprint, so they are counted once in the search. NULL keys are members but
    never give a group its name.
    """
    use_checkpoints(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), row_name(key, text).alias("row"),
                     fingerprints(shingle)(F.col(text)).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    roots = components(near_links(prints.select("print"), max_bits)).withColumnRenamed("node", "print").checkpoint()
    named = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("n")).where("n > 1")
    groups = named.join(names.drop("n"), "root").select("print", F.col("root").alias("_root"), "component_id")
    # Rows alone in their group are not in the table of groups.
    return spread_join(rows, groups, "print").select(
        F.col("key").alias(key), "row", "print",
        F.when(F.col("_root").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("_root", "print").alias("root"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document: three-word shingles, at most three bits."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
