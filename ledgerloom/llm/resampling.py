"""Draw the documents that look most like a target collection.

The words of a text, and runs of up to ``longest`` words, are its features, hashed
to buckets. A bucket's gain is the log of how much more frequent it is in the target
than in the raw collection. A document's weight is the mean gain of its features, and
noise made from its id turns the highest scores into a draw in proportion to weight.

Lines are counted instead of texts: text that many documents share is counted once
and multiplied by how often it occurs. No feature is lost by this, because a line break
separates words, and runs that cross one are added from the texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.keys import add_surrogate_key
from ledgerloom.sources.sinks import stage
from ledgerloom.sources.tables import table_path

#: ASCII letters and digits and everything beyond ASCII, after lower-casing.
_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that a worker remembers the bucket of before it starts over; bounds memory, not results.
REMEMBERED = 1_000_000


def lowered(text: str) -> Column:
    """A text with A to Z lower-cased and all else as it is; empty for NULL."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)


class _Buckets(dict):
    """Remembers the bucket of every feature."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[feature] = zlib.crc32(feature.encode()) % self.buckets
        return found


def _runs(words: list[str], longest: int) -> list[str]:
    """All runs of 1 to ``longest`` words, each joined by one space."""
    out = list(words)
    for n in range(2, longest + 1):
        out += map(" ".join, zip(*(words[i:] for i in range(n))))
    return out


def _runs_across_lines(text: str, longest: int) -> list[str]:
    """The runs that begin in one line of the text and end in a later one."""
    words, lines = [], []
    for i, line in enumerate(text.split("\n")):
        found = _WORDS(line)
        words += found
        lines += [i] * len(found)
    return [" ".join(words[i:i + n]) for n in range(2, longest + 1)
            for i in range(len(words) - n + 1) if lines[i] != lines[i + n - 1]]


def _tally(features: Callable[[str], list[str]], buckets: int):
    """Sums up (text, times) rows to one count for each bucket and task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of, total = _Buckets(buckets), np.zeros(buckets, "i8")
        for batch in batches:
            for text, times in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy()):
                found = list(map(bucket_of.__getitem__, features(text)))
                if found:
                    np.add.at(total, found, times)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, "int32"), pa.array(total[some])], ["bucket", "n"])
    return count


def feature_counts(df: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """How many features of all texts fall into each ``bucket``, as ``n``; empty buckets have no row."""
    texts = df.select(lowered(text).alias("text"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    counted = lines.mapInArrow(_tally(lambda t: _runs(_WORDS(t), longest), buckets), "bucket int, n long")
    if longest > 1:
        across = _tally(lambda t: _runs_across_lines(t, longest), buckets)
        counted = counted.union(texts.select("text", F.lit(1).cast("long")).mapInArrow(across, "bucket int, n long"))
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(raw: DataFrame, target: DataFrame, buckets: int = 10_000) -> list[int]:
    """Gain of every bucket in thousandths of a natural logarithm, floored.

    ``raw`` and ``target`` are counts from :func:`feature_counts`. One is added to every
    count, so a bucket that is empty on a side has a gain too. At most ``buckets`` rows
    of each side reach the caller.
    """
    sides = []
    for counts in (raw, target):
        side = [0] * buckets
        for bucket, n in counts.collect():
            side[bucket] = n
        sides.append(side)
    total, wanted = map(sum, sides)
    return [math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (wanted + buckets))))
            for s, t in zip(*sides)]


def _weigher(gain: list[int], longest: int):
    """A column function: lower-cased text to its number of words, of features, and its weight."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bucket_of = _Buckets(len(gain))
        for texts in batches:
            rows = []
            for text in texts:
                words = _WORDS(text)
                found = _runs(words, longest)
                total = sum(map(gain.__getitem__, map(bucket_of.__getitem__, found)))
                rows.append((len(words), len(found), total // len(found) if found else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")
    return weigh


def _noise(key: str, seed: int) -> Column:
    """Standard Gumbel noise in thousandths, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 1,
             buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score every row of ``df`` by likeness to ``target`` and rank the drawn ones.

    Returns ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row,
    repeated rows each time; other columns are left out. ``rank`` counts 1, 2, 3, ... from
    the highest score, ties going to the smaller key (NULL first), over ``percent`` percent of
    the rows with at least ``least_words`` words, and is NULL for all others. NULL and
    empty texts have no features and weight 0. ``target`` needs the column ``text`` only.
    """
    gain = gains(feature_counts(df, text, longest, buckets), feature_counts(target, text, longest, buckets), buckets)
    weighed = df.select(F.col(key), _weigher(gain, longest)(lowered(text)).alias("w")).select(key, "w.*")
    scored = stage(weighed.withColumn("score", F.col("weight") + _noise(key, seed)), "scored")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = add_surrogate_key(scored.where(enough).withColumn("_low", -F.col("score")), "rank", ["_low", key])
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = [key, "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_job(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, by their likeness to the benchmark's texts."""
    return resample(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
