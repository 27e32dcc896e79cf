"""Long passages that repeat across documents, by sparse suffix arrays.

Only suffixes at content-selected positions are retained: of every stretch of
neighbouring positions the one whose next words hash lowest. Equal passages select
equal positions, so every long enough passage retains a suffix wherever it occurs.
The suffixes are sorted by (a hash of) their first words and each is compared with its
neighbours. The order goes on by text, so a passage of a third of all documents lies in many
sorted ranges; neighbours across the border of two ranges are compared as well. Matches
are then extended to the left and right: all passages of the least length that contain a
matched start are compared, and those decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import join_counted
from ledgerloom.llm.wordhash import inside, mix, slices, window_hashes, word_hashes
from ledgerloom.operators.joins import spread_join
from ledgerloom.sources.sinks import stage
from ledgerloom.sources.tables import table_path

_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_VALUE = np.where(_IN_WORD, mix(np.arange(1, 257)), np.uint64(0))
#: Words whose hash selects a position.
_LEAD = 6


def retained(words: np.ndarray, first: np.ndarray, stretch: int, size: int) -> np.ndarray:
    """Positions that are lowest in some stretch, with ``size`` words left in their text."""
    lead = window_hashes(words, min(_LEAD, size))
    whole = inside(first, len(words), size)
    lead = lead[:len(whole)]
    if len(lead) < stretch:
        return np.zeros(0, "i8")
    lowest = np.lib.stride_tricks.sliding_window_view(lead, stretch).argmin(axis=1)
    chosen = np.zeros(len(lead), bool)
    chosen[lowest + np.arange(len(lowest))] = True
    return np.flatnonzero(chosen & whole)


def _suffixes(stretch: int, size: int):
    """Retained suffixes of each text by the hash of their first ``size`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], _IN_WORD):
                words = word_hashes(part, _VALUE)
                at = retained(words, part.first, stretch, size)
                text = np.searchsorted(part.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window_hashes(words, size)[at].view("i8")),
                     batch["key"].take(pa.array(part.rows[text]))], ["suffix", "key"])
    return run


def _shared_with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of a sorted range that a neighbour of another text equals, and those at its two ends."""
    def chosen(suffix: np.ndarray, key: np.ndarray, matched: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        some = matched | end
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (suffix, key, matched, end)], ["suffix", "key", "matched", "end"])

    held = None  # the last suffix so far, whose next neighbour is not known yet
    for batch in batches:
        if not batch.num_rows:
            continue
        suffix, key = batch["suffix"].to_numpy(), batch["key"].to_numpy()
        known = np.zeros(len(suffix), bool)
        end = known.copy()
        if held is None:
            end[0] = True
        else:
            suffix, key, known, end = (np.append(x, y) for x, y in zip(held, (suffix, key, known, end)))
        # A suffix that repeats within its text stands once.
        new = np.append(True, (suffix[1:] != suffix[:-1]) | (key[1:] != key[:-1]))
        suffix, key, known, end = suffix[new], key[new], known[new], end[new]
        equal = suffix[1:] == suffix[:-1]
        known[1:] |= equal
        known[:-1] |= equal
        yield chosen(suffix[:-1], key[:-1], known[:-1], end[:-1])
        held = suffix[-1:], key[-1:], known[-1:], end[-1:]
    if held is not None:
        yield chosen(*held[:3], np.ones(1, bool))


def _matched(suffixes: DataFrame) -> DataFrame:
    """Each ``suffix`` and ``key`` where another text has an equal suffix."""
    order = ["suffix", "key"]
    compared = stage(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _shared_with_neighbours, "suffix long, key long, matched boolean, end boolean"), "matched_suffixes")
    # Equal suffixes in different ranges are ends of them, which are two rows a range at most.
    across = compared.where("end").groupBy("suffix").agg(F.collect_set("key").alias("keys")).where(F.size("keys") > 1)
    return compared.where("matched").select(*order).unionByName(across.select("suffix", F.explode("keys").alias("key")))


def _extended(stretch: int, size: int, least: int):
    """Hashes of all passages of ``least`` words that contain a matched suffix start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched = batch["matched"]
            for part in slices(batch["text"], _IN_WORD):
                words = word_hashes(part, _VALUE)
                at = retained(words, part.first, stretch, size)
                suffix = window_hashes(words, size)[at].view("i8")
                text = np.searchsorted(part.first, at, "right") - 1
                hit = np.zeros(len(at), bool)
                cuts = np.searchsorted(text, np.arange(len(part.rows) + 1))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        known = matched[int(part.rows[i])].values.to_numpy()
                        hit[a:b] = np.isin(suffix[a:b], known)
                # A passage that starts up to a stretch before the suffix contains it.
                whole = inside(part.first, len(words), least)
                near = np.zeros(len(words) + 1, "i8")
                np.add.at(near, np.maximum(at[hit] - stretch + 1, 0), 1)
                np.add.at(near, at[hit] + 1, -1)
                start = np.flatnonzero((np.cumsum(near)[:len(whole)] > 0) & whole)
                text = np.searchsorted(part.first, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window_hashes(words, least)[start].view("i8")),
                     batch["key"].take(pa.array(part.rows[text])),
                     pa.array((start - part.first[text]).astype("i4"))], ["passage", "key", "start"])
    return run


def _several(rows: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` that more than one text has, with their lowest and highest key."""
    return rows.groupBy(by).agg(F.min("key").alias("lowest"), F.max("key").alias("highest"),
                                F.count(F.lit(1)).alias("n")).where("lowest != highest")


def repeated_passages(df: DataFrame, least: int = 51, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Find the stretches of ``least`` or more words that other documents also have.

    Returns ``key``, ``first_word`` (from 0), ``n_words`` and ``other``, the smallest
    key of another document with the start of the stretch. Overlapping passages are
    joined into one stretch, and a document that has an exact copy is one stretch as
    a whole. Words end at ASCII white space and compare exactly. Rows with a NULL key
    or text are left out, and shorter texts have no passages.
    """
    stretch = least // 2 + 1
    size = least - stretch + 1
    kind = df.schema[key].dataType.simpleString()
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).where(
        "key IS NOT NULL AND text IS NOT NULL").withColumn("print", F.md5("text"))
    # Copies of a text share its print and are searched once, under their smallest key.
    docs = stage(texts.select("key", "print", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words")), "texts")
    groups = docs.groupBy("print").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    copied = groups.where("first != last")

    suffixes = stage(texts.select("text", F.xxhash64("print").alias("key")).mapInArrow(
        _suffixes(stretch, size), "suffix long, key long"), "suffixes")
    by_text = _matched(suffixes).groupBy("key").agg(F.collect_set("suffix").alias("matched"))
    searched = groups.select(F.xxhash64("print").alias("key"), "first").join(by_text, "key").select(
        F.col("first").alias("key"), "matched")
    passages = stage(texts.select("key", "text").join(searched, "key").mapInArrow(
        _extended(stretch, size, least), f"passage long, key {kind}, start int"), "passages")

    found = join_counted(passages, _several(passages, "passage"), "passage", passages.count()).select(
        "key", "start", F.when(F.col("lowest") != F.col("key"), F.col("lowest"))
        .otherwise(F.col("highest")).alias("other"))
    order = Window.partitionBy("key").orderBy("start")
    apart = F.col("start") > F.coalesce(F.lag("start").over(order), F.lit(-least - 1)) + least
    runs = found.withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(order))
    parts = runs.groupBy("key", "_run").agg(
        F.min("start").alias("first_word"), (F.max("start") - F.min("start") + least).alias("n_words"),
        F.min_by("other", F.struct("start", "other")).alias("other")).drop("_run")
    whole = spread_join(docs.where(F.col("n_words") >= least), copied, "print", "inner").select(
        "key", F.lit(0).alias("first_word"), "n_words",
        F.when(F.col("first") != F.col("key"), F.col("first")).otherwise(F.col("last")).alias("other"))
    parts = parts.join(copied.select(F.col("first").alias("key")), "key", "left_anti")
    return whole.unionByName(parts).withColumnRenamed("key", key)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Passages of over 50 words that occur in more than one document."""
    found = repeated_passages(spark.read.parquet(table_path(root, "documents")))
    return found.withColumnRenamed("other", "other_doc_id")
