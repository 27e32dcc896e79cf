"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import leaks, packing, personal_data, quality, simhash
from ledgerloom.llm.emissions import tokenizer_file
from ledgerloom.llm.frames import row_name, where_settled
from ledgerloom.operators.joins import spread_join
from ledgerloom.session import use_checkpoints
from ledgerloom.sources.sinks import stage
from ledgerloom.sources.tables import table_path

#: A list of at most so many documents is sent to every task; a longer one is joined.
BROADCAST_ROWS = 200_000


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text of the documents, with their other columns out of the operators' way."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _together(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    as_is = lambda c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[c]
    return rows.select(*[changed.get(c, as_is(c)).alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return _together(where_settled(quality.judge(_apart(docs)), "kept"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("kept"))
    # Repeated rows are merged while they are dealt out, before they can pile up.
    rows = _apart(docs).withColumn("row", row_name("doc_id")).dropDuplicates(["row"])
    return _together(rows.join(first.select("kept.row"), "row", "left_semi"), docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away a benchmark question."""
    use_checkpoints(spark)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaked = leaks.benchmark_leaks(docs.select("doc_id", "text"), benchmark).select("row").distinct().checkpoint()
    rows = _apart(docs).withColumn("row", row_name("doc_id"))
    if leaked.count() <= BROADCAST_ROWS:
        return _together(rows.join(F.broadcast(leaked), "row", "left_anti"), docs)
    return _together(spread_join(rows, leaked, "row", "left_anti"), docs)


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data.with_personal_data(_apart(docs)).withColumn("text", personal_data.masked("text"))
    return _together(found, docs, n_chars=F.coalesce(F.length("text").cast("long"), F.col("_others.n_chars")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, tokenizer_file(None, "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("personal data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; one row per packed piece."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "_").replace("-", "_"))
    return docs
