"""Consecutive keys and per-group numbering when range bounds come from a real sample."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom.operators.keys import add_surrogate_key, number_within_groups
from ledgerloom.plans import inventory
from tests.sqlcheck import assert_same, duck


def _parquet(spark, df):
    path = os.path.join(tempfile.mkdtemp(prefix="keys-"), "t")
    df.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_surrogate_key_on_a_sampled_range(spark):
    # 60,000 rows in one input partition: far more than the range sampler keeps.
    src = _parquet(spark, spark.range(60_000).select(((F.col("id") * 7919) % 1_000_003).alias("k"),
                                                     F.lit("x").alias("pad")))
    keyed = add_surrogate_key(src, "sku", ["k"], buckets=16)
    stats = keyed.agg(F.min("sku"), F.max("sku"), F.count_distinct("sku"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, 60_000, 60_000, 60_000)
    first = keyed.orderBy("k").limit(3).collect()
    assert [r.sku for r in first] == [1, 2, 3]


def test_group_numbering_on_a_sampled_range(spark):
    src = _parquet(spark, spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("g"),
        F.col("id").alias("v")))
    out = number_within_groups(src, "n", ["g"], ["v"], buckets=16)
    bad = (out.groupBy("g").agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("lo"),
                                F.max("n").alias("hi"), F.count_distinct("n").alias("d"))
           .where("lo != 1 OR hi != c OR d != c"))
    assert bad.count() == 0
    ordered = out.where("g = 'hot'").orderBy("v").limit(4).collect()
    assert [r.n for r in ordered] == [1, 2, 3, 4]


def test_clean_inventory_at_larger_scale(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(inventory.clean_inventory_job(spark, root), duck(root), inventory.CLEAN_INVENTORY_SQL)


def test_group_numbering_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2)], "g string, v int")
    got = sorted((r.g or "-", r.v, r.n) for r in number_within_groups(df, "n", ["g"], ["v"]).collect())
    assert got == [("-", 1, 1), ("-", 3, 2), ("a", 2, 1)]
