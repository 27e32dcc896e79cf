"""Connected components of a link table, found by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import spread_join
from ledgerloom.session import use_checkpoints


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or all other) neighbours of every node at its smallest neighbour."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(back) if larger else back
    least = around.groupBy("a").agg(F.min("b").alias("_least")).select(
        "a", F.least("a", "_least").alias("_least"))
    moved = spread_join(around, least, "a", "inner")
    if larger:
        moved = moved.where("b > a").select(F.col("_least").alias("a"), "b")
    else:
        moved = moved.select(F.col("_least").alias("a"), "b").union(
            least.select(F.col("_least").alias("a"), F.col("a").alias("b")))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label linked nodes: ``links`` has columns a < b, the result ``node`` and ``root``.

    ``root`` is the smallest node that a node reaches. Links are rewired in turn to
    the smallest neighbour until every component is a star around its root, which
    takes few rounds even for long chains. Links stay in the shared folder.
    """
    use_checkpoints(links.sparkSession)
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links, before = links.select("a", "b").distinct().checkpoint(), None
    now = print_of(links)
    while now != before:
        links, before = _star(_star(links, True), False).checkpoint(), now
        now = print_of(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
