"""Joins that hold up when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt to.
SPREAD = 8


def spread_join(many: DataFrame, few: DataFrame, key: str, how: str = "left",
                spread: int = SPREAD) -> DataFrame:
    """Join ``many`` to ``few``, which has at most one row per key.

    Rows of one key in ``many`` are dealt to ``spread`` tasks, each of which gets
    its own copy of the narrow row in ``few``. Adaptive execution splits what is
    still uneven. NULL keys match nothing.
    """
    dealt = many.withColumn("_deal", (F.monotonically_increasing_id() % spread).cast("int"))
    copies = few.withColumn("_deal", F.explode(F.array(*map(F.lit, range(spread)))))
    return dealt.join(copies, [key, "_deal"], how).drop("_deal")
