"""Row names, settled filters and joins with counted keys for the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_name(key: str, text: str = "text") -> Column:
    """Tells rows apart by key and text; rows equal in both share a name."""
    return F.concat_ws("-", F.col(key).cast("string"), F.xxhash64(text))


def where_settled(df: DataFrame, condition: str) -> DataFrame:
    """Keep the rows where a computed boolean column holds.

    A plain filter would move below the projection that computes the column and
    take a copy of all its expressions along. A condition that depends on the row's
    position stays where it is, and every row has a position of at least 0.
    """
    return df.withColumn("_kept", F.col(condition) & (F.monotonically_increasing_id() >= 0)
                         ).where("_kept").drop("_kept")


def join_counted(many: DataFrame, few: DataFrame, key: str, rows: int) -> DataFrame:
    """Inner join of ``many`` with a long table ``few`` that has each key once, and its count ``n``.

    At most 10,000 keys can have more than a ten-thousandth of the ``rows`` of
    ``many``. They are sent to every task, and only the other keys are shuffled.
    """
    hot = F.col("n") > max(100, rows // 10_000)
    frequent = F.broadcast(few.where(hot).drop("n"))
    rare = many.join(frequent.select(key), key, "left_anti").join(few.where(~hot).drop("n"), key)
    return many.join(frequent, key).unionByName(rare)
