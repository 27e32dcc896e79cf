"""Accept either a column name or a Column wherever a column is expected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v: object) -> Column:
    return v if isinstance(v, Column) else F.lit(v)
