"""Build small frames of the raw tables from partial rows (missing columns are NULL)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.schemas import RAW_TABLES


def frame(spark, table: str, rows: list[dict]):
    schema = RAW_TABLES[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def dec(s: str) -> Decimal:
    return Decimal(s)
