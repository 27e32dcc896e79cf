"""Typed scans of the raw Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a file or a folder of Parquet files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    Supplying the schema skips footer-based inference and makes a file whose
    types do not fit fail the scan. Selecting ``columns`` here is optional:
    Catalyst prunes unused columns down to the Parquet reader anyway.
    """
    df = spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df
