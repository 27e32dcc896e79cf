"""Typed CSV loading with PostgreSQL ``COPY ... CSV HEADER`` semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: A marker that never occurs in data, so that an empty unquoted field and a
#: quoted empty string (``""``) stay apart: the first is NULL, the second ''.
_NO_NULL_MARKER = "\u0000"


def load_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False,
             empty_is_null: bool = True) -> DataFrame:
    """Load delimited text with a header row into the declared ``schema``.

    Columns are bound by position, as ``COPY`` does. Any row that does not fit
    the schema fails the whole load (``FAILFAST``). An unquoted empty field is
    NULL and a quoted empty string stays ``''``. Set ``multiline`` only when
    quoted fields hold line breaks, since it stops Spark from splitting a
    large file across tasks.
    """
    reader = (spark.read.schema(schema)
              .option("header", True)
              .option("enforceSchema", True)
              .option("mode", "FAILFAST")
              .option("escape", '"')
              .option("multiLine", multiline))
    if empty_is_null:
        reader = reader.option("nullValue", _NO_NULL_MARKER).option("emptyValue", "")
    return reader.csv(path)
