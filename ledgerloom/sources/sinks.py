"""Sinks: staged tables, replaced catalog tables and named views.

Every write goes to a fresh, versioned folder under the shared folder named
by ``spark.checkpoint.dir`` (or an explicit root). A table is switched to its
new folder only after the write has succeeded, so a failed load leaves the
previous contents in place, and a plan never overwrites the files it reads.
Earlier versions are left where they are; this module never deletes files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.session import shared_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _root(spark: SparkSession, root: str | None) -> str:
    return (root or shared_dir(spark)).rstrip("/")


def _version() -> str:
    return uuid.uuid4().hex


def stage(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` once to a new staging folder and return it read back.

    Reading the written table back cuts the lineage: later analyses scan the
    staged Parquet instead of re-running the cleaning steps, and a lost
    executor re-reads files instead of recomputing them.
    """
    spark = df.sparkSession
    path = f"{_root(spark, root)}/staging/{_check_name(name)}/{_version()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def create_namespace(spark: SparkSession, namespace: str, root: str | None = None) -> str:
    """Declare a catalog namespace whose default location is under the shared folder."""
    location = f"{_root(spark, root)}/warehouse/{_check_name(namespace)}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    return location


def create_tables(spark: SparkSession, namespace: str, schemas: Mapping[str, "StructType"],
                  root: str | None = None) -> dict[str, str]:
    """Declare a namespace and empty typed tables (existing tables are left alone).

    Each table gets its own folder under the shared folder; loads later
    replace it with :func:`replace_tables`. Returns each table's location.
    """
    base = _root(spark, root)
    create_namespace(spark, namespace, base)
    paths = {}
    for table, schema in schemas.items():
        if spark.catalog.tableExists(f"{namespace}.{_check_name(table)}"):
            paths[table] = ""
            continue
        paths[table] = _write_version(spark.createDataFrame([], schema), namespace, table, base)
        _point(spark, namespace, table, paths[table])
    return paths


def _write_version(df: DataFrame, namespace: str, table: str, root: str,
                   partition_by: Sequence[str] = ()) -> str:
    path = f"{root}/warehouse/{namespace}.db/{_check_name(table)}/v-{_version()}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return path


def _point(spark: SparkSession, namespace: str, table: str, path: str,
           schema: StructType | None = None, partition_by: Sequence[str] = ()) -> None:
    """Make the catalog table read ``path``.

    A table whose columns stay the same is switched in one step, so readers get the
    old or the new version. Partitioned tables and changed columns need a new table.
    """
    full = f"`{namespace}`.`{table}`"
    if not partition_by and schema and spark.catalog.tableExists(full):
        before = spark.table(full).schema
        if before.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            return
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    if not partition_by:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        return
    fields = sorted(schema.fields, key=lambda f: f.name in partition_by)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = ", ".join(f"`{_check_name(c)}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet PARTITIONED BY ({parts}) "
              f"LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")


def replace_tables(spark: SparkSession, namespace: str, tables: Mapping[str, DataFrame],
                   root: str | None = None,
                   partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Replace several catalog tables as one load.

    All new versions are written first; only when every write has succeeded
    are the tables pointed at them. A value that fails a write therefore
    leaves all earlier tables in place, and a rerun replaces rather than
    appends. ``partition_by`` maps a table to the columns its files are
    partitioned on, so that filters on them prune folders. Returns the new
    location of each table.
    """
    base = _root(spark, root)
    parts = partition_by or {}
    create_namespace(spark, namespace, base)
    paths = {t: _write_version(df, namespace, t, base, parts.get(t, ())) for t, df in tables.items()}
    for t, path in paths.items():
        _point(spark, namespace, t, path, tables[t].schema, parts.get(t, ()))
    return paths


def replace_table(df: DataFrame, namespace: str, table: str, root: str | None = None,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace one catalog table with ``df`` and return the table, columns in ``df``'s order."""
    spark = df.sparkSession
    replace_tables(spark, namespace, {table: df}, root,
                   {table: list(partition_by)} if partition_by else None)
    return spark.table(f"`{namespace}`.`{table}`").select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a named view that is recomputed on every read."""
    df.createOrReplaceTempView(_check_name(name))
    return df.sparkSession.table(name)
