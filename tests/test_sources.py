"""CSV loading, table replacement and staging."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.analytics import repeat_rows
from ledgerloom.plans import sales
from ledgerloom.schemas import DIM_PRODUCTS
from ledgerloom.sources import load_csv, read_table, replace_tables, stage
from ledgerloom.sources.tables import table_path


def test_csv_round_trip(spark, sf001):
    products = read_table(spark, sf001, "dim_products")
    folder = tempfile.mkdtemp(prefix="csv-")
    (products.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{folder}/p"))
    back = load_csv(spark, f"{folder}/p", DIM_PRODUCTS)
    assert back.exceptAll(products).count() == 0 and products.exceptAll(back).count() == 0


def test_csv_empty_field_is_null_and_quoted_empty_is_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('product_key,product_name,cost\n1,,5\n2,"",\n')
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
    schema = StructType([StructField("product_key", LongType()), StructField("product_name", StringType()),
                         StructField("cost", IntegerType())])
    rows = {r.product_key: r for r in load_csv(spark, folder, schema).collect()}
    assert rows[1].product_name is None and rows[2].product_name == ""
    assert rows[1].cost == 5 and rows[2].cost is None


def test_csv_bad_row_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("product_key,cost\n1,5\nx,6\n")
    from pyspark.sql.types import IntegerType, LongType, StructField, StructType
    schema = StructType([StructField("product_key", LongType()), StructField("cost", IntegerType())])
    with pytest.raises(Exception):
        load_csv(spark, folder, schema).collect()


def test_star_schema_rerun_replaces(spark, sf001):
    sources = {t: table_path(sf001, t) for t in sales.STAR_SCHEMA}
    first = {r.table_name: r.rows_loaded for r in
             sales.load_star_schema(spark, sources, namespace="gold_rerun").collect()}
    second = {r.table_name: r.rows_loaded for r in
              sales.load_star_schema(spark, sources, namespace="gold_rerun").collect()}
    assert first == second
    assert first["fact_sales"] == read_table(spark, sf001, "fact_sales").count()


def test_failed_load_keeps_earlier_tables(spark):
    good = spark.createDataFrame([(1,)], "v int")
    replace_tables(spark, "keep_ns", {"t": good})
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("v"))
    with pytest.raises(Exception):
        replace_tables(spark, "keep_ns", {"t": bad})
    assert [r.v for r in spark.table("keep_ns.t").collect()] == [1]


def test_stage_reads_back_what_it_wrote(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    staged = stage(df, "unit_stage")
    assert staged.count() == 100 and staged.agg(F.sum("x")).first()[0] == 9900


def test_repeat_rows_splits_a_hot_row(spark):
    df = spark.createDataFrame([("hot", 2_500), ("cold", 2), ("none", 0)], "k string, n long")
    out = repeat_rows(df, "n", "i", start=2, chunk=1000)
    got = {r.k: sorted(x.i for x in out.where(F.col("k") == r.k).collect())
           for r in df.collect()}
    assert got["hot"] == list(range(2, 2502)) and got["cold"] == [2, 3] and got["none"] == []


def test_create_tables_declares_empty_typed_tables(spark):
    from ledgerloom.sources import create_tables
    create_tables(spark, "declared_ns", {"dim_products": DIM_PRODUCTS})
    t = spark.table("declared_ns.dim_products")
    assert t.count() == 0 and t.schema == DIM_PRODUCTS


def test_star_schema_from_csv_exports(spark, sf001):
    folder = tempfile.mkdtemp(prefix="star-csv-")
    sources = {}
    for t in sales.STAR_SCHEMA:
        (read_table(spark, sf001, t).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{t}"))
        sources[t] = f"{folder}/{t}"
    counts = {r.table_name: r.rows_loaded for r in
              sales.load_star_schema(spark, sources, namespace="gold_csv", fmt="csv").collect()}
    for t in sales.STAR_SCHEMA:
        original = read_table(spark, sf001, t)
        loaded = spark.table(f"gold_csv.{t}")
        assert counts[t] == original.count()
        assert loaded.exceptAll(original).count() == 0 and original.exceptAll(loaded).count() == 0


def test_partitioned_table_prunes_and_keeps_column_order(spark, sf001):
    from ledgerloom.plans import pos
    staged = pos.stage_pos_sales_job(spark, sf001)
    assert staged.columns[-3:] == ["sale_date", "sale_hour", "sales"]
    assert staged.count() == read_table(spark, sf001, "pos_sales").select("line_id").distinct().count()
    day = staged.select(F.min("sale_date")).first()[0]
    plan = staged.where(F.col("sale_date") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan
    again = pos.stage_pos_sales_job(spark, sf001)
    assert again.count() == staged.count()
