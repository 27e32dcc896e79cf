"""Clean and quarantined order lines: a case worked out by hand, reruns, and the SQL statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import sales_quality
from ledgerloom.sources import read_table
from tests.frames import d, frame
from tests.sqlcheck import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_twice(spark, request, which):
    root = request.getfixturevalue(which)
    for _ in range(2):
        lines = sales_quality.clean_sales_job(spark, root)
        assert_same(lines, duck(root), sales_quality.CLEAN_SALES_SQL)
    assert lines.agg(F.sum("copies")).first()[0] == spark.read.parquet(f"{root}/fact_sales.parquet").count()
    assert spark.table("sales.clean_lines").where("no_date OR unknown_customer OR unknown_product").count() == 0


def test_flags_and_copies(spark):
    # Made-up lines: the first is complete and arrives twice; customer 1 is loaded twice.
    line = {"order_number": "A", "order_date": d("2024-01-01"), "customer_key": 1, "product_key": 5}
    rows = [line, line, line | {"customer_key": 2}, line | {"product_key": None}, line | {"order_date": None, "customer_key": None}]
    tables = [frame(spark, "fact_sales", rows), frame(spark, "dim_customers", [{"customer_key": 1}, {"customer_key": 1}, {}]),
              frame(spark, "dim_products", [{"product_key": 5}])]
    got = sales_quality.load_clean_sales(*tables, namespace="made_up").select("copies", *sales_quality.FLAGS)
    assert rows_of_spark(got) == [(1, False, False, True), (1, False, True, False), (1, True, True, False), (2, False, False, False)]
    assert spark.table("made_up.clean_lines").count() == 1 and spark.table("made_up.quarantined_lines").count() == 3


def test_customers_are_not_sent_through_the_driver(spark, sf001, capsys):
    tables = [read_table(spark, sf001, t) for t in ("fact_sales", "dim_customers", "dim_products")]
    sales_quality.checked_sales(*tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1
