"""The dashboard table: figures worked out by hand, panels that add up, and the SQL statement."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import dashboard
from ledgerloom.sources import read_table
from tests.frames import frame
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_and_adds_up(spark, request, which):
    root = request.getfixturevalue(which)
    table = dashboard.pos_dashboard_job(spark, root)
    assert_same(table, duck(root), dashboard.POS_DASHBOARD_SQL)
    sums = table.groupBy("period", "panel").agg(F.sum("sales").alias("s"), F.sum("quantity").alias("q"))
    assert sums.groupBy("period").agg(F.count_distinct("s", "q").alias("n")).where("n > 1").count() == 0


def test_visits_that_last_past_midnight(spark):
    # Made-up lines: visit 1 spans two days and two months, visit 2 has a line that is sent twice.
    at = lambda day, hour: dt.datetime.fromisoformat(f"2023-{day} {hour}:30")
    lines = [(1, 1, at("01-31", 23), 2, "L"), (2, 1, at("02-01", "00"), 1, "L"), (3, 2, at("02-01", "08"), 1, None), (3, 2, at("02-01", "08"), 1, None)]
    rows = [{"line_id": i, "transaction_id": t, "sold_at": s, "quantity": q, "size": size, "unit_price": Decimal("1.25"),
             "product_name": "Tea", "product_category": "Hot", "store_location": "Pier"} for i, t, s, q, size in lines]
    got = {(r.period, r.panel, r.item): (r.footfall, r.quantity, str(r.sales)) for r in dashboard.dashboard(frame(spark, "pos_sales", rows)).collect()}
    assert got["all", "total", None] == (2, 4, "5.00")
    assert got["2023-01", "total", None] == (1, 2, "2.50") == got["2023-01-31", "hour", "23"]
    assert got["2023-02", "total", None] == (2, 2, "2.50") == got["2023-02-01", "weekday", "4"]
    assert got["all", "size", "L"] == (1, 3, "3.75") and got["all", "size", None] == (1, 1, "1.25")
    assert len([k for k in got if k[0] == "all"]) == 1 + 3 + 2 + 1 + 2 + 1 + 1


def test_tasks_grow_in_number_with_the_lines(spark, sf001, monkeypatch, capsys):
    lines = read_table(spark, sf001, "pos_sales")
    monkeypatch.setattr(dashboard, "_TASK_LINES", lines.count() // 20)
    panels = dashboard.dashboard(lines)
    panels.explain()
    plan = capsys.readouterr().out
    # The lines are shuffled once; the other two shuffles see sums per item and day, or period.
    assert plan.count("Exchange") == 3 and "hashpartitioning(transaction_id" in plan and ", 21), REPARTITION_BY_NUM" in plan
    assert_same(panels, duck(sf001), dashboard.POS_DASHBOARD_SQL)
