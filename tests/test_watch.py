"""Daily sales and what is usual: figures worked out by hand, and the SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.plans import watch
from tests.frames import d, dec, frame
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(watch.sales_watch_job(spark, root), duck(root), watch.SALES_WATCH_SQL)


def test_a_day_without_sales_stands_out(spark):
    # Made-up till lines: coffee on three of four Mondays, tea in another store on the remaining one and on a Tuesday.
    sold = [("Pier", "Coffee", "2023-01-02", 4), ("Pier", "Coffee", "2023-01-09", 2), ("Pier", "Coffee", "2023-01-16", 3),
            ("Mill", "Tea", "2023-01-23", 1), ("Mill", "Tea", "2023-01-24", 5)]
    rows = [{"line_id": i, "store_location": s, "product_category": c, "sold_at": dt.datetime.fromisoformat(day + "T23:59"),
             "quantity": n, "unit_price": dec("1.50")} for i, (s, c, day, n) in enumerate(sold)]
    got = {(r.store_location, r.sale_date): (r.sales, r.usual_sales)
           for r in watch.sales_watch(frame(spark, "pos_sales", rows + rows[:2])).collect()}
    assert len(got) == 10
    assert got["Pier", d("2023-01-23")] == (0, 3.75)
    assert got["Pier", d("2023-01-02")] == (6, 3.75)
    assert got["Pier", d("2023-01-24")] == (0, 0.0)
    assert got["Mill", d("2023-01-23")] == (dec("1.50"), 0.0)
    assert got["Mill", d("2023-01-24")] == (dec("7.50"), 7.5)


def test_no_lines(spark):
    assert watch.sales_watch(frame(spark, "pos_sales", [])).collect() == []
