"""Baskets and returning customers: figures worked out by hand, and the SQL statements."""

from __future__ import annotations

import pytest

from ledgerloom.plans import buying
from tests.frames import d, frame
from tests.sqlcheck import assert_same, duck

CASES = [
    (buying.products_bought_together_job, buying.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (buying.customer_retention_job, buying.CUSTOMER_RETENTION_SQL),
    (buying.sales_concentration_job, buying.SALES_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


# All order lines below are made up for the tests.

def test_pairs_of_products(spark):
    lines = [("A", 1), ("A", 2), ("A", 2), ("A", None), ("B", 1), ("B", 2), ("B", 3), ("C", 3), ("D", None), (None, 1), (None, 2)]
    rows = [{"order_number": o, "product_key": p} for o, p in lines]
    got = {tuple(r) for r in buying.products_bought_together(frame(spark, "fact_sales", rows)).collect()}
    # Three orders have a product; 1 and 2 meet in two of them: 2 * 3 / (2 * 2).
    assert got == {(1, 2, 2, 2, 2, 1.5), (1, 3, 1, 2, 2, 0.75), (2, 3, 1, 2, 2, 0.75)}


def test_an_order_of_a_thousand_products(spark):
    rows = [{"order_number": "big", "product_key": p} for p in range(1000)] + [{"order_number": "x", "product_key": p} for p in (1, 2)]
    got = buying.products_bought_together(frame(spark, "fact_sales", rows))
    assert got.count() == 1000 * 999 // 2 == got.select("product_a", "product_b").where("product_a < product_b").distinct().count()
    assert [r.orders_both for r in got.where("orders_both > 1").collect()] == [2]


def test_customers_who_come_back(spark):
    lines = [(1, "2023-01-31", 10), (1, "2023-01-02", None), (1, "2023-03-01", 5), (1, "2023-03-01", 5), (2, "2023-01-15", 7),
             (3, "2022-12-31", None), (3, "2024-01-01", 1), (None, "2023-01-01", 9), (4, None, 9)]
    rows = [{"customer_key": c, "order_date": day and d(day), "sales_amount": s} for c, day, s in lines]
    got = {tuple(r) for r in buying.customer_retention(frame(spark, "fact_sales", rows)).collect()}
    assert got == {(d("2023-01-01"), 0, 2, 2, 1.0, 17), (d("2023-01-01"), 2, 2, 1, 0.5, 10),
                   (d("2022-12-01"), 0, 1, 1, 1.0, None), (d("2022-12-01"), 13, 1, 1, 1.0, 1)}


def test_active_customers_are_within_five_percent(spark, sf001):
    exact = duck(sf001).execute("""
        WITH d AS (SELECT DISTINCT order_date FROM fact_sales WHERE order_date IS NOT NULL),
        n AS (SELECT order_date AS e, unnest([7, 30, 365]) AS days FROM d)
        SELECT e, days, count(DISTINCT customer_key) FROM n LEFT JOIN fact_sales f ON f.order_date BETWEEN e - days + 1 AND e GROUP BY 1, 2
    """).fetchall()
    got = {(r.end_date, r.days): r.active_customers for r in buying.active_customers_job(spark, sf001).collect()}
    assert got.keys() == {(e, days) for e, days, _ in exact}
    assert max(abs(got[e, days] - n) / max(n, 1) for e, days, n in exact) <= 0.05


def test_active_customers_over_gaps(spark):
    lines = [(1, "2024-01-01"), (1, "2024-01-01"), (2, "2024-01-03"), (None, "2024-01-20"), (3, "2024-01-21"), (9, None)]
    daily = buying.daily_customers(frame(spark, "fact_sales", [{"customer_key": c, "order_date": x and d(x)} for c, x in lines]))
    got = {(r.end_date.day, r.days): r.active_customers for r in buying.active_customers(daily, (1, 3, 20)).collect()}
    assert got == {(1, 1): 1, (1, 3): 1, (1, 20): 1, (3, 1): 1, (3, 3): 2, (3, 20): 2,
                   (20, 1): 0, (20, 3): 0, (20, 20): 2, (21, 1): 1, (21, 3): 1, (21, 20): 2}
    assert buying.customers_between(daily, d("2024-01-02"), d("2024-01-21")).first()[0] == 2
    assert buying.customers_between(daily, d("2020-01-02"), d("2020-01-21")).first()[0] == 0


def test_share_of_the_best(spark):
    spent = [(1, 60), (1, 10), (2, 20), (3, 20), (4, -10), (5, None), (None, 500)]
    rows = [{"customer_key": c, "product_key": 9 if c == 1 else None, "sales_amount": amount} for c, amount in spent]
    got = {(r.kind, r.top_percent): tuple(r)[2:] for r in buying.sales_concentration(frame(spark, "fact_sales", rows)).collect()}
    assert len(got) == 200
    # The customers' totals are 70, 20, 20 and -10.
    for percent, want in {1: (1, 70, 0.7), 25: (1, 70, 0.7), 26: (2, 90, 0.9), 75: (3, 110, 1.1), 76: (4, 100, 1.0), 100: (4, 100, 1.0)}.items():
        assert got["customer", percent] == want
    assert {got["product", percent] for percent in range(1, 101)} == {(1, 70, 1.0)}
    assert buying.sales_concentration(frame(spark, "fact_sales", [])).collect() == []


def test_share_of_the_best_without_sales(spark):
    rows = [{"customer_key": 1, "sales_amount": 5}, {"customer_key": 2, "sales_amount": -5}]
    got = buying.sales_concentration(frame(spark, "fact_sales", rows)).collect()
    assert len(got) == 100 and all(r.share is None for r in got)
