"""Estimating analyses checked against exact values within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerloom.plans import jobs, sales
from ledgerloom.sources import read_table


def test_approx_customers_within_five_percent(spark, sf001):
    got = {(r.order_year, r.order_month): r for r in
           sales.approx_customers_by_month_job(spark, sf001).collect()}
    dated = read_table(spark, sf001, "fact_sales").where(F.col("order_date").isNotNull())
    exact = {(r.y, r.m): r for r in dated.groupBy(F.year("order_date").alias("y"),
                                                 F.month("order_date").alias("m"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_distinct("customer_key").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, row in got.items():
        assert row.lines == exact[key].lines
        assert abs(row.approx_customers - exact[key].n) <= 0.05 * exact[key].n


def test_salary_quartiles_within_rank_bounds(spark, sf001):
    got = {r.role: r for r in jobs.salary_percentiles_by_role_job(spark, sf001).collect()}
    salaries: dict[str, list[int]] = {}
    for r in read_table(spark, sf001, "job_postings").where("annual_salary IS NOT NULL") \
            .select("role", "annual_salary").collect():
        salaries.setdefault(r.role, []).append(r.annual_salary)
    assert set(got) == set(salaries)
    for role, values in salaries.items():
        values.sort()
        n = len(values)
        assert got[role].salaries == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= getattr(got[role], name) <= values[hi - 1], (role, name)
