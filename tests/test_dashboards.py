"""Job, till and retail dashboards against their SQL restatements."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerloom.plans import jobs, pos, retail
from tests.sqlcheck import assert_same, duck

CASES = [
    (jobs.salary_by_role_job, jobs.SALARY_BY_ROLE_SQL),
    (jobs.skills_for_role_job, jobs.SKILLS_FOR_ROLE_SQL),
    (jobs.salary_by_skill_job, jobs.SALARY_BY_SKILL_SQL),
    (jobs.salary_by_skill_and_role_job, jobs.SALARY_BY_SKILL_AND_ROLE_SQL),
    (jobs.high_value_skills_job, jobs.HIGH_VALUE_SKILLS_SQL),
    (jobs.best_role_match_job, jobs.BEST_ROLE_MATCH_SQL),
    (pos.stage_pos_sales_job, pos.STAGE_POS_SALES_SQL),
    (pos.pos_kpis_job, pos.POS_KPIS_SQL),
    (pos.quantity_by_hour_job, pos.QUANTITY_BY_HOUR_SQL),
    (pos.category_mix_job, pos.CATEGORY_MIX_SQL),
    (pos.size_mix_job, pos.SIZE_MIX_SQL),
    (pos.top_pos_products_job, pos.TOP_POS_PRODUCTS_SQL),
    (pos.store_performance_job, pos.STORE_PERFORMANCE_SQL),
    (pos.orders_by_weekday_job, pos.ORDERS_BY_WEEKDAY_SQL),
    (pos.orders_by_period_job, pos.ORDERS_BY_PERIOD_SQL),
    (pos.orders_by_month_job, pos.ORDERS_BY_MONTH_SQL),
    (pos.pos_sliced_kpis_job, pos.POS_SLICED_KPIS_SQL),
    (pos.pos_weekend_kpis_job, pos.POS_WEEKEND_KPIS_SQL),
    (retail.sales_by_product_job, retail.SALES_BY_PRODUCT_SQL),
    (retail.technology_sales_by_product_job, retail.TECHNOLOGY_SALES_BY_PRODUCT_SQL),
    (retail.retail_sales_by_year_job, retail.RETAIL_SALES_BY_YEAR_SQL),
    (retail.sales_by_state_job, retail.SALES_BY_STATE_SQL),
    (retail.customers_by_year_job, retail.CUSTOMERS_BY_YEAR_SQL),
    (retail.top_customers_by_profit_job, retail.TOP_CUSTOMERS_BY_PROFIT_SQL),
    (retail.monthly_retail_sales_job, retail.MONTHLY_RETAIL_SALES_SQL),
    (retail.category_year_pivot_job, retail.CATEGORY_YEAR_PIVOT_SQL),
    (retail.retail_profit_by_category_state_job, retail.RETAIL_PROFIT_BY_CATEGORY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_weekday_and_month_slicers(spark, sf001):
    got = pos.sliced_kpis(pos.read_table(spark, sf001, "pos_sales"), months=(1, 6), weekdays=(1, 7))
    sql = pos._kpi_sql("WHERE month(sold_at) IN (1, 6) AND dayofweek(sold_at) + 1 IN (1, 7)")
    assert_same(got, duck(sf001), sql)


def test_empty_slice_gives_null_averages(spark, sf001):
    row = pos.sliced_kpis(pos.read_table(spark, sf001, "pos_sales"), stores=("Nowhere",)).first()
    assert row.footfall == 0 and row.total_sales is None and row.avg_bill is None


def test_chosen_days(spark):
    # Made-up sales: line 1 arrives twice, line 3 falls on the day after.
    lines = spark.sql("""SELECT line_id, transaction_id, CAST(sold_at AS timestamp) AS sold_at, quantity,
        CAST(2.50 AS decimal(8,2)) AS unit_price FROM VALUES (1, 1, '2023-03-04 23:59:59', 2),
        (1, 1, '2023-03-04 23:59:59', 2), (2, 2, '2023-03-04 06:00:00', 1), (3, 3, '2023-03-05 00:00:00', 7)
        AS t(line_id, transaction_id, sold_at, quantity)""")
    row = pos.sliced_kpis(lines, days=[date(2023, 3, 4)]).first()
    assert [str(x) for x in row] == ["7.50", "2", "3.75", "1.50"]
