"""Sales analyses against their SQL restatements, and hand-made edge cases."""

from __future__ import annotations

import pytest

from ledgerloom.plans import sales
from tests.sqlcheck import assert_same, duck

CASES = [
    (sales.sales_by_month_job, sales.SALES_BY_MONTH_SQL),
    (sales.running_sales_job, sales.RUNNING_SALES_SQL),
    (sales.running_sales_by_time_job, sales.RUNNING_SALES_BY_TIME_SQL),
    (sales.yearly_product_performance_job, sales.YEARLY_PRODUCT_PERFORMANCE_SQL),
    (sales.yearly_product_performance_consecutive_job,
     sales.YEARLY_PRODUCT_PERFORMANCE_CONSECUTIVE_SQL),
    (sales.category_share_job, sales.CATEGORY_SHARE_SQL),
    (sales.cost_segments_job, sales.COST_SEGMENTS_SQL),
    (sales.customer_segments_job, sales.CUSTOMER_SEGMENTS_SQL),
    (sales.customer_segments_inclusive_job, sales.CUSTOMER_SEGMENTS_INCLUSIVE_SQL),
    (sales.customer_report_job, sales.CUSTOMER_REPORT_SQL),
    (sales.customer_report_intended_job, sales.CUSTOMER_REPORT_INTENDED_SQL),
    (sales.product_report_job, sales.PRODUCT_REPORT_SQL),
    (sales.product_report_intended_job, sales.PRODUCT_REPORT_INTENDED_SQL),
    (sales.load_star_schema_job, sales.LOAD_STAR_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
