"""Layoff cleaning and analyses against their SQL restatements."""

from __future__ import annotations

import pytest

from ledgerloom.plans import layoffs as l
from tests.frames import d
from tests.sqlcheck import assert_same, duck

CASES = [
    (l.clean_layoffs_job, l.CLEAN_LAYOFFS_SQL),
    (l.clean_layoffs_dedupe_last_job, l.CLEAN_LAYOFFS_DEDUPE_LAST_SQL),
    (l.duplicate_layoff_rows_job, l.DUPLICATE_LAYOFF_ROWS_SQL),
    (l.industry_fill_candidates_job, l.INDUSTRY_FILL_CANDIDATES_SQL),
    (l.layoffs_without_measures_job, l.LAYOFFS_WITHOUT_MEASURES_SQL),
    (l.distinct_industries_job, l.DISTINCT_INDUSTRIES_SQL),
    (l.date_parse_preview_job, l.DATE_PARSE_PREVIEW_SQL),
    (l.country_fix_preview_job, l.COUNTRY_FIX_PREVIEW_SQL),
    (l.company_lookup_job, l.COMPANY_LOOKUP_SQL),
    (l.layoff_extremes_job, l.LAYOFF_EXTREMES_SQL),
    (l.full_shutdowns_job, l.FULL_SHUTDOWNS_SQL),
    (l.layoffs_by_company_job, l.LAYOFFS_BY_COMPANY_SQL),
    (l.layoffs_by_date_job, l.LAYOFFS_BY_DATE_SQL),
    (l.layoffs_by_year_job, l.LAYOFFS_BY_YEAR_SQL),
    (l.rolling_layoffs_job, l.ROLLING_LAYOFFS_SQL),
    (l.layoffs_by_company_year_job, l.LAYOFFS_BY_COMPANY_YEAR_SQL),
    (l.top_companies_per_year_job, l.TOP_COMPANIES_PER_YEAR_SQL),
    (l.layoff_report_job, l.LAYOFF_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_figures_worked_out_by_hand(spark):
    # Made-up cleaned rows: two firms, one of them in two years and with a full shutdown.
    rows = [("A", "Retail", 10, "1.0", d("2022-01-05"), "X", 7), ("A", "Retail", 5, None, d("2022-01-09"), "X", None),
            ("A", "Retail", None, "0.5", d("2023-02-01"), "X", 3), ("B", "Retail", 20, "1", d("2022-03-01"), "X", 9), ("B", None, 1, "n/a", None, "Y", None)]
    c = spark.createDataFrame(rows, "company string, industry string, total_laid_off int, percentage_laid_off string, date date, "
                                    "country string, funds_raised_millions int")
    values = lambda df: [tuple(r) for r in df.collect()]
    assert values(l.extremes(c)) == [(20, 1.0)]
    assert [r.company for r in l.full_shutdowns(c).collect()] == ["B", "A"]
    assert values(l.by_company(c)) == [("B", 21), ("A", 15)]
    assert set(values(l.by_date(c))) == {(d("2022-01-05"), 10), (d("2022-01-09"), 5), (d("2023-02-01"), None), (d("2022-03-01"), 20), (None, 1)}
    assert set(values(l.by_year(c))) == {(2022, 35), (2023, None), (None, 1)}
    assert set(values(l.by_company_year(c))) == {("A", 2022, 15), ("A", 2023, None), ("B", 2022, 20), ("B", None, 1)}
    assert set(values(l.report(c))) == {("Retail", "X", 2, 4, 35, 2, d("2023-02-01")), (None, "Y", 1, 1, 1, 0, None)}
