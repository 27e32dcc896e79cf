"""The visit forecast: its error on days held out, and figures worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.plans import staffing
from tests.frames import frame
from tests.sqlcheck import duck

START = dt.date(2023, 6, 17)


def errors(spark, root):
    """Squared error of the forecast and of the plain mean, over the real visits."""
    con = duck(root)
    con.register("forecast", staffing.staffing_forecast_job(spark, root).toArrow())
    return con.execute("""
        WITH v AS (SELECT store_location, CAST(sold_at AS DATE) AS d, hour(sold_at) AS h, count(DISTINCT transaction_id) AS n
                   FROM pos_sales GROUP BY ALL),
        m AS (SELECT store_location, h, sum(n) / (SELECT DATE '2023-06-17' - min(d) FROM v) AS mean
              FROM v WHERE d < DATE '2023-06-17' GROUP BY ALL)
        SELECT sum((expected_footfall - coalesce(n, 0)) ** 2), sum((mean - coalesce(n, 0)) ** 2), count(*), (SELECT count(*) * 14 FROM m)
        FROM forecast f JOIN m ON m.store_location = f.store_location AND m.h = sale_hour
        LEFT JOIN v ON v.store_location = f.store_location AND v.d = sale_date AND v.h = sale_hour""").fetchone()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_close_to_the_real_visits(spark, request, which):
    error, plain, rows, wanted = errors(spark, request.getfixturevalue(which))
    assert error <= 1.1 * plain and rows == wanted


def sold(day, hour, visit):
    return {"line_id": visit, "transaction_id": visit, "store_location": "Pier", "sold_at": dt.datetime.combine(day, dt.time(hour))}


def test_weekday_pattern_is_found(spark):
    # Made-up tills: four visits at nine on Saturdays and Sundays, one on other days; each line is sent twice.
    days = [START - dt.timedelta(i) for i in range(1, 71)]
    rows = [sold(day, 9, 10 * n + i) for n, day in enumerate(days) for i in range(4 if day.weekday() > 4 else 1)] * 2
    later = [sold(START + dt.timedelta(i), 22, 10**6 + i) for i in range(9)]
    got = staffing.staffing_forecast(frame(spark, "pos_sales", rows + later), START).collect()
    assert len(got) == 14 and {r.sale_hour for r in got} == {9}
    for row in got:
        assert row.expected_footfall == pytest.approx(4 if row.sale_date.weekday() > 4 else 1)


def test_short_history_gives_the_plain_mean(spark):
    rows = [sold(START - dt.timedelta(4), 8, 1), sold(START - dt.timedelta(1), 8, 2)]
    got = staffing.staffing_forecast(frame(spark, "pos_sales", rows), START).collect()
    assert [r.expected_footfall for r in got] == [0.5] * 14
    assert staffing.staffing_forecast(frame(spark, "pos_sales", []), START).collect() == []
