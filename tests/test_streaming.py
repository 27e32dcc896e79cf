"""The hourly till stream on hand-built deliveries: late lines, resent lines, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from ledgerloom.schemas import POS_SALES
from ledgerloom.streaming import (fold_hourly_sales, hourly_store_sales, read_hourly_sales,
                                  start_hourly_sales_stream)

# People, companies, titles, stores and amounts in these rows are made up for the tests.


def _line(line_id, sold, received, qty=1, price="2.50", store="Harbor Point"):
    return (line_id, line_id // 10, sold, received, store, "Coffee", "Latte", "Small", qty,
            Decimal(price))


def _deliver(spark, folder, i, rows):
    spark.createDataFrame(rows, POS_SALES).write.parquet(os.path.join(folder, f"{i:03d}"))


def test_late_and_resent_lines_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    arrivals, ckpt, sink = (os.path.join(base, x) for x in ("in", "ckpt", "out"))
    t = dt.datetime
    first = [_line(1, t(2023, 3, 1, 9, 5), t(2023, 3, 1, 9, 6)),
             _line(2, t(2023, 3, 1, 9, 40), t(2023, 3, 1, 9, 41), qty=2),
             _line(3, t(2023, 3, 11, 8, 0), t(2023, 3, 11, 8, 1))]
    # Line 4 is sold at 09:30 on March 1 but received nine days later; line 2
    # is sent a second time by the till.
    second = [_line(4, t(2023, 3, 1, 9, 30), t(2023, 3, 10, 9, 30), qty=3),
              _line(2, t(2023, 3, 1, 9, 40), t(2023, 3, 1, 9, 41), qty=2),
              _line(5, t(2023, 3, 11, 8, 10), t(2023, 3, 11, 8, 11), store="Old Town")]
    _deliver(spark, arrivals, 0, first)
    start_hourly_sales_stream(spark, f"{arrivals}/*", ckpt, sink, available_now=True).awaitTermination()
    snapshot = fold_hourly_sales(spark, sink, os.path.join(base, "snap"))
    _deliver(spark, arrivals, 1, second)
    start_hourly_sales_stream(spark, f"{arrivals}/*", ckpt, sink, available_now=True).awaitTermination()
    got = {(r.store_location, r.hour_start): (r.lines, r.quantity, r.sales)
           for r in read_hourly_sales(spark, sink).collect()}
    folded = {(r.store_location, r.hour_start): (r.lines, r.quantity, r.sales)
              for r in read_hourly_sales(spark, sink, snapshot).collect()}
    assert folded == got
    assert got == {
        ("Harbor Point", t(2023, 3, 1, 9)): (3, 6, Decimal("15.00")),
        ("Harbor Point", t(2023, 3, 11, 8)): (1, 1, Decimal("2.50")),
        ("Old Town", t(2023, 3, 11, 8)): (1, 1, Decimal("2.50")),
    }


def test_batch_form_matches(spark):
    t = dt.datetime
    rows = [_line(1, t(2023, 3, 1, 9, 5), t(2023, 3, 1, 9, 6)),
            _line(1, t(2023, 3, 1, 9, 5), t(2023, 3, 1, 9, 6)),
            _line(2, t(2023, 3, 1, 10, 0), t(2023, 3, 1, 10, 0), qty=4)]
    out = hourly_store_sales(spark.createDataFrame(rows, POS_SALES)).collect()
    assert sorted((r.hour_start.hour, r.lines, r.quantity) for r in out) == [(9, 1, 1), (10, 1, 4)]
