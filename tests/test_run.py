"""The command-line runner resolves jobs by name and writes their result."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerloom.plans import sales
from ledgerloom.run import main, resolve


def test_resolve_names():
    assert resolve("sales.customer_report") is sales.customer_report_job
    assert resolve("sales.customer_report_job") is sales.customer_report_job
    with pytest.raises(ValueError):
        resolve("sales")
    with pytest.raises(ValueError):
        resolve("sales.no_such_report")


def test_main_writes_the_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "cost_segments")
    main(["sales.cost_segments", "--root", sf001, "--out", out])
    got = {r.cost_range: r.total_products for r in spark.read.parquet(out).collect()}
    want = {r.cost_range: r.total_products for r in sales.cost_segments_job(spark, sf001).collect()}
    assert got == want
