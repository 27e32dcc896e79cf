"""Checks that the cleaning pipelines keep their own promises on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning as cln
from ledgerloom.plans import inventory, layoffs
from ledgerloom.sources import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_layoff_cleaning_invariants(spark, request, which):
    raw = read_table(spark, request.getfixturevalue(which), "layoffs")
    before_prune = layoffs.prepare_layoffs(raw, 7)
    cleaned = layoffs.clean_layoffs(raw)
    removed = layoffs.without_measures(raw)
    # Step 8 splits its input into the kept rows and the deleted rows.
    assert cleaned.count() + removed.count() == before_prune.count()
    # Filling never changes the row count.
    assert before_prune.count() == layoffs.prepare_layoffs(raw, 6).count() == raw.distinct().count()
    late = layoffs.clean_layoffs(raw, dedupe_last=True)
    assert late.count() == late.distinct().count()
    assert cleaned.where(F.col("total_laid_off").isNull()
                         & F.col("percentage_laid_off").isNull()).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inventory_cleaning_invariants(spark, request, which):
    raw = read_table(spark, request.getfixturevalue(which), "inventory")
    clean = inventory.clean_inventory(raw)
    n = raw.count()
    stats = clean.agg(F.min("sku_id"), F.max("sku_id"), F.count_distinct("sku_id")).first()
    assert tuple(stats) == (1, n, n)
    dropped = inventory.clean_inventory(raw, drop_zero_price=True)
    zero = raw.where((F.col("mrp") == 0) | (F.col("discountedSellingPrice") == 0)).count()
    assert dropped.count() == n - zero


def test_fill_from_peers_keeps_every_row(spark, sf001):
    raw = cln.blank_to_null(read_table(spark, sf001, "layoffs"), ["industry"])
    filled = cln.fill_from_peers(raw, "company", "industry")
    assert filled.count() == raw.count()
    assert filled.where(F.col("industry").isNull()).count() <= raw.where(F.col("industry").isNull()).count()
