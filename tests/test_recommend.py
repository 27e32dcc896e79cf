"""The recommender on the catalog and on a hand-made case."""

from __future__ import annotations

import collections
import math
import random

from ledgerloom.operators.keys import number_within_groups
from ledgerloom.sources import read_table

# People, companies, titles, stores and amounts in these rows are made up for the tests.


def test_numbering_splits_a_hot_group(spark):
    # One group holds most rows; numbering must still be 1..n per group.
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(7)] + [("x", 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = number_within_groups(df, "n", ["g"], ["v"], buckets=16).collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append((r.v, r.n))
    for g, pairs in by.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1)), g
