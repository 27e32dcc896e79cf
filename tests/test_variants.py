"""Spelling variants against all pairs, on made-up values and on the raw layoff export."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from ledgerloom.operators.variants import spelling_variants

COLUMNS = ["company", "location", "industry", "country"]


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:])


def expected(rows):
    out = set()
    for column in COLUMNS:
        counts = Counter(r[column] for r in rows if r[column] is not None)
        bare = {v: re.sub(r"[\W_]", "", v.lower()) for v in counts}
        for a, b in combinations(sorted(v for v in counts if bare[v]), 2):
            x, y = bare[a], bare[b]
            if x.startswith(y) or y.startswith(x) or one_apart(x, y):
                out.add((column, a, b, counts[a], counts[b]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_raw_layoffs(spark, request, which):
    raw = spark.read.parquet(f"{request.getfixturevalue(which)}/layoffs.parquet")
    got = [tuple(r) for r in spelling_variants(raw, COLUMNS).collect()]
    assert set(got) == expected(raw.collect()) and len(got) == len(set(got))


def test_made_up_values(spark):
    values = ["Crypto Currency", "CryptoCurrency", "crypto", "Crypto ", None, "", "--", "Krypto", "Data", "Dato", "Date1", "É-1", "e1", "ab", "ba", "x", "y"]
    rows = [(v, "same", None, v and v.upper()) for v in values + ["Data"]]
    df = spark.createDataFrame(rows, "company string, location string, industry string, country string")
    got = [tuple(r) for r in spelling_variants(df, COLUMNS).collect()]
    assert set(got) == expected(df.collect()) and len(got) == len(set(got))
    assert ("company", "Crypto Currency", "CryptoCurrency", 1, 1) in got and ("company", "Data", "Dato", 2, 1) in got
