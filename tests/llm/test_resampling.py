"""Resampling against a plain restatement, on texts made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerloom.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest=1):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent, least):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    raw, want = (Counter(bucket(f) for t in texts for f in features(t, longest)) for texts in ([t for _, t in docs], target))
    all_raw, all_want = raw.total() + buckets, want.total() + buckets
    gain = functools.cache(lambda b: math.floor(1000 * math.log((want[b] + 1) * all_raw / ((raw[b] + 1) * all_want))))
    rows = []
    for key, text in docs:
        found = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(found), weight, score, len(features(text)) >= least])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for n, row in enumerate(able, 1):
        row[4] = n if n <= len(able) * percent // 100 else None
    return Counter((*r[:4], r[4] or None) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_a_plain_restatement(spark, longest):
    shared = "A line that\nmany texts share É 12\n\n"
    docs = [(i, shared * (i % 4) + f"Own words number {i}, x{i % 7}") for i in range(200)]
    docs += [(200, None), (201, ""), (202, " \n . "), (None, "no id " * 5), (203, "long Text\n" * 20_000), (7, docs[7][1])]
    target = ["many texts share", None, "Own x3\nx3"]
    rows = [(k, t, 1) for k, t in docs]
    got = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string, score int"),
                              spark.createDataFrame([(t,) for t in target], "text string"),
                              longest=longest, buckets=50, percent=30, least_words=6)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(docs, target, longest, 50, 30, 6)


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, ("the river runs to the sea " if i % 5 else "prime numbers divide sums evenly ") * 5) for i in range(1000)]
    target = spark.createDataFrame([("numbers and sums and prime numbers",)] * 200, "text string")
    drawn = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank IS NOT NULL")
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 100 and sum(i % 5 == 0 for i in ids) > 80


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    one = resampling.resample(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).first()
    assert one.n_features == 2 and one.rank is None


def test_all_documents(spark, sf001):
    read = lambda table: spark.read.parquet(f"{sf001}/{table}.parquet").collect()
    want = expected([(r.doc_id, r.text) for r in read("documents")], [r.text for r in read("benchmark")], 1, 10_000, 10, 20)
    assert Counter(map(tuple, resampling.resample_job(spark, sf001).collect())) == want
