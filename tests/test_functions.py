"""Column helpers against a brute-force Python version on many random inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import completed_months, floor_div, half_up_ratio, sum_exact


def _half_up(n: int, d: int) -> Decimal:
    return (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) \
        if abs(Decimal(n) / Decimal(d)) < Decimal(10) ** 20 else None


def _months(a: dt.date, b: dt.date) -> int:
    if b < a:
        return -_months(b, a)
    m = (b.year - a.year) * 12 + b.month - a.month
    return m - 1 if b.day < a.day else m


def test_half_up_ratio_and_floor_div_match_decimal(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        d = rng.choice([1, 2, 3, 7, 8, 200, 10_000_001, rng.randint(1, 10**6)]) * rng.choice([1, -1])
        n = rng.choice([rng.randint(-10**6, 10**6), rng.randint(-10**15, 10**15), d * rng.randint(-50, 50) // 2])
        pairs.append((n, d))
    pairs += [(201, 200), (-201, 200), (5, 2), (-5, 2), (1, 8), (-1, 8), (0, 5)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", half_up_ratio("n", "d", 2).alias("r"), floor_div("n", "d").alias("q")).collect()
    for row in got:
        assert row.r == _half_up(row.n, row.d), (row.n, row.d, row.r)
        assert row.q == row.n // row.d, (row.n, row.d, row.q)


def test_completed_months_matches_calendar_arithmetic(spark):
    rng = random.Random(11)
    start = dt.date(1990, 1, 1).toordinal()
    pairs = [(dt.date.fromordinal(start + rng.randint(0, 15000)),
              dt.date.fromordinal(start + rng.randint(0, 15000))) for _ in range(3000)]
    pairs += [(dt.date(2021, 1, 31), dt.date(2021, 2, 28)), (dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
              (dt.date(2021, 3, 31), dt.date(2021, 2, 28))]
    df = spark.createDataFrame(pairs, "a date, b date")
    for row in df.select("a", "b", completed_months("a", "b").alias("m")).collect():
        assert row.m == _months(row.a, row.b), (row.a, row.b, row.m)


def test_sum_exact_matches_decimal_sum(spark):
    rng = random.Random(3)
    values = [Decimal(rng.randint(-10**9, 10**9)).scaleb(-2) for _ in range(5000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,2)")
    total = df.agg(sum_exact("v", 2).alias("s")).first().s
    assert total == sum(v for v in values if v is not None)


def _words(text: str) -> list[str]:
    out, cur = [], ""
    for ch in text:
        if ch.isalpha():
            cur += ch
        elif cur:
            out.append(cur)
            cur = ""
    return out + ([cur] if cur else [])


def test_text_helpers_match_python(spark):
    from ledgerloom.functions import list_items, skill_set, whole_word_any
    rng = random.Random(5)
    pieces = ["kill", "Kill", "KILL", "skill", "killer", "violence", "violent", "é", "ß", "x", " ", ",",
              ".", "-", "1", "  ", "Sql", " python ", "excel"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(2000)]
    texts += ["", None, "a, b,", " , ,", "killé", "ékill", "kill1", "1kill"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", list_items("s").alias("items"), skill_set("s").alias("skills"),
                     whole_word_any("s", ["kill", "violence"]).alias("hit")).collect()
    for r in rows:
        t = r.s
        want_items = [] if not t else [p.strip(" ") for p in t.split(",")]
        assert r["items"] == want_items, t
        want_skills = []
        for p in (t or "").split(","):
            p = p.strip(" ").lower()
            if p and p not in want_skills:
                want_skills.append(p)
        assert r.skills == ([] if t is None else want_skills), t
        want_hit = None if t is None else any(w.lower() in ("kill", "violence") for w in _words(t))
        assert r.hit == want_hit, t
