"""Personal data: fixed forms against plain Python, and words that introduce identifiers."""

from __future__ import annotations

import random
import re

from ledgerloom.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = [int(c) for c in found if "0" <= c <= "9"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def formed(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, form) in enumerate(PLAIN.items())
             for m in re.finditer(form, text or "") if valid(kind, m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_forms_in_random_texts(spark):
    rng = random.Random(8)
    parts = ["1", "42", "255", "256", "4111111111111111", "5500 0000 0000 0004", ".", "..", "@", "+", "-", " ", "  ", "(", ")", "a", "b.c",
             "é", "\U0001f600", "\n", "1.2.3.4", "x@y.z", "+1 555 010 9999", "=", ":", "%", "٣"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)] + [None, ""]
    rows = personal_data.with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind != "id"] == formed(texts[row.doc_id]), texts[row.doc_id]


def masked(spark, texts):
    found = personal_data.with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [r[1] for r in found.select("doc_id", personal_data.masked("text")).orderBy("doc_id").collect()]


def test_spaces_between_word_and_identifier(spark):
    # Made-up badges; the last one is far from the word that introduces it.
    texts = [f"badge: a{i}@b.org now" for i in range(9)] + ["badge:" + " " * 70 + "QX-78"]
    assert masked(spark, texts)[-1] == "badge:" + " " * 70 + "[id]"


def test_introducing_word_with_a_digit(spark):
    # Made-up addresses after "ipv4:", which looks like an identifier itself.
    texts = [f"ipv4: 10.0.0.{i} ok" for i in range(9)] + ["the ipv4: QX-77"]
    assert masked(spark, texts)[-1] == "the ipv4: [id]"
