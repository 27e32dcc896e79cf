"""Conversation repair against an exhaustive search, on chat turns made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from ledgerloom.llm.repair import repair_conversations, repairs

SPACE = " \t\n\x0b\x0c\r"


def cheapest(messages):
    """Cost, audit and lines by trying every edit at every place; messages are (role, text, gone, cut off)."""
    @functools.cache
    def rest(i, before, inserted):
        found = []
        if i == len(messages):
            if before in ("", "assistant"):
                found.append((0, "", ()))
        else:
            role, text, gone, cut = messages[i]
            ways = [("D", 4, None, None)]
            if not gone:
                ways += [("K", 3 * cut, role, text)] + [("R", 3 + 3 * cut, r, text) for r in ("user", "assistant")]
            for letter, cost, role, text in ways:
                if role is None:
                    found += [add(letter, cost, None, rest(i + 1, before, 0))]
                elif fits(before, role):
                    found += [add(letter, cost, f"{role}:{text}", rest(i + 1, name(role), 0))]
        if inserted < 3:
            found += [add("I", 3, f"{r}:", rest(i, r, inserted + 1)) for r in ("user", "assistant") if fits(before, r)]
        return min((f for f in found if f), default=None)

    name = lambda role: {"s": "system", "u": "user", "a": "assistant"}[role[0]]
    fits = lambda before, role: {"s": before == "", "u": before != "user", "a": before == "user"}.get(role[:1], False)
    add = lambda letter, cost, line, tail: tail and (cost + tail[0], letter + tail[1], (() if line is None else (line,)) + tail[2])
    return rest(0, "", 0)


def expected(rows):
    """The result for one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, messages, faults = set(), [], []
    for *_, role, text in rows:
        bare = text.rstrip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        messages.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    turns = [t for known, t, *_ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [m[0][:1] for m in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, lines = cheapest(tuple(messages))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    """Made-up chats with every kind of fault, NULLs, odd roles, repeated turns and repeated rows."""
    rng = random.Random(4)
    texts = ["Hi.", "Why?", "no end", "", " \n", None, "Well! ", "é", "So.\x0b", "a:b."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "usher"]
    rows = []
    for conv in range(400):
        for turn in range(rng.randrange(9)):
            row = (conv, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"Turn {turn}.")
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows + [(None, 0, "user", "No id."), (None, 1, "assistant", "None.")]


def test_matches_an_exhaustive_search(spark, turns):
    df = spark.createDataFrame([(*r, 1) for r in turns], "conv_id long, turn long, role string, text string, cost int")
    every = spark.createDataFrame([(i,) for i in [*range(402), 401]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(df, every=every).collect()}
    want = {i: [] for i in [None, *range(402)]}
    for conv, *row in turns:
        want[conv].append(row)
    assert got.keys() == want.keys()
    for conv, rows in want.items():
        assert got[conv] == expected(rows), (conv, rows)


def test_symbols_of_any_length():
    rng = random.Random(1)
    names, table = ["system", "user", "assistant", "tool"], repairs()
    for _ in range(1500):
        symbols = [rng.randrange(9) for _ in range(rng.randrange(14))]
        messages = tuple((names[s // 2], "x", False, s % 2 == 1) if s < 8 else ("user", "x", True, False) for s in symbols)
        assert table.repair("".join(map(str, symbols))) == cheapest(messages)[:2]


def test_one_conversation_in_many_ranges(spark):
    # A made-up chat of 3,000 turns beside a small one; every tenth turn is missing.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}." + "." * (i % 5)) for i in range(3000) if i % 10] + [(2, 0, "user", "Hi.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].gaps == 299 and len(got[1].audit) >= 2700
    assert got[2].cost == 3 and got[2].audit == "KI"


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(none).collect() == []
    row = repair_conversations(none, every=spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
