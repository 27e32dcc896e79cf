"""Operators for training text against brute force on small rows made up for the tests."""

import base64
import collections
import gzip
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pytest

from ledgerloom.llm import (
    leaks, packing, passages, personal_data, quality, quotes, simhash, token_counts, urls, warc)
from ledgerloom.llm.emissions import emissions, tokenizer_file

WORDS = "the of and to rain Stone river cloud grass. light, storm é ß 12 x@y.org".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: NULL, empty, blank, tiny, long, repeated and near-equal ones."""
    rng = random.Random(5)
    long = [" ".join(f"w{rng.randrange(4000)}" for _ in range(400)) for _ in range(6)]
    near = long[0].replace(long[0].split()[200], "changed", 1)
    mixed = [" ".join(rng.choices(WORDS, k=rng.randrange(60))) for _ in range(40)]
    shared = " ".join(long[1].split()[100:160])
    return [None, "", " \n\t", "one", "a\nb\n\na\n", *long, long[0], near, f"before {shared} after", *mixed, "x " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "taken", 0) for i, t in enumerate(texts)]
    # The extra columns have names that operators use for their own results.
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int")


def test_token_counts_match_the_library(docs, texts):
    path = tokenizer_file(None, "word_bpe_49k.json")
    library = emissions(path)._library
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    rows = token_counts.with_token_counts(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)


def test_pieces_compose_to_the_whole():
    machine = emissions(tokenizer_file(None, "word_bpe_49k.json"))
    rng = random.Random(2)
    parts = ["a", "B", "'s", " ", "\n", "É", "1", ".", "<|endoftext|>", "İ", "Σ", "\x1c", "中", "́"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        want = len(machine._library.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_tokens(machine, text, 3) == want == token_counts.count_tokens(machine, text)


def test_packing_is_whole_gapless_and_meets_its_bound(docs):
    rows = packing.pack_documents(docs, tokenizer_file(None, "word_bpe_49k.json"), capacity=128).collect()
    placed = collections.defaultdict(list)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
    for pieces in placed.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    bound, _ = packing.least_sequences(np.bincount([r.length for r in rows], minlength=129), 128)
    assert bound <= len(placed) <= bound + 1


def test_packing_over_several_partitions(spark):
    # Half of the pieces are copies of one row; pairs of 60 and 40 fill sequences to the last token.
    rows = [(0, 60)] * 2000 + [(i, 40) for i in range(2000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long")
    placed = packing.pack(pieces, 100, per_partition=500).collect()
    assert sorted((r.doc_id, r.length) for r in placed) == sorted(rows)
    ends = collections.defaultdict(list)
    for r in placed:
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    assert all(a[1] == b[0] for each in map(sorted, ends.values()) for a, b in zip(each, each[1:]))
    assert max(end for each in ends.values() for _, end in each) <= 100
    assert 2000 <= len(ends) <= 2010


def test_shares_add_up_to_the_bound():
    rng = np.random.default_rng(3)
    for top in (30, 60, 101):
        lengths = rng.integers(1, top, 500)
        bound, t = packing.least_sequences(np.bincount(lengths, minlength=101), 100)
        shares = [packing.bound_share(part, 100, t) for part in np.array_split(lengths, 7)]
        assert bound - 1 < round(sum(shares), 6) <= bound
        assert bound <= len(packing.best_fit_decreasing(lengths, 100)[2])


def test_quality_measures(docs, texts):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    rows = quality.judge(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: measure(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)


def test_near_duplicates(docs, texts):
    prints = [simhash.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # smallest reachable id, by plain relaxation
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_repeated_passages(docs, texts):
    words = [(t or "").split() for t in texts]
    holders = collections.defaultdict(set)
    for i, w in enumerate(words):
        for k in range(len(w) - 50):
            holders[tuple(w[k:k + 51])].add(i)
    covered = {(i, p) for i, w in enumerate(words) for k in range(len(w) - 50)
               if len(holders[tuple(w[k:k + 51])]) > 1 for p in range(k, k + 51)}
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, p) for r in found for p in range(r.first_word, r.first_word + r.n_words)} == covered


def test_a_passage_that_fills_many_sorted_ranges(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(i, f"{shared} only {i}") for i in range(400)] + [(1000 + i, " ".join(f"u{i}.{k}" for k in range(60))) for i in range(100)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(16)).collect()
    # "only" follows the passage everywhere.
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == {(i, 0, 61) for i in range(400)}


def test_neighbours_in_sorted_ranges():
    import pyarrow as pa

    pairs = [(1, 1), (1, 1), (2, 5), (3, 1), (3, 2), (4, 4), (4, 4), (4, 6), (9, 1)]
    for size in (1, 2, 4, 9):
        batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pairs[i:i + size])], ["suffix", "key"])
                   for i in range(0, len(pairs), size)]
        got = [tuple(r.values()) for b in passages._shared_with_neighbours(iter(batches)) for r in b.to_pylist()]
        assert got == [(1, 1, False, True), (3, 1, True, False), (3, 2, True, False), (4, 4, True, False), (4, 6, True, False), (9, 1, False, True)]


def test_leaks_with_other_parameters(spark):
    # Made-up questions and documents.
    question = "Then Tom buys 12 kg of apples at the market and Tom sells 5 apples to a friend later on."
    other = question.replace("Tom", "Eve").replace("12 kg", "7 lb").replace("5", "3")
    mixed = question.replace("Tom sells", "Bob sells").replace("Tom buys", "Ann buys")
    docs = spark.createDataFrame([(1, question), (2, "so. " + other), (3, mixed), (4, None), (5, "")], "doc_id long, text string")
    asked = spark.createDataFrame([(9, question), (8, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaks.benchmark_leaks(docs, asked).collect()) == [(1, 9), (2, 9)]
    assert leaks.benchmark_leaks(docs, asked.limit(0)).isEmpty()


def leaked(spark, question, *documents):
    """Numbers of the documents that give the question away."""
    docs = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, question)], "item_id long, text string")
    return sorted(r.doc_id for r in leaks.benchmark_leaks(docs, asked).collect())


def test_copied_questions_are_found_however_they_are_capitalised(spark):
    # Made-up questions.
    planet = "Which planet of the solar system has the largest number of known moons?"
    assert leaked(spark, planet, planet.upper(), "Question: " + planet, planet.replace("largest", "least")) == [0, 1]
    apples = "If Tom has three red apples in a basket and Tom eats one, how many apples are left?"
    assert leaked(spark, apples, "Question: " + apples, apples.title()) == [0, 1]


def test_only_words_in_a_row_count(spark, monkeypatch):
    # A made-up question of 23 words. Changing the twelfth leaves runs of 11 words, changing the fifteenth one of 14.
    words = "what do we call the thin line that runs between two plots of land where one owner ends and the other one begins".split()
    changed = lambda i: " ".join(words[:i] + ["xyz"] + words[i + 1:])
    for limit in (leaks.BROADCAST_WINDOWS, 0):
        monkeypatch.setattr(leaks, "BROADCAST_WINDOWS", limit)
        assert leaked(spark, " ".join(words), changed(11), changed(14), " ".join(words)) == [1, 2]


def test_questions_full_of_numbers(spark):
    # Made-up questions.
    units = "Convert 5 km to 3 miles, 7 kg to 9 lb and 2 hours to 4 minutes, then add 6 cm to 8 mm and 1 g to 3 oz."
    other = units.replace("5 km", "8 km").replace("9 lb", "11 lb")
    assert leaked(spark, units, units, other, "5 km, 3 miles, 7 kg, 9 lb, 2 hours, 4 minutes, 6 cm, 8 mm, 1 g") == [0, 1]


def test_names_that_open_a_sentence(spark):
    # Made-up questions.
    asked = "Alice has 3 red apples in a basket. Alice gives 2 apples to a friend. How many are left?"
    other = asked.replace("Alice", "Carol").replace("3", "7").replace("2", "4")
    mixed = other.replace("Carol gives", "Dora gives")
    assert leaked(spark, asked, other, "Question: " + other, mixed) == [0, 1]


def test_personal_data_is_masked_and_learned(spark):
    # Made-up people and badges: the word "badge:" introduces enough addresses to vouch for other forms.
    rows = [(i, f"badge: a{i}@b.org now") for i in range(9)] + [
        (20, "badge: QX-77, ok"), (21, "call +1 (555) 010-9999 or 10.0.0.256"), (22, None), (23, "9" * 20000),
        (24, "pay 4111 1111 1111 1111")]
    found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    masked = dict(found.select("doc_id", personal_data.masked("text")).collect())
    assert masked[3] == "badge: [email] now" and masked[20] == "badge: [id], ok"
    assert masked[21] == "call [phone] or 10.0.0.256" and masked[24] == "pay [card]"
    assert masked[22] is None and masked[23] == "9" * 20000


def test_copies_do_not_hide_learned_identifiers(spark):
    # Made-up badges, one of them in many copies.
    rows = [f"badge: a{i}@b.org now" for i in range(9)] + ["badge: QX-77, ok"] + ["badge: a1@b.org now"] * 20
    found = personal_data.with_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert found.where("doc_id = 9").select(personal_data.masked("text")).first()[0] == "badge: [id], ok"


def test_addresses(spark):
    rows = ["http://A.net/x", "http://a.net", "https://b.example.net/en/1?q", "http://example.net/EN/", None, "plain",
            "http://spam-farm.example.org/en", "http://notspam.org/", "http://x.org/fr/#a"]
    found = urls.judge_addresses(spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id long, url string"))
    assert [(r.rule, r.verdict) for r in found.orderBy("page_id").collect()] == [
        ("net/", "block"), (None, "allow"), ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "allow"), ("org/fr/", "allow")]


def test_archives_round_trip(spark, tmp_path):
    page = "é" * 600
    rows = [(1, "http://a/ b\r\nX: y", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    listed = warc.write_archives(pages, str(tmp_path))
    found = {r.record_id: r for r in warc.read_archives(listed, str(tmp_path)).collect()}
    assert found["1"].record_type == "revisit" and found["1"].refers_to == "2" and found["1"].payload_bytes == 1200
    assert found["2"].payload.decode() == page and found["4"].payload == b"short" and found["5"].payload == b""


def test_archives_of_other_writers():
    def member(kind, block, *lines):
        # Made-up records in the form that public crawls have.
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"Content-Length: {len(block)}", *lines]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    base32 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\npage"
    whole = member("warcinfo", b"software: x", "Content-Type: application/warc-fields") + member(
        "response", http, "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: {base32(b'page')}",
        f"WARC-Block-Digest: {base32(http)}") + member("metadata", b"") + member(
        "revisit", b"", f"WARC-Payload-Digest: {base32(b'page')}")
    found = list(warc.read_records(io.BytesIO(whole)))
    assert [r.headers["warc-type"] for r in found] == ["warcinfo", "response", "metadata", "revisit"]
    assert [r.payload for r in found] == [b"software: x", b"page", b"", None]
    assert found[1].payload_digest == found[3].payload_digest == hashlib.sha1(b"page").hexdigest()
    wrong = member("resource", b"x", f"WARC-Block-Digest: {base32(b'y')}")
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(wrong)))


def test_damaged_archives_are_refused():
    whole = warc.record_bytes("1", "u", b"text", "372ea08cab33e71c02c651dbc83a474d32c676ea", None, "2020-01-01T00:00:00Z")
    assert next(warc.read_records(io.BytesIO(whole))).payload == b"text"
    changed = zlib.decompress(whole, 31).replace(b"text\r\n", b"tent\r\n")
    member = zlib.compressobj(wbits=31)
    for broken in (whole[:-20], member.compress(changed) + member.flush()):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(io.BytesIO(broken)))


def test_quotations_become_conversations(spark):
    # A made-up exchange; the last message quotes two levels.
    rows = [("a", 1, "Shall we meet?\nThanks"), ("b", 2, "Ann wrote:\n> Shall we meet?\n> Thanks\nYes, at noon"),
            ("c", 3, "> > Shall we meet?\n> Yes, at noon\nFine"), ("d", 4, "Thanks"), ("e", 5, None), (None, 6, "lost")]
    found = quotes.conversations(spark.createDataFrame(rows, "id string, sent int, text string"), "id", "sent")
    assert sorted((r.id, r.conversation, r.parent, r.depth, r.position, r.text) for r in found.collect()) == [
        ("a", "a", None, 0, 1, "Shall we meet?\nThanks"), ("b", "a", "a", 1, 2, "Yes, at noon"),
        ("c", "a", "b", 2, 3, "Fine"), ("d", "d", None, 0, 1, "Thanks"), ("e", "e", None, 0, 1, None)]


def test_deeper_quotations_tell_equal_messages_apart(spark):
    # A made-up chat: two messages say the same, one is empty, and one answers a message that is not there.
    rows = [("a", 1, "Shall we meet?"), ("b", 2, "> Shall we meet?\nOK"), ("c", 3, "> OK\n> > Shall we meet?\nAt noon?"),
            ("d", 4, "> At noon?\n> > OK\nOK"), ("e", 5, "> OK\n> > At noon?\nSee you"), ("f", 6, "> See you\n> > OK\n"),
            ("g", 7, ">\n> > See you\n> > > OK\nHello?"), ("h", 8, "> Lost words\n> > Hello?\nWhat?")]
    found = quotes.conversations(spark.createDataFrame(rows, "id string, sent int, text string"), "id", "sent")
    assert {r.id: r.parent for r in found.collect()} == {
        "a": None, "b": "a", "c": "b", "d": "c", "e": "d", "f": "e", "g": "f", "h": "g"}


def test_reply_chains_of_any_length(spark):
    rng = random.Random(3)
    parent = {i: i - 1 if i % 40 else None for i in range(120)} | {i: rng.randrange(i) for i in range(120, 200)} | {200: None}
    want = {}
    for i, p in parent.items():
        want[i] = (p, i, 0) if p is None else (p, want[p][1], want[p][2] + 1)
    nodes = spark.createDataFrame([(i,) for i in parent], "id long")
    links = spark.createDataFrame([(i, p) for i, p in parent.items() if p is not None], "id long, parent long")
    assert {r.id: (r.parent, r.root, r.depth) for r in quotes.roots(nodes, links).collect()} == want
    assert {r.root for r in quotes.roots(nodes, links.limit(0)).collect()} == set(parent)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (quality.judge(none), simhash.near_duplicates(none), passages.repeated_passages(none),
                   personal_data.with_personal_data(none), packing.pack_documents(none, path)):
        assert result.isEmpty()
