"""SentencePiece ids against the library itself, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from array import array

import pytest

from ledgerloom.llm import pieces
from ledgerloom.llm.emissions import tokenizer_file

PARTS = ["a", "b", "the", "The", " ", "  ", "\n", "é", "ß", "中", "\U0001f600", ".", "ing", "23", "▁", "\x00",
         "er", "s", "<s>", "=", "tion", "́"]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(None, "piece_bpe_32k.model")


def test_random_texts_and_runs_of_spaces(model):
    table, rng = pieces.piece_table(model), random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(5000)]
    texts += [" " * n + end for n in range(70) for end in ("", "x", "\n")]
    texts += ["".join(rng.choices(list(table._ids), k=4)) for _ in range(5000)]
    wrong = [t for t in texts if array("I", table.library.encode(t)).tobytes() != table.encode(t)]
    assert not wrong


def test_forgetting_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    table = pieces.PieceTable(model)
    text = "one two three four five one two three " * 3
    assert array("I", table.library.encode(text)).tobytes() == table.encode(text)


def test_every_row_keeps_its_columns(spark, model):
    long = "lorem " * 30_000 + "x" * 50_000
    rows = [(1, None, 7), (1, None, 7), (2, "", 8), (None, " Hi\n there ", None), (3, long, 9)]
    got = pieces.with_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids int"), model).collect()
    library = pieces.piece_table(model).library
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert array("I", row.ids).tolist() == ids and row.decoded == library.decode(ids)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.with_pieces(empty, model).collect() == []


def test_digests_of_all_documents(spark, sf001, model):
    rows = pieces.pieces_job(spark, sf001).collect()
    library = pieces.piece_table(model).library
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
