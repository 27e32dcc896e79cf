"""Each stage of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

ENGLISH = ("the garden was quiet in the morning and the old man sat by the window with a cup of tea that he had made for "
           "his sister who was on the way to the market to buy bread and apples for the week")
QUESTION = "Which of the seven rivers named below carries the most water to the sea in the month of May?"


@pytest.fixture
def docs(spark, tmp_path):
    """Documents with columns that operators use as names of their own."""
    def make(*texts):
        rows = [(i, t, "en", f"row {i}", True, "spans", -1, len(t or "")) for i, t in enumerate(texts)]
        spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, kept boolean, spans string, n_words int, n_chars long")
    return make


def texts(stage, spark, docs, tmp_path):
    """What a stage leaves, after a check that the other columns are as they were."""
    left = stage(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    for r in left.collect():
        assert (r.row, r.kept, r.spans, r.n_words) == (f"row {r.doc_id}", True, "spans", -1)
        assert r.n_chars == len(r.text or "")
    return {r.doc_id: r.text for r in left.collect()}


def test_quality_rules(spark, docs, tmp_path):
    left = texts(pipeline.good_quality, spark, docs(ENGLISH, "too short", None, "same words again " * 40), tmp_path)
    assert left == {0: ENGLISH}


def test_near_duplicates(spark, docs, tmp_path):
    other = " ".join(reversed(ENGLISH.split()))
    left = texts(pipeline.one_of_each, spark, docs(other, ENGLISH, ENGLISH, ENGLISH.upper()), tmp_path)
    assert left == {0: other, 1: ENGLISH}


def test_benchmark_questions(spark, docs, tmp_path):
    left = texts(pipeline.no_benchmarks, spark, docs(ENGLISH, f"{ENGLISH}. {QUESTION}", None), tmp_path)
    assert left == {0: ENGLISH, 2: None}


def test_personal_data(spark, docs, tmp_path):
    left = texts(pipeline.no_personal_data, spark, docs("write to ann@example.org", None, ENGLISH), tmp_path)
    assert left == {0: "write to [email]", 1: None, 2: ENGLISH}


def test_packing(spark, docs, tmp_path):
    packed = pipeline.packed(spark, docs(ENGLISH, "", None), str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == [0, 1, 2] and packed.select("sequence_id").distinct().count() == 1
