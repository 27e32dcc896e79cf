"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the text, its words and its lines,
so a document is judged where it is read, without a shuffle or a user function.
A rule names a measure and the range that a good document keeps to; the rules
become one condition each in a single projection.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import table_path

#: Characters that separate words.
_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that",
    "the", "this", "to", "was", "with",
    "au", "avec", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pas", "pour",
    "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich",
    "und", "von", "zu",
    "al", "con", "del", "el", "los", "no", "para", "por", "se", "su", "y",
)


class Rule(NamedTuple):
    """A good document has ``least <= measure <= most``; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Rules that fail a document whatever the others say.
BASE_RULES = (
    Rule("n_words", least=10),
    Rule("repeat_percent", most=20),
)
RULES = (
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_ratio", least=0.03),
    Rule("dup_line_ratio", most=0.5),
)


#: Columns that :func:`judge` appends.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "repeat_percent", "mean_word_chars", "symbols_per_word", "stop_word_ratio",
            "dup_line_ratio", "base_failed", "kept")


def _holds(rule: Rule) -> Column:
    """Whether a document keeps to a rule; a measure that does not exist (NULL) does."""
    value, held = F.col(rule.measure), F.lit(True)
    if rule.least is not None:
        held = held & (value >= rule.least)
    if rule.most is not None:
        held = held & (value <= rule.most)
    return F.coalesce(held, F.lit(True))


def _measured(df: DataFrame, text: str, stop_words: Sequence[str], window: int) -> DataFrame:
    """Append the measures. Columns that several expressions read get a step of their own."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.trim(whole, F.lit(_SPACE))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: F.length(F.trim(x, F.lit(_SPACE))) > 0)
    df = df.withColumns({
        "_words": F.when(bare == "", F.array().cast("array<string>"))
                   .otherwise(F.split(bare, r"[\x20\x09-\x0D]+", -1)),
        "_lines": lines,
        "word_chars": F.length(F.translate(whole, _SPACE, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, _SYMBOLS, ""))).cast("long"),
    })
    at = lambda i: [F.get(F.col("_words"), i + k) for k in range(window)]
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_stops": F.size(F.filter("_words", lambda w: w.isin(*stop_words))),
        "_windows": F.when(F.size("_words") >= window, F.transform(
            F.sequence(F.lit(0), F.size("_words") - window), lambda i: F.xxhash64(*at(i)))),
        "_n_lines": F.size("_lines"),
    })
    # Only texts with a repeated window are sorted: equal windows become neighbours.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    equals = lambda e, k: F.coalesce(e["h"] == F.get(F.col("_sorted"), k)["h"], F.lit(False))
    df = df.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda e, k: equals(e, k - 1) | equals(e, k + 1)), lambda e: e["i"])))
    reach = F.transform("_at", lambda i, k: F.least(
        F.lit(window), F.coalesce(F.get(F.col("_at"), k + 1) - i, F.lit(window))))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))


def judge(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
          base_rules: Sequence[Rule] = BASE_RULES, stop_words: Sequence[str] = STOP_WORDS,
          window: int = 5) -> DataFrame:
    """Append the measures of every text, ``base_failed`` and ``kept``.

    ``n_repeat_words`` counts the words inside windows of ``window`` words that
    occur at least twice in the text. A NULL or empty text has no words and fails
    the base rules. Rows are never dropped; existing columns named like a measure
    are replaced, all others pass through.
    """
    names = [c for c in df.columns if c not in MEASURES]
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    measured = _measured(df, text, stop_words, window).withColumns({
        "repeat_percent": ratio("n_repeat_words", "n_words") * 100,
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        # A short text may well have no stop word, so its share says nothing.
        "stop_word_ratio": F.when(F.col("n_words") >= 30, F.col("_stops") / F.col("n_words")),
        "dup_line_ratio": ratio("n_dup_lines", "_n_lines"),
    })
    passed = lambda some: functools.reduce(Column.__and__, map(_holds, some), F.lit(True))
    return measured.select(*names, *MEASURES[:-2], (~passed(base_rules)).alias("base_failed"),
                           (passed(base_rules) & passed(rules)).alias("kept"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept")
