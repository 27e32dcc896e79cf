"""Text helpers: list columns, case-insensitive and whole-word matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._cols import col


def list_items(c: "str | Column", sep: str = ",") -> Column:
    """Split a delimited list into an array of pieces with spaces trimmed.

    NULL and the empty string give an empty list (no pieces); empty pieces,
    such as the one after a trailing comma, are kept as ``''``. ``sep`` is a
    regular expression.
    """
    parts = F.split(F.nullif(col(c), F.lit("")), sep)
    return F.coalesce(F.transform(parts, lambda x: F.trim(x)), F.array().cast("array<string>"))


def skill_set(c: "str | Column", sep: str = ",") -> Column:
    """The distinct, trimmed, lower-cased, non-empty pieces of a list column."""
    parts = F.transform(F.split(col(c), sep), lambda x: F.lower(F.trim(x)))
    return F.coalesce(F.array_distinct(F.filter(parts, lambda x: x != F.lit(""))),
                      F.array().cast("array<string>"))


def contains_ci(c: "str | Column", text: "str | Column") -> Column:
    """``c`` contains ``text`` as a substring, ignoring case; NULL ``c`` gives NULL."""
    needle = F.lower(F.lit(text)) if isinstance(text, str) else F.lower(text)
    return F.contains(F.lower(col(c)), needle)


def whole_word_pattern(words: "list[str] | tuple[str, ...]") -> str:
    """Regular expression that finds any of ``words`` as a whole word, ignoring case.

    Words are maximal runs of letters, Unicode letters included, so ``kill``
    matches ``Kill.`` but not ``skill`` or ``killer``.
    """
    alternatives = "|".join(r"\Q" + w + r"\E" for w in words)
    return r"(?iu)(^|[^\p{L}])(" + alternatives + r")($|[^\p{L}])"


def whole_word_any(c: "str | Column", words: "list[str] | tuple[str, ...]") -> Column:
    """``c`` contains any of ``words`` as a whole word, ignoring case."""
    return col(c).rlike(whole_word_pattern(words))


def concat_skip_null(*parts: "str | Column") -> Column:
    """Concatenate text, treating NULL parts as empty (never NULL as a whole)."""
    return F.concat_ws("", *[col(p) for p in parts])
