"""Hashes of the words of many texts at once, straight from Arrow buffers.

A word's hash is a polynomial in its bytes over 64-bit integers. Hashes of word
windows are polynomials in word hashes, taken from running sums, so a window
costs the same at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text is hashed alone.
_SLICE = 1 << 22
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; one to one."""
    x = np.asarray(x, "u8")
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, "u8")
    out[:1] = 1
    return np.cumprod(out, dtype="u8")


class Texts(NamedTuple):
    """Some texts: their bytes, the start of each word, and each text's first word (and the end)."""

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    rows: np.ndarray


def slices(texts: pa.Array, in_word: np.ndarray) -> Iterator[Texts]:
    """Cut a column of texts into slices of bounded size; ``in_word`` says which bytes form words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE, "right")) - 1)
        part, bounds = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        word = in_word[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = bounds[:-1][bounds[:-1] < len(part)]
        begins[inner] = word[inner]
        starts = np.flatnonzero(begins)
        yield Texts(part, starts, np.searchsorted(starts, bounds), np.arange(row, end))
        row = end


def word_hashes(texts: Texts, value: np.ndarray) -> np.ndarray:
    """Hash of every word; ``value`` gives each byte's number, 0 for bytes between words."""
    if not len(texts.starts):
        return np.zeros(0, "u8")
    lengths = np.diff(texts.starts, append=len(texts.data))
    place = np.arange(texts.starts[0], len(texts.data)) - np.repeat(texts.starts, lengths)
    terms = value[texts.data[texts.starts[0]:]] * _powers(_BYTE_BASE, int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, texts.starts - texts.starts[0]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, across text boundaries as well."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, "u8")
    powers = _powers(_WORD_BASE, len(words))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(words * powers, dtype="u8")])
    back = _powers(pow(_WORD_BASE, -1, 1 << 64), n)
    return mix((sums[size:] - sums[:n]) * back)


def inside(first: np.ndarray, n_words: int, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie within one text."""
    end = np.repeat(first[1:], np.diff(first))
    n = max(0, n_words - size + 1)
    return np.arange(n) + size <= end[:n]
