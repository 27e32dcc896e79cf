"""Benchmark questions inside documents, also with other numbers, names or units.

Documents and questions become templates: numbers, names and units turn into typed
placeholders, and runs of one placeholder into a single one. Equal template windows
meet in a hash join. Windows that line up in one document form a match, which counts
if every slot of the question was filled by one value throughout, so that a question
with new parameters is caught and a chance likeness is not. Each text is also read word for
word in lower case, so that a plain copy is found however its capitals were changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import row_name
from ledgerloom.llm.wordhash import Texts, inside, mix, slices, window_hashes, word_hashes
from ledgerloom.operators.joins import spread_join
from ledgerloom.sources.sinks import stage
from ledgerloom.sources.tables import table_path

#: Words that are units when they follow a number.
UNITS = ("kg", "g", "mg", "lb", "oz", "km", "m", "cm", "mm", "miles", "feet", "ft", "inches",
         "l", "ml", "litres", "liters", "s", "seconds", "minutes", "hours", "days", "weeks", "years",
         "usd", "eur", "dollars", "euros", "pounds", "cents", "percent", "degrees")
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_IN_WORD = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype("u1")
_VALUE = np.where(_IN_WORD, mix(_BYTES + 1), np.uint64(0))
_STOP = np.isin(_BYTES, list(b".!?\n"))
#: Question windows up to this number are sent to every task (some 20 MB); more are joined.
BROADCAST_WINDOWS = 100_000
#: Bits of the filter that spares the join most windows without a counterpart.
_FILTER = 22


class Templates(NamedTuple):
    """Template words of some texts, the words behind them, and each text's first word."""

    words: np.ndarray
    raw: np.ndarray
    slot: np.ndarray
    first: np.ndarray


def readings(part: Texts) -> list[Templates]:
    """The lower-case words as they are, and with placeholders for numbers, names and units.

    Names are words capitalised inside a sentence. What opens a sentence can be a name
    or not, so the last reading takes all capitalised words as names.
    """
    data, starts = part.data, part.starts
    if not len(starts):
        none = np.zeros(0, "u8")
        return [Templates(none, none, none.astype(bool), np.zeros_like(part.first))]
    lower, after = _LOWER[data], np.append(data[1:], np.uint8(0))
    accented = (data == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)
    lower[1:][accented[:-1]] += 32
    raw = word_hashes(part._replace(data=lower), _VALUE)
    number = np.logical_or.reduceat(_DIGIT[data], starts)
    opens = np.append(True, np.logical_or.reduceat(_STOP[data], starts)[:-1])
    opens[part.first[part.first < len(starts)]] = True
    capital = (_UPPER[data] | accented)[starts] & ~number
    unit = np.append(False, number[:-1]) & np.isin(raw, _unit_hashes())
    plain = Templates(raw, raw, np.zeros(len(raw), bool), part.first)
    led = opens | np.append(True, np.logical_or.reduceat(data == ord(":"), starts)[:-1])
    # In "Then Tom", the name is what follows the opening word.
    second = capital & led & np.append(capital[1:] & ~led[1:], False)
    named = np.where(second, np.append(raw[1:], raw[-1:]), raw)
    return [plain, _template(part, raw, number, unit, capital & ~opens), _template(part, named, number, unit, capital, capital & led)]


def _template(part: Texts, raw: np.ndarray, number: np.ndarray, unit: np.ndarray, name: np.ndarray,
              apart: np.ndarray | None = None) -> Templates:
    words = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], raw)
    slot = number | unit | name
    repeats = np.append(False, slot[1:] & (words[1:] == words[:-1]))
    repeats[part.first[part.first < len(raw)]] = False
    if apart is not None:
        repeats &= ~apart
    kept = np.append(0, np.cumsum(~repeats))
    return Templates(words[~repeats], raw[~repeats], slot[~repeats], kept[part.first])


def _unit_hashes() -> np.ndarray:
    part, = slices(pa.array([" ".join(UNITS)]), _IN_WORD)
    return word_hashes(part, _VALUE)


def _windows(sizes: list[int] | None, size: int, known: np.ndarray | None):
    """Windows of each reading of each text with the words in their slots.

    ``sizes`` None cuts questions: windows of ``size`` words, or the whole of a
    shorter question, of which half must be literal words. A window without literal
    words keeps the values in its slots, as its template would say nothing.
    """
    def cut(t: Templates, n: int, at: np.ndarray, reading: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.append(0, np.cumsum(~t.slot))
        literal = sums[at + n] - sums[at]
        if n < size:
            # "What causes rain?" would be too little to go by with its first word as a name.
            enough = 2 * literal >= (size if reading == 2 and known is None else n)
            at, literal = at[enough], literal[enough]
        # Plain windows meet only plain ones.
        found = window_hashes(t.words, n)[at] ^ np.uint64(n if reading else n << 32)
        if not literal.all():
            found = np.where(literal > 0, found, window_hashes(t.raw, n)[at] ^ np.uint64(n << 16))
        if known is not None:
            bit = found >> np.uint64(64 - _FILTER)
            passed = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1")) & 1 == 1
            at, found = at[passed], found[passed]
        return at, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], _IN_WORD):
                for reading, t in enumerate(readings(part)):
                    yield from windows(batch, part, reading, t)

    def windows(batch: pa.RecordBatch, part: Texts, reading: int, t: Templates) -> Iterator[pa.RecordBatch]:
        length = np.diff(t.first)
        for n in sizes or range(1, size + 1):
            whole = np.flatnonzero(inside(t.first, len(t.words), n))
            text = np.searchsorted(t.first, whole, "right") - 1
            if sizes is None and n < size:
                whole = whole[length[text] == n]
            at, found = cut(t, n, whole, reading)
            if not len(at):
                continue
            text = np.searchsorted(t.first, at, "right") - 1
            spread = at[:, None] + np.arange(n)
            filled = t.slot[spread]
            ends = np.append(0, np.cumsum(filled.sum(axis=1))).astype("i4")
            slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(t.raw[spread][filled].view("i8")))
            bits = (~filled * (1 << np.arange(n))).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(part.rows[text])) for c in batch.schema.names if c != "text"),
                 pa.array(found.view("i8")), pa.array(np.full(len(at), n, "i4")), pa.array(np.full(len(at), reading, "i4")),
                 pa.array((at - t.first[text]).astype("i4")), pa.array(length[text].astype("i4")), slots,
                 pa.array(bits.astype("i4"))],
                [*(c for c in batch.schema.names if c != "text"), "window", "size", "reading", "at", "length", "slots", "literal"])
    return run


_CUT = "window long, size int, reading int, at int, length int, slots array<long>, literal int"


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the leading bits of all window hashes."""
    bit = F.shiftrightunsigned("window", 64 - _FILTER) + 1
    rows = windows.groupBy(F.bitmap_bucket_number(bit).alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    known = np.zeros((1 << _FILTER) // 8, "u1")
    for n, bits in rows:
        known[(n - 1) * 4096:n * 4096] = np.frombuffer(bits, "u1")
    return known


def benchmark_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", size: int = 8,
                    least: int = 13) -> DataFrame:
    """Find documents that hold ``least`` words of a question in a row, or all of it.

    The words are equal, or equal but for numbers, names and units.

    Returns ``key``, ``row`` (see :func:`~ledgerloom.llm.frames.row_name`), the question's ``item``, ``matched_words`` and ``item_words``;
    one row per document text and question. Texts that are NULL or empty match
    nothing; questions without literal words are found word for word only.
    """
    kind, item_kind = df.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    questions = stage(benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).mapInArrow(
        _windows(None, size, None), f"item {item_kind}, {_CUT}"), "question_windows")
    sizes = sorted(r[0] for r in questions.select("size").distinct().collect())
    docs = df.select(F.col(key).alias("key"), row_name(key, text).alias("row"), F.col(text).alias("text"))
    cut = docs.where(F.lit(bool(sizes))).mapInArrow(
        _windows(sizes or [size], size, _filter_bits(questions)), f"key {kind}, row string, {_CUT}")

    asked = questions.select("window", "item", F.col("at").alias("item_at"), F.col("length").alias("item_words"),
                             F.col("slots").alias("item_slots"),
                             F.col("reading").alias("item_reading"), F.filter(
                                 F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.when(
                                     F.getbit("literal", i) == 1, F.col("at") + i)), lambda x: x.isNotNull()).alias("literal"))
    cut = cut.drop("length", "literal")
    if questions.count() <= BROADCAST_WINDOWS:
        met = cut.join(F.broadcast(asked), "window")
    else:
        met = spread_join(cut, asked.hint("merge"), "window", "inner")
    # Windows that line up in a document are one match only as far as they follow each other.
    lined = ["key", "row", "item", "item_words", "size", "reading", "item_reading", "shift"]
    follow = F.array_sort(F.collect_set(F.struct("item_at", "literal", F.arrays_zip("item_slots", "slots").alias("filled"))))
    runs = met.withColumn("shift", F.col("at") - F.col("item_at")).groupBy(*lined).agg(follow.alias("met")).select(
        *lined, F.posexplode("met").alias("i", "m")).groupBy(*lined, F.col("m.item_at") - F.col("i")).agg(
        F.count(F.lit(1)).alias("windows"), F.size(F.array_distinct(F.flatten(F.collect_set("m.literal")))).alias("literal"),
        F.array_distinct(F.flatten(F.collect_set("m.filled"))).alias("filled"))
    consistent = F.size(F.array_distinct(F.col("filled.item_slots"))) == F.size("filled")
    matched = F.col("windows") + F.col("size") - 1
    # Lists of numbers and names are alike everywhere, so some words must be equal as well.
    needed = F.least(F.lit(least), "item_words")
    telling = (3 * F.col("literal") >= needed) & (2 * F.col("literal") >= F.least(F.lit(size), "item_words"))
    return runs.where(consistent & telling & (matched >= needed)).groupBy(
        F.col("key").alias(key), "row", F.col("item").alias(item)).agg(
        F.max(matched).alias("matched_words"), F.max("item_words").alias("item_words"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents and the benchmark questions they give away."""
    found = benchmark_leaks(spark.read.parquet(table_path(root, "documents")),
                            spark.read.parquet(table_path(root, "benchmark")))
    return found.groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"),
                                                  F.max("item_words").alias("item_words"))
