"""Packing documents into as few fixed-length sequences as possible.

Documents become token pieces of at most one sequence each. The pieces are dealt
at random over partitions, and each partition packs its own by best-fit
decreasing. A lower bound from dual-feasible functions tells how many sequences
a number of pieces needs at least. Once all sequences together are as many as the bound for
all pieces, no packing is better and the work ends. The bound is a sum over pieces, so every
partition has a share in it. Partitions with more sequences than their share hold room that
others could use: their emptiest sequences are opened, their pieces exchanged between
partitions, and packed again, until one partition is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.emissions import emissions, tokenizer_file
from ledgerloom.session import use_checkpoints
from ledgerloom.sources.tables import table_path

#: Pieces that one task packs.
PER_PARTITION = 100_000
#: Sequences a partition may open for an exchange, and partitions that meet in one.
OPENED, MEETING = 64, 8


def token_pieces(df: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's tokens, followed by ``end_id``, into pieces of ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``,
    the checksum of the ids as little-endian 32-bit integers. A NULL or empty text
    is one piece holding ``end_id`` alone; repeated rows give repeated pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = emissions(tokenizer)
        for batch in batches:
            rows = []
            for name, text_ in zip(batch["key"], batch["text"]):
                ids = machine.encode(text_) + end
                rows += [(name, i // capacity, i, min(capacity, len(ids) // 4 - i),
                          zlib.crc32(ids[4 * i:4 * (i + capacity)]))
                         for i in range(0, len(ids) // 4, capacity)]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    # Keys travel as text, so that NULL and any type of key survive the round trip.
    kind = df.schema[key].dataType.simpleString()
    cut_up = df.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, "key string, piece int, start long, length long, ids_crc32 long")
    return cut_up.select(F.col("key").cast(kind).alias(key), "piece", "start", "length", "ids_crc32")


def least_sequences(count: np.ndarray, capacity: int) -> tuple[int, int]:
    """Lower bound on the sequences that pieces need, and the t that gives it.

    ``count`` holds the number of pieces of each length from 0 to ``capacity``.

    For every t up to half the capacity, the function that counts a piece longer
    than capacity - t as a full sequence, one shorter than t as nothing and any
    other by its length is dual feasible: its sum bounds the count from below.
    """
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    pieces = np.concatenate([[0], np.cumsum(count)])
    t = np.arange(capacity // 2 + 1)
    sums = (pieces[-1] - pieces[capacity - t + 1]) * capacity + tokens[capacity - t + 1] - tokens[t]
    best = int(sums.argmax())
    return -(-int(sums[best]) // capacity), best


def bound_share(lengths: np.ndarray, capacity: int, t: int) -> float:
    """What some pieces add to the bound of :func:`least_sequences` for ``t``."""
    return np.where(lengths > capacity - t, capacity, np.where(lengths < t, 0, lengths)).sum() / capacity


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the free room of each sequence."""
    sequence, offset, free = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has exactly r tokens of room
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, s = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i], free[s] = s, capacity - room, room - n
        if free[s]:
            with_room[free[s]].append(s)
            rooms |= 1 << free[s]
    return sequence, offset, np.array(free, "i8")


def _packer(names: list[str], capacity: int, t: int, turn: int, last: bool):
    """The function that packs one partition and opens its emptiest sequences."""
    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        opened = np.zeros(len(free), bool)
        if not last and len(free) > bound_share(lengths, capacity, t):
            opened[np.argsort(-free, kind="stable")[:OPENED]] = True
            opened &= free > 0
        return group[names].assign(
            sequence_id=(turn << 56) + (int(key[0]) << 28) + sequence, offset=offset,
            _open=opened[sequence])
    return fill


def pack(pieces: DataFrame, capacity: int, per_partition: int = PER_PARTITION) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets in a sequence run from 0 without gaps. Every piece is placed once,
    repeated rows separately; an empty table gives an empty result.
    """
    use_checkpoints(pieces.sparkSession)
    names = pieces.columns
    # Rows are dealt by position, so that repeated ones spread; stored rows keep theirs.
    pieces = pieces.checkpoint()
    count = np.zeros(capacity + 1, "i8")
    for length, n in pieces.groupBy("length").count().collect():
        count[length] = n
    n, (bound, t) = int(count.sum()), least_sequences(count, capacity)
    parts = max(1, -(-n // per_partition), min(n // 200, int(pieces.sparkSession.conf.get(
        "spark.sql.shuffle.partitions"))))
    schema = pieces.select(*names, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset"),
                           F.lit(True).alias("_open")).schema
    deal = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts))
    todo, packed, turn = pieces.withColumn("_part", deal), None, 0
    used = 0
    while True:
        last = parts == 1
        done = todo.groupBy("_part").applyInPandas(
            _packer(names, capacity, t, turn, last), schema).checkpoint()
        # Every sequence has one piece at its start.
        begun = dict(done.where("offset = 0").groupBy("_open").count().collect())
        used += begun.get(False, 0)
        last |= used + begun.get(True, 0) <= bound
        closed = (done if last else done.where(~F.col("_open"))).drop("_open")
        packed = closed if packed is None else packed.unionByName(closed)
        if last:
            return packed
        # Neighbouring partitions, whose numbers are part of the sequence ids, meet.
        parts, turn = -(-parts // MEETING), turn + 1
        origin = F.shiftrightunsigned("sequence_id", 28).bitwiseAND(F.lit((1 << 28) - 1))
        todo = done.where("_open").select(*names, F.floor(origin / MEETING).alias("_part"))


def pack_documents(df: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every document and pack the pieces; see :func:`token_pieces` and :func:`pack`."""
    use_checkpoints(df.sparkSession)
    return pack(token_pieces(df, tokenizer, capacity, end_id, key, text), capacity)


def pack_documents_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return pack_documents(docs, tokenizer_file(tokenizers, "word_bpe_49k.json"))
