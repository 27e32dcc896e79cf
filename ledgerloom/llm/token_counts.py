"""Token counts of whole texts.

A text is cut into pieces of equal length. Each piece is summarised by a state
map: the unfinished chunk it starts with, the tokens emitted by the chunks that
end inside it, and the unfinished chunk it ends with. State maps compose
associatively, so the pieces of a long text are counted independently and
combined pairwise, level by level.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.emissions import emissions, tokenizer_file
from ledgerloom.sources.tables import table_path

#: Characters in a piece.
PIECE = 1 << 16


class StateMap(NamedTuple):
    """Effect of a piece of text on the transducer; ``closed`` if white space lies inside."""

    head: str
    tokens: int
    tail: str
    closed: bool


def piece_map(machine, text: str) -> StateMap:
    """State map of one piece of text."""
    chunks = machine.split(text)
    if not chunks:
        return StateMap("", 0, "", bool(text))
    starts, ends = text.startswith(chunks[0]), text.endswith(chunks[-1])
    if len(chunks) == 1 and starts and ends:
        return StateMap(chunks[0], 0, "", False)
    head = chunks.pop(0) if starts else ""
    tail = chunks.pop() if ends else ""
    return StateMap(head, sum(map(len, map(machine.__getitem__, chunks))) // 4, tail, True)


def compose(machine, left: StateMap, right: StateMap) -> StateMap:
    """State map of two adjoining pieces; associative."""
    if not left.closed:
        joined = left.head + right.head
        return right._replace(head=joined)
    if not right.closed:
        return left._replace(tail=left.tail + right.head)
    middle = left.tail + right.head
    between = len(machine[middle]) // 4 if middle else 0
    return StateMap(left.head, left.tokens + between + right.tokens, right.tail, True)


def count_tokens(machine, text: str | None, piece: int = PIECE) -> int:
    """Tokens of a whole text."""
    if not text:
        return 0
    if not machine.separable or len(text) <= piece:
        return len(machine.encode(text)) // 4
    maps = [piece_map(machine, text[i:i + piece]) for i in range(0, len(text), piece)]
    while len(maps) > 1:
        maps = [functools.reduce(functools.partial(compose, machine), maps[i:i + 2])
                for i in range(0, len(maps), 2)]
    return sum(len(machine[c]) // 4 for c in (maps[0].head, maps[0].tail) if c) + maps[0].tokens


def token_count(tokenizer: str):
    """A column function: text column to its token count (NULL text: 0).

    A ``.model`` file is read by sentencepiece and counts whole texts; any other
    file is read by tokenizers. Special strings inside texts are handled as the
    library does by default.
    """
    if tokenizer.endswith(".model"):
        @F.pandas_udf("long")
        def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            from sentencepiece import SentencePieceProcessor

            machine = SentencePieceProcessor(model_file=tokenizer)
            for texts in batches:
                ids = machine.encode(texts.fillna("").tolist(), num_threads=1)
                yield pd.Series([len(x) for x in ids], dtype="int64")
    else:
        @F.pandas_udf("long")
        def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            machine = emissions(tokenizer)
            for texts in batches:
                yield pd.Series([count_tokens(machine, t) for t in texts], dtype="int64")
    return count


def with_token_counts(df: DataFrame, tokenizer: str, text: str = "text",
                      limit: int = 2048) -> DataFrame:
    """Append ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every row is kept, repeated ones too. A NULL or empty text has 0 bytes and 0
    tokens. Columns of the same names are replaced; all others pass through.
    """
    counted = df.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": token_count(tokenizer)(F.col(text))})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, flagging those over 2048 tokens."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_file(tokenizers, "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
