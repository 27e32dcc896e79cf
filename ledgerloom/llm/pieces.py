"""SentencePiece ids of whole texts, and the texts that the ids stand for.

Merging pairs by rank gives every prefix of a text one last token: the token that
ends there and stays apart from the last token of the prefix before it. A table of
these last tokens is filled from left to right. An automaton finds the vocabulary's
tokens that end at a character, and a pair test tells whether two tokens stay apart.
The ids are then read from the table backwards.

No token of a suitable vocabulary reaches across the start of a word, so words are
encoded one by one and remembered. A vocabulary with such tokens gets whole texts.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.emissions import tokenizer_file
from ledgerloom.sources.tables import table_path

#: Stands for a space in the vocabulary.
SPACE = "▁"
#: Words, and pairs of tokens, that a worker remembers before it starts over; bounds memory, not results.
REMEMBERED = 500_000
#: Words above this length are not remembered.
_WORD = 64
#: Encoded both ways when a vocabulary is loaded, to refuse one that merges by other rules.
_PROBES = ("", "Hello  there,\n\tworld 123", " naïve café — 東京 \U0001f600", "a" * 40 + "   x")


class _PackedIds(dict):
    """A token's id in four bytes; a character outside the vocabulary has an id for each of its bytes."""

    def __missing__(self, character: str) -> bytes:
        return b"".join(self.of_byte[b] for b in character.encode())


class PieceTable:
    """Encodes with one vocabulary of merged pairs with byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        size = range(self.library.piece_size())
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self._ids = {self.library.id_to_piece(i): i for i in size if not any(kind(i) for kind in special)}
        self._rank = {piece: -self.library.get_score(i) for piece, i in self._ids.items()}
        self._packed = _PackedIds({piece: array("I", [i]).tobytes() for piece, i in self._ids.items()})
        self._packed.of_byte = [array("I", [self.library.piece_to_id(f"<0x{b:02X}>")]).tobytes() for b in range(256)]
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        across = re.compile(f"[^{SPACE}]{SPACE}").search
        self._words = None if any(map(across, self._ids)) else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        if any(array("I", self.library.encode(t)).tobytes() != self.encode(t) for t in _PROBES):
            raise ValueError(f"not a vocabulary of merged pairs with byte fallback: {path}")

    def _last_merge(self, token: str) -> tuple[str, str] | None:
        """The two tokens that merge into ``token`` at last; None for a token that never forms."""
        if token not in self._halves:
            parts = list(token)
            while len(parts) > 2:
                merged = [(self._rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._rank]
                if not merged:
                    break
                i = min(merged)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` remain two tokens when they stand side by side.

        Their merges are undone, latest first. The tokens are one text's encoding unless
        two parts that then touch had merged before the merge just undone. Of equal ranks
        the leftmost merges first.
        """
        rank, earlier, later = self._rank, float("inf"), True
        while True:
            joined = rank.get(left + right)
            if joined is not None and (joined < earlier or later and joined == earlier):
                return False
            if len(left) > 1 and (len(right) == 1 or rank[left] > rank[right]):
                earlier, later = rank[left], False
                left = self._last_merge(left)[1]
            elif len(right) > 1:
                earlier, later = rank[right], True
                right = self._last_merge(right)[0]
            else:
                return True

    def _fits(self, pair: tuple[str, str]) -> bool:
        if len(self._apart) >= REMEMBERED:
            self._apart.clear()
        fits = self._apart[pair] = self._last_merge(pair[1]) is not None and self._stay_apart(*pair)
        return fits

    def tokens(self, text: str) -> list[str]:
        """Tokens of a normalised text; characters outside the vocabulary stay single."""
        last = [*text]
        done, known = -1, self._apart.get
        for end, token in self._automaton.iter(text):
            # Of the tokens that end here, the longest comes first and one fits at most.
            if end == done:
                continue
            start = end - len(token)
            if start < 0:
                fits = self._last_merge(token) is not None
            else:
                pair = (last[start], token)
                fits = known(pair)
                if fits is None:
                    fits = self._fits(pair)
            if fits:
                last[end] = token
                done = end
        found, end = [], len(text)
        while end:
            found.append(last[end - 1])
            end -= len(found[-1])
        found.reverse()
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text without begin and end, as little-endian 32-bit integers."""
        normal = self.library.normalize(text or "")
        known, out = self._known, []
        for word in self._words(normal) if self._words else [normal]:
            ids = known.get(word)
            if ids is None:
                ids = b"".join(map(self._packed.__getitem__, self.tokens(word)))
                if len(word) <= _WORD:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; begin and end stand for nothing."""
        return self.library.decode(array("I", ids).tolist())


@functools.lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """One table per worker process and vocabulary file."""
    return PieceTable(path)


def encoded(model: str, bounds: bool = True):
    """A column function: text to ``ids`` (little-endian 32-bit integers) and ``decoded`` text.

    ``bounds`` adds the ids for begin and end, also to an empty text. NULL is read as an empty text.
    """
    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = piece_table(model)
        begin, end = (array("I", [i]).tobytes() if bounds else b"" for i in (table.library.bos_id(), table.library.eos_id()))
        for texts in batches:
            ids = [begin + table.encode(text) + end for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [table.decode(x) for x in ids]})
    return encode


def with_pieces(df: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Append ``ids`` and ``decoded`` to every row; see :func:`encoded`.

    Rows are neither dropped nor merged. Columns of the same names are replaced, all others pass through.
    """
    done = df.withColumn("_pieces", encoded(model)(F.col(text)))
    return done.withColumns({"ids": F.col("_pieces.ids"), "decoded": F.col("_pieces.decoded")}).drop("_pieces")


def pieces_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the decoded text."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    done = with_pieces(docs, tokenizer_file(tokenizers, "piece_bpe_32k.model"))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
