"""Token ids of whole texts from a transducer over white-space-free chunks.

A tokenizer whose pre-tokenizer drops white space never joins characters across
it, so a text is read by a machine with two states, between chunks and inside
one, and the transition that ends a chunk emits that chunk's tokens. Emissions
are compiled by the tokenizer library the first time a worker meets a chunk and
are then looked up. Tokenizers without that property encode whole texts.
"""

from __future__ import annotations

import functools
import re
from array import array

#: Chunks a worker remembers before it starts over; bounds memory, not results.
REMEMBERED = 700_000
#: Characters below this are stable under composition and lower-casing rules of every version.
_LATIN = "\u0250"
#: The one of them whose lower-case form is a letter and a mark.
_SPLITS = "\u0130"
_SEPARATORS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level models use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Emissions(dict):
    """Maps a chunk to its token ids as little-endian 32-bit integers in ``bytes``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._alphabet = _byte_alphabet()
        same = lambda text, *parts: self._ids(text) == [i for p in parts for i in self._ids(p)]
        self.separable = same("Ab cd.\n e", "Ab", "cd.", "e") and same("a  b", "a", "b")
        self._odd = "".join(c for c in _SEPARATORS if not same(f"a{c}b", "a", "b"))
        self._has_odd = re.compile(f"[{re.escape(self._odd)}]").search if self._odd else None
        self._chunks = re.compile(rf"(?:\S|[{re.escape(self._odd)}])+").findall if self._odd else None
        self._direct = self.separable and all(
            self._spelled(w) == self._ids(w) for w in ("the", "straße", "été", "zzyzx"))
        self._folds = self.separable and all(
            self._ids(w) == self._ids(w.lower()) for w in ("The", "ÉTÉ", "McDonald"))
        self._stops = self.separable and all(same(w + p, w, p) for w in ("the", "été") for p in ".,")

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _spelled(self, word: str) -> list[int]:
        """Ids of one lower-case word straight from the model, without the text pipeline."""
        return [t.id for t in self._model.tokenize("".join(map(self._alphabet.get, word.encode())))]

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = None
        if self.separable and max(chunk) < _LATIN and _SPLITS not in chunk:
            if self._stops and chunk[-1] in ".," and chunk[:-1].isalpha():
                found = self[chunk[:-1]] + self[chunk[-1]]
            elif chunk.isalpha():
                if self._folds and (lower := chunk.lower()) != chunk:
                    found = self[lower]
                elif self._direct and chunk.islower():
                    found = array("I", self._spelled(chunk)).tobytes()
        if found is None:
            found = array("I", self._ids(chunk)).tobytes()
        self[chunk] = found
        return found

    def split(self, text: str) -> list[str]:
        """The chunks of a text."""
        return self._chunks(text) if self._has_odd and self._has_odd(text) else text.split()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, without added special tokens."""
        if not text:
            return b""
        if not self.separable:
            return array("I", self._ids(text)).tobytes()
        return b"".join(map(self.__getitem__, self.split(text)))


@functools.lru_cache(maxsize=4)
def emissions(path: str) -> Emissions:
    """One compiled transducer per worker process and tokenizer file."""
    return Emissions(path)


def tokenizer_file(folder: str | None, name: str) -> str:
    """``name`` in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    import os

    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
