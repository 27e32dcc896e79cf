"""Repair conversations with the cheapest edits that give their roles a proper order.

A proper conversation is empty, or one optional system message and then user and
assistant in turns, ending with the assistant. Every message is one of few symbols: its
role, whether it is cut off, or that it must go. How much the rest of a conversation
costs depends only on the role before it, so a conversation is read from its end with one
cost per role. Less their smallest, these costs take few values. The change that
every block of ``BLOCK`` symbols makes to each of them is tabulated, and
a conversation is processed block by block with one lookup each. The costs between the
blocks are kept. To list the edits, each block is expanded backward from the costs on its
right, and of equally cheap edits the one whose letter comes first is taken.

Messages are sorted by range and described by one letter each. Only these letters are
brought together for a conversation, as its result has one for each message anyway.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import spread_join
from ledgerloom.sources.sinks import stage

#: Symbols that one lookup processes.
BLOCK = 4
#: Costs of the edits, named by their letters in the audit; a message that is cut off and stays adds CUT_OFF.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 4, 3, 0, 3, 3

#: What comes before a message: nothing, or a role. The index is the state of the repair.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that follows each state when it can be chosen.
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)
#: The states that each role (system, user, assistant, any other) may follow as it is.
_AFTER = ({_NOTHING}, {_NOTHING, _SYSTEM, _ASSISTANT}, {_USER}, set())
_NAMES = ("", "system", "user", "assistant")
_INITIALS = "sua"

#: A message's letter is its role times four plus its fault: none, cut off, blank or duplicate.
_LETTERS = "ABCDEFGHIJKLMNOP"
#: The symbol of messages that must go; the others are their role times two, plus one if cut off.
_GONE = 8
_SYMBOLS = str.maketrans({c: str(_GONE if i % 4 > 1 else i // 4 * 2 + i % 4) for i, c in enumerate(_LETTERS)})
_SPACES = " \t\n\x0b\x0c\r"
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
#: Messages are gathered in groups of two to this power before a conversation's groups are.
_GROUP_BITS = 7


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Lower the costs of states that do better by inserting a message or two."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _options(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of every edit that uses up a message, by letter."""
    yield "D", DELETE, state
    if symbol != _GONE:
        role, cut_off = divmod(symbol, 2)
        if state in _AFTER[role]:
            yield "K", KEEP + CUT_OFF * cut_off, role + 1
        yield "R", REROLE + CUT_OFF * cut_off, _FOLLOWS[state]


class Repairs:
    """The tabulated effect of every block of symbols on every vector of costs."""

    def __init__(self):
        end = _with_inserts([0, float("inf"), float("inf"), 0])
        self.vectors, steps = [end], []
        for costs in self.vectors:  # grows while it is read
            row = []
            for symbol in range(_GONE + 1):
                before = _with_inserts([min(cost + costs[to] for _, cost, to in _options(symbol, state)) for state in range(4)])
                least = min(before)
                before = tuple(cost - least for cost in before)
                if before not in self.vectors:
                    self.vectors.append(before)
                row.append((self.vectors.index(before), least))
            steps.append(row)
        to, cost = np.moveaxis(np.array(steps, "i4"), 2, 0)
        #: For each block length: the vector before a block and the cost taken off, by vector after it and block.
        self.to, self.cost = [None, to], [None, cost]
        for _ in range(BLOCK - 1):
            inner, spent = self.to[-1], self.cost[-1]
            # A symbol in front of a shorter block comes last, as blocks are read from their end.
            self.to.append(to[inner].swapaxes(1, 2).reshape(len(to), -1))
            self.cost.append((cost[inner] + spent[:, :, None]).swapaxes(1, 2).reshape(len(to), -1))

    @functools.lru_cache(maxsize=1 << 18)
    def _edits(self, block: str, after: int, state: int) -> tuple[str, int]:
        """Letters of a block's first cheapest edits, and the state they end in."""
        inner = [after]
        for symbol in reversed(block):
            inner.append(int(self.to[1][inner[-1], int(symbol)]))
        letters = ""
        for i, symbol in enumerate(map(int, block)):
            before, behind = self.vectors[inner[-1 - i]], self.vectors[inner[-2 - i]]
            spent = int(self.cost[1][inner[-2 - i], symbol])
            while True:
                rest = before[state] + spent
                fitting = [(letter, to) for letter, cost, to in _options(symbol, state) if cost + behind[to] == rest]
                if before[state] == INSERT + before[_FOLLOWS[state]] and (not fitting or fitting[0][0] > "I"):
                    letters, state = letters + "I", _FOLLOWS[state]
                    continue
                letters, state = letters + fitting[0][0], fitting[0][1]
                break
        return letters, state

    def repair(self, symbols: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits of a conversation's symbols."""
        first = len(symbols) % BLOCK
        blocks = [symbols[:first]] * (first > 0) + [symbols[i:i + BLOCK] for i in range(first, len(symbols), BLOCK)]
        after, total = [0], 0
        for block in reversed(blocks):
            index, size = int(block, _GONE + 1), len(block)
            total += int(self.cost[size][after[-1], index])
            after.append(int(self.to[size][after[-1], index]))
        total += self.vectors[after[-1]][_NOTHING]
        state, edits = _NOTHING, []
        for i, block in enumerate(blocks):
            letters, state = self._edits(block, after[-2 - i], state)
            edits.append(letters)
        while self.vectors[0][state]:
            edits.append("I")
            state = _FOLLOWS[state]
        return int(total), "".join(edits)


@functools.lru_cache(maxsize=1)
def repairs() -> Repairs:
    """One table per worker process."""
    return Repairs()


def _found() -> StructType:
    fields = StructType()
    for name in _COUNTS:
        fields.add(name, "long")
    return fields.add("audit", "string")


@F.pandas_udf(_found())
def _repaired(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    table = repairs()
    legal = {"su", "ua", "au"}
    roles = str.maketrans({c: (_INITIALS + "-")[i // 4] for i, c in enumerate(_LETTERS)})
    faults = str.maketrans({c: str(i % 4) for i, c in enumerate(_LETTERS)})
    for conversations in batches:
        rows = []
        for letters in conversations:
            fault, role = letters.translate(faults), letters.translate(roles)
            illegal = sum(a + b not in legal for a, b in zip(role, role[1:]))
            rows.append((fault.count("2"), fault.count("3"), fault.count("1"), illegal, *table.repair(letters.translate(_SYMBOLS))))
        yield pd.DataFrame(rows, columns=[*_COUNTS, "audit"])


class _Conversation:
    """Applies an audit to the messages of one conversation as they come by."""

    def __init__(self, found: dict | None):
        self.found = found or dict.fromkeys(_COUNTS, 0) | {"audit": ""}
        self._audit, self._at, self._state = self.found["audit"], 0, _NOTHING
        self._digest, self._between = hashlib.sha256(), b""
        self._first = self._last = None
        self._turns = 0

    def _write(self, role: str, text: str, state: int) -> None:
        self._digest.update(self._between + f"{role}:{text}".encode())
        self._between, self._state = b"\n", state

    def _insert(self) -> None:
        while self._audit[self._at:self._at + 1] == "I":
            self._at += 1
            self._write(_NAMES[_FOLLOWS[self._state]], "", _FOLLOWS[self._state])

    def read(self, turn: int | None, role: str, text: str, copies: int) -> None:
        if turn is not None and turn != self._last:
            self._first = turn if self._first is None else self._first
            self._last, self._turns = turn, self._turns + 1
        for _ in range(copies):
            self._insert()
            letter = self._audit[self._at]
            self._at += 1
            if letter == "K":
                self._write(role, text, _INITIALS.index(role[0]) + 1)
            elif letter == "R":
                self._write(_NAMES[_FOLLOWS[self._state]], text, _FOLLOWS[self._state])

    def result(self) -> dict:
        self._insert()
        gaps = self._last - self._first + 1 - self._turns if self._turns else 0
        return {"gaps": gaps, **self.found, "repaired_sha256": self._digest.hexdigest()}


def _follow(schema: pa.Schema):
    """Reads each conversation's result and then its messages, one at a time."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reading, done = None, None, []
        for batch in batches:
            for key, found, turn, role, text, copies in zip(*(column.to_pylist() for column in batch.columns)):
                if reading is None or key != current:
                    if reading:
                        done.append({"key": current, **reading.result()})
                    current, reading = key, _Conversation(found)
                if copies:
                    reading.read(turn, role, text, copies)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if reading:
            yield pa.RecordBatch.from_pylist([{"key": current, **reading.result()}], schema)
    return follow


def repair_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", every: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, its cheapest repair, and a digest of the repaired messages.

    Messages are read by turn (NULL first), role and text; a NULL role or text is one
    space. ``blank`` messages have no character but spaces, a ``duplicate`` has role and text of
    an earlier one, and a ``truncated`` one does not end in ``.``, ``!`` or ``?``; each message
    counts once, by the first of these. ``gaps`` counts missing turns and ``illegal`` neighbouring
    roles out of order. ``audit`` lists the edits: D delete, I insert an empty message, K keep,
    R change the role. ``repaired_sha256`` is taken over ``role:text`` lines.

    A conversation without messages appears if the table ``every`` has its id, with zeros
    and an empty audit. A NULL id is a conversation of its own. Other columns are left out.
    """
    messages = df.select(
        F.col(conversation).alias("key"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # Equal rows are merged before they are dealt out, so that ranges can cut any conversation.
    order = ["key", "turn", "role", "text"]
    merged = messages.groupBy(*order).agg(F.count(F.lit(1)).alias("copies"))
    placed = stage(merged.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "messages")

    end = F.substring(F.rtrim("text", F.lit(_SPACES)), -1, 1)
    content = F.concat_ws(":", F.col("key").isNull().cast("string"), F.col("key").cast("string"),
                          F.length("role").cast("string"), "role", "text")
    initial = F.instr(F.lit(_INITIALS), F.substring("role", 1, 1))
    narrow = placed.select(
        "key", "at", "copies", F.when((F.col("role") != "") & (initial > 0), initial - 1).otherwise(3).alias("role"),
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut_off"), F.md5(content.cast("binary")).alias("content"))
    known = narrow.where("NOT blank").groupBy("content").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    judged = spread_join(narrow, known.drop("n"), "content")
    fault = F.when(F.col("blank"), 2).when(F.col("first") < F.col("at"), 3).otherwise(F.col("cut_off").cast("int"))
    letter = lambda fault: F.substring(F.lit(_LETTERS), F.col("role") * 4 + fault + 1, F.lit(1))
    copy = F.when(F.col("blank"), 2).otherwise(3)
    letters = judged.select("key", "at", F.concat(letter(fault), F.repeat(letter(copy), (F.col("copies") - 1).cast("int"))).alias("letters"))
    gathered = lambda rows, *by: rows.groupBy("key", *by).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "letters"))), lambda x: x["letters"]), "").alias("letters"))
    groups = gathered(letters.withColumn("group", F.shiftright("at", _GROUP_BITS)), "group")
    found = gathered(groups.withColumnRenamed("group", "at")).select("key", _repaired("letters").alias("found"))

    nothing = lambda kind: F.lit(None).cast(kind)
    headers = found.select("key", "found", nothing("long").alias("turn"), nothing("string").alias("role"),
                           nothing("string").alias("text"), F.lit(0).cast("long").alias("copies"), F.lit(-2).cast("long").alias("at"))
    rows = headers.unionByName(placed, allowMissingColumns=True)
    if every is not None:
        ids = every.select(F.col(conversation).alias("key")).distinct().withColumns({"copies": F.lit(0).cast("long"), "at": F.lit(-1).cast("long")})
        rows = rows.unionByName(ids, allowMissingColumns=True)
    sorted_rows = rows.repartition("key").sortWithinPartitions("key", "at").select("key", "found", "turn", "role", "text", "copies")
    result = StructType().add("key", df.schema[conversation].dataType).add("gaps", "long")
    for field in _found():
        result.add(field)
    result.add("repaired_sha256", "string")
    return sorted_rows.mapInArrow(_follow(to_arrow_schema(result)), result).withColumnRenamed("key", conversation)
