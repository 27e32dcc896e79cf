"""Conversations rebuilt from quoted replies.

Lines that start with ``>`` quote an earlier message, one ``>`` per level. A whole
quotation, with the levels below it, is normalised and hashed, and a hash join finds
the message that it repeats. Where none does, single lines are joined to the message
that first wrote them; the one behind most of the quotation is the message replied to.
Reply links become conversations by pointer jumping, and the quotations are taken
out of the texts. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import number_within_groups
from ledgerloom.sources.sinks import stage

#: Repeated messages up to this number are sent to every task to be left out; more are joined.
BROADCAST_ROWS = 200_000
_MARKS = r"^(?:[ \t]*>)+"


def quote_level(line: Column) -> Column:
    """Number of quotation marks that a line starts with."""
    return F.length(F.regexp_replace(F.regexp_substr(line, F.lit(_MARKS)), "[^>]", ""))


def unquoted(text: str) -> Column:
    """The text without quoted lines and the line that announces them (``... wrote:``)."""
    lines = F.split(F.col(text), "\r?\n")
    quoted = lambda line: F.coalesce(line.rlike(_MARKS), F.lit(False))
    own = F.filter(lines, lambda line, i: ~quoted(line) & ~(
        line.rlike(r"wrote:\s*$") & quoted(F.get(lines, i + 1))))
    return F.trim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def _body(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " "))


def _digests(scope: Column, text: str) -> tuple[Column, Column]:
    """What is needed of a text to find who quotes it: hashed passages and hashed lines.

    A message, and what it quotes (``quoted``), has one passage for every depth of levels, as mail
    programs trim deep levels and a quotation can hold fewer of them than the message had.
    """
    lines = F.split(F.col(text), "\r?\n")
    level = lambda line: F.coalesce(quote_level(line), F.lit(0))
    announces = lambda line, i: line.rlike(r"wrote:\s*$") & (level(F.coalesce(F.get(lines, i + 1), F.lit(""))) > level(line))
    listed = F.transform(lines, lambda line, i: F.struct(
        level(line).alias("level"), i.alias("i"), _body(line).alias("body"), announces(line, i).alias("announces")))
    listed = F.filter(listed, lambda x: x["body"] != "")
    hashed = lambda content: F.unhex(F.md5(F.concat_ws("\n", scope, content)))

    def passages(lines: Column, quoted: bool) -> Column:
        own = int(quoted)
        part = lambda depth: F.array_join(F.transform(F.filter(lines, lambda x: x["level"] <= depth), lambda x: F.concat_ws(
            " ", x["level"] - own, x["body"])), "\n")
        return F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), lambda depth: F.struct(
            F.lit(quoted).alias("quoted"), (depth - own).alias("depth"), (depth == F.array_max(lines["level"])).alias("whole"),
            hashed(part(depth)).alias("key")))

    # By level, as some programs quote below the answer and some above it.
    by_level = F.array_sort(F.filter(listed, lambda x: ~x["announces"]))
    return (F.concat(passages(by_level, False), passages(F.filter(by_level, lambda x: x["level"] > 0), True)),
            F.transform(listed, lambda x: F.struct(x["level"].alias("level"), hashed(x["body"]).alias("key"),
                                                   F.length(x["body"]).alias("size"))))


def reply_links(messages: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of the messages that quote an earlier one.

    ``messages`` has ``id``, ``sent`` and the arrays ``passages`` and ``lines`` of hashes. The parent is
    the message that the quotation repeats with the most levels; of several, one that has no further
    levels, then the earliest. Without one, it is the message that wrote most characters
    of the nearest known level, where a line belongs to the earliest that wrote it.

    Only hashes are shuffled. Where many messages quote the same words, adaptive execution
    splits their side of the join.
    """
    # Structs order by time first, so that the smallest is the earliest message.
    by = F.struct("sent", "id")
    passages = messages.select("id", "sent", F.inline("passages"))
    originals = passages.where("NOT quoted").groupBy("key").agg(
        F.min(F.when(F.col("whole"), by)).alias("whole_by"), F.min(by).alias("by"))
    repeated = passages.where("quoted").drop("whole").join(originals, "key").select(
        "id", "depth", F.when(F.col("whole_by") < by, F.col("whole_by")).when(F.col("by") < by, F.col("by")).alias("by")
    ).where("by IS NOT NULL").groupBy("id").agg(F.max_by("by.id", "depth").alias("repeated"))

    lines = messages.select("id", "sent", F.inline("lines"))
    written = lines.where("level = 0").groupBy("key").agg(F.min(by).alias("by"))
    met = lines.where("level > 0").join(written, "key").where(F.col("by") < by)
    votes = met.groupBy("id", "level", F.col("by.id").alias("parent"), F.col("by.sent").alias("at")).agg(F.sum("size").alias("size"))
    voted = votes.groupBy("id").agg(F.max_by("parent", F.struct(-F.col("level"), "size", "at", "parent")).alias("voted"))
    return voted.join(repeated, "id", "full").select("id", F.coalesce("repeated", "voted").alias("parent"))


def roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id``, ``parent``, ``root`` and ``depth`` of every node, by pointer jumping.

    Each round doubles the distance that a pointer spans, so that a chain of n
    replies takes log2(n) rounds. A pointer that has reached its root takes no part
    in later rounds, and neither does one that no pointer can meet any more: who is
    met in one round was met in the round before.
    """
    moving = links.select("id", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth"),
                          F.lit(False).alias("there"))
    moving = pointers = stage(moving, "pointers")
    arrived = moving.where("there")
    while not moving.isEmpty():
        met = stage(pointers.join(moving.select(F.col("root").alias("id")).distinct(), "id", "left_semi"), "pointers")
        ahead = met.select(F.col("id").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"),
                           F.col("there").alias("_there"))
        # A node without a pointer is a root.
        moved = stage(moving.drop("there").join(ahead, "root", "left").select(
            "id", "parent", F.coalesce("_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_there", F.lit(True)).alias("there")), "pointers")
        pointers = met.where("there").unionByName(moved)
        arrived, moving = arrived.unionByName(moved.where("there")), moved.where("NOT there")
    return nodes.select("id").join(arrived, "id", "left").select(
        "id", "parent", F.coalesce("root", "id").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"))


def _once(rows: DataFrame) -> DataFrame:
    """Rows of a stored table without repeated ids; the first by ``_row`` stays."""
    many = rows.groupBy("id").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    extra = stage(rows.select("id", "_row").join(many, "id").where("_row > _first").select("_row"), "repeated_messages")
    n = extra.count()
    return rows.join(F.broadcast(extra) if n <= BROADCAST_ROWS else extra, "_row", "left_anti") if n else rows


def conversations(df: DataFrame, message: str, sent: str, text: str = "text",
                  scope: str | None = None) -> DataFrame:
    """Link messages to those they quote and order them as conversations.

    Adds ``conversation`` (the first message), ``parent``, ``depth`` and
    ``position`` (from 1, by depth, then time), and takes the quotations out of
    ``text``. ``scope`` limits links to messages with an equal value, such as a
    mailing list. Rows with an equal ``message`` are one message, and rows without
    one are left out; a message that quotes nothing known starts a conversation.
    Columns of the input with the names of the added ones are left out.

    The messages are read once. Their hashes and their texts without quotations are
    stored, and texts are joined to their place in the conversation at the very end.
    """
    names = [c for c in df.columns if c not in ("conversation", "parent", "depth", "position")]
    within = F.lit("") if scope is None else F.coalesce(F.col(scope).cast("string"), F.lit(""))
    passages, lines = _digests(within, text)
    whole = F.struct(*[unquoted(text).alias(c) if c == text else F.col(c) for c in names])
    stored = stage(df.where(F.col(message).isNotNull()).select(
        F.col(message).alias("id"), F.col(sent).alias("sent"), whole.alias("whole"), passages.alias("passages"), lines.alias("lines"),
        F.monotonically_increasing_id().alias("_row")), "messages")
    once = _once(stored)
    placed = roots(once, reply_links(once)).join(once.select("id", "sent", "_row"), "id")
    numbered = number_within_groups(placed.withColumnRenamed("root", "conversation"), "position", ["conversation"], ["depth", "sent", "id"])
    return stored.select("_row", "whole").join(
        numbered.select("_row", "conversation", "parent", "depth", "position"), "_row").select(
        "whole.*", "conversation", "parent", "depth", "position")
