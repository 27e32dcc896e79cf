"""Address rules with a token index.

A rule is found through the rarest of its literal tokens: the words of an address
fetch the rules that are indexed by them, and only those rules run their regular
expression. Two kinds of rule share the index. Scope rules such as
``example.net/en/`` allow or block a host with its subdomains below a path, and
the longest that fits decides. Where none fits, an address is blocked if a
pattern matches it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import spread_join
from ledgerloom.sources.tables import table_path

#: Host and path to verdict.
SCOPES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Unwanted addresses: ``||`` starts at a host label, ``*`` stands for any characters but ``/``.
PATTERNS = (
    "||ads-*.", "||*-ads.", "||adserver.", "||*-track.", "||casino-*.", "||*-casino.",
    "||spam-*.", "||*-spam.", "||adult-*.", "||xxx-*.", "||cheap-pills.", "||free-bets.",
    "||free-pills.", "/casino/", "/porn/", "/viagra/",
)


def scope_regex(scope: str) -> str:
    """Expression that finds a scope rule in host and path."""
    return r"^(?:[^/]*\.)?" + re.escape(scope)


def pattern_regex(pattern: str) -> str:
    """Expression that finds a pattern in host and path."""
    start, body = (r"^(?:[^/]*\.)?", pattern[2:]) if pattern.startswith("||") else ("", pattern)
    return start + "[^/]*".join(re.escape(part) for part in body.split("*"))


def literal_tokens(rule: str) -> list[str]:
    """Words of a rule that any address it fits must have whole."""
    whole = re.sub(r"\w*\*\w*", "*", rule.removeprefix("||"))
    inside = whole if rule.startswith("||") or rule[0] in "/." else whole.lstrip("*")
    ended = inside if re.search(r"\W$", inside) else re.sub(r"\w+$", "", inside)
    return re.findall(r"[a-z0-9]+", ended.lower())


def _tokens(target: str):
    return F.array_distinct(F.filter(F.split(F.lower(target), "[^a-z0-9]+"), lambda t: t != ""))


def address_parts(url: str) -> dict:
    """``host`` (A-Z lower-cased) and ``path`` of a column of addresses; '' where there is none."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    bare = F.coalesce(F.regexp_extract(rest, r"(?s)^([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(bare, r"(?s)^([^/]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": F.translate(host, upper, lower), "path": F.regexp_extract(bare, r"(?s)^[^/]*(.*)$", 1)}


def judge_addresses(df: DataFrame, url: str = "url", scopes: Mapping[str, str] = SCOPES,
                    patterns: Sequence[str] = PATTERNS) -> DataFrame:
    """Append ``host``, ``path``, ``rule`` (the deciding scope rule or NULL) and ``verdict``.

    Every row is kept. A NULL address, or one without ``://``, has an empty host
    and path and is allowed. The rules come as arguments, so their table is small;
    Spark broadcasts it only below its own size limit.
    """
    spark = df.sparkSession
    names = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    parts = df.withColumns(address_parts(url)).withColumn("_target", F.concat("host", "path"))
    words = (parts.select("_target").distinct()
             .select("_target", F.explode(_tokens("_target")).alias("_token")))

    rules = [(s, scope_regex(s), v, 1, literal_tokens(s)) for s, v in scopes.items()]
    rules += [(p, pattern_regex(p), "block", 0, literal_tokens(p)) for p in patterns]
    if unindexed := [r[0] for r in rules if not r[4]]:
        raise ValueError(f"rules without a literal token: {unindexed}")
    # One count per token of the rules comes back, however many addresses there are.
    known = sorted({t for r in rules for t in r[4]})
    seen = dict(words.where(F.col("_token").isin(known)).groupBy("_token").count().collect()) if known else {}
    entry = lambda rule, regex, verdict, rank, tokens: F.struct(
        F.lit(min(tokens, key=lambda t: (seen.get(t, 0), t))).alias("_token"),
        F.lit(rule).alias("rule"), F.lit(regex).alias("regex"), F.lit(verdict).alias("verdict"),
        F.lit(rank).alias("rank"), F.lit(len(rule)).alias("size"))
    index = spark.range(1).select(F.inline(F.array(*(entry(*r) for r in rules))))

    fitting = words.join(index, "_token").where(F.rlike("_target", "regex"))
    best = fitting.groupBy("_target").agg(F.max(F.struct("rank", "size", "rule", "verdict")).alias("_best"))
    judged = spread_join(parts, best, "_target")
    return judged.select(
        *names, "host", "path",
        F.when(F.col("_best.rank") == 1, F.col("_best.rule")).alias("rule"),
        F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"))


def address_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge_addresses(pages).select("page_id", "host", "path", "rule", "verdict")
