"""Personal data in texts: fixed forms first, then identifiers learned from context.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds of a bootstrap: the word before a seed is a lexical pattern, and
pattern and instance score each other over a few rounds. A pattern scores by the
share of all its occurrences in the corpus that introduce an identifier, an
instance by its best pattern. Patterns of high confidence then mark identifiers
whose form is not known. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import spread_join
from ledgerloom.session import use_checkpoints
from ledgerloom.sources.tables import table_path

_SPACE = r"\x20\x09-\x0D"
#: Forms by kind, in the order in which spans at one place are listed. Possessive
#: repeats and look-behinds match what plain ones do, in linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word, or what follows a colon or equals sign, with a digit in it.
_LOOSE = rf"(?<![^{_SPACE}=:])(?=[^{_SPACE}=:0-9]*+[0-9])[^{_SPACE}=:]++"
_WORDS = rf"[{_SPACE}]+|(?<=[=:])(?![=:{_SPACE}])"
_KINDS = (*FORMS, "id")
#: Patterns up to this number are sent to every task to be counted.
BROADCAST_PATTERNS = 50_000


def _valid(kind: Column, found: Column) -> Column:
    """Whether a match keeps to the limits of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    luhn = F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0
    return (F.when(kind == "ip", found.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
            .when(kind == "card", F.when(n.between(12, 19), luhn).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _last_word(text: Column) -> Column:
    """The last word of a text in lower case, with the colons and equals signs behind it."""
    backwards = F.reverse(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")))
    return F.lower(F.reverse(F.regexp_extract(backwards, rf"^[=:]*+[^{_SPACE}=:]*+", 0)))


def _matches(df: DataFrame) -> DataFrame:
    """All matches of every form in each distinct text, with place and preceding word."""
    forms = FORMS | {"id": _LOOSE}
    text = F.col("text")
    cue = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    texts = df.where(text.rlike("[0-9@]")).select(F.md5("text").alias("print"), "text")
    some = {k: cue.get(k, F.lit(True)) for k in forms}
    texts = texts.withColumns(
        {f"m_{k}": F.when(some[k], F.regexp_extract_all("text", F.lit(f), 0)) for k, f in forms.items()})
    texts = texts.withColumns(
        {f"p_{k}": F.when(F.size(f"m_{k}") > 0, F.split("text", f, -1)) for k, f in forms.items()})
    part = lambda k: F.transform(f"m_{k}", lambda m, i: F.struct(
        F.lit(k).alias("kind"), i.alias("i"), m.alias("found"),
        F.length(F.get(F.col(f"p_{k}"), i)).alias("gap"),
        # The word before a match can be a match itself.
        _last_word(F.when(i > 0, F.concat(F.get(F.col(f"p_{k}"), i - 1), F.get(F.col(f"m_{k}"), i - 1), F.get(F.col(f"p_{k}"), i)))
                   .otherwise(F.get(F.col(f"p_{k}"), i))).alias("pattern")))
    listed = texts.select("print", F.flatten(F.array(*(
        F.coalesce(part(k), F.array()) for k in forms))).alias("all"))
    # Copies of a text have the same matches, so one of them speaks for all.
    rows = listed.dropDuplicates(["print"]).select("print", F.inline("all")).checkpoint()
    before = Window.partitionBy("print", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("end", F.sum(F.col("gap") + F.length("found")).over(before)).withColumn(
        "start", F.col("end") - F.length("found")).drop("gap", "i")


def _occurrences(df: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the word of each pattern occurs in the corpus."""
    words = df.select(F.explode(F.split(F.lower("text"), _WORDS)).alias("pattern"))
    if patterns.count() <= BROADCAST_PATTERNS:
        return words.join(F.broadcast(patterns), "pattern", "left_semi").groupBy("pattern").count()
    return words.groupBy("pattern").count().join(patterns, "pattern", "left_semi")


def learned_patterns(df: DataFrame, seeds: DataFrame, loose: DataFrame, confidence: float,
                     support: int, rounds: int = 3) -> DataFrame:
    """Patterns that introduce identifiers with at least the given confidence.

    ``seeds`` and ``loose`` have ``pattern`` and ``found``. A pattern needs
    ``support`` different seeds.
    """
    edges = (seeds.select("pattern", "found", F.lit(1.0).alias("seed"))
             .union(loose.select("pattern", "found", F.lit(0.0)))
             .where("pattern != ''").groupBy("pattern", "found").agg(F.max("seed").alias("seed"),
                                                                     F.count(F.lit(1)).alias("n")))
    backed = edges.groupBy("pattern").agg(F.sum("seed").alias("seeds")).where(F.col("seeds") >= support)
    backed = backed.select("pattern").checkpoint()
    total = _occurrences(df, backed).withColumnRenamed("count", "total")
    edges = spread_join(edges, total, "pattern", "inner").checkpoint()
    scores = edges.groupBy("found").agg(F.max("seed").alias("score"))
    for _ in range(rounds):
        patterns = spread_join(edges, scores, "found", "inner").groupBy("pattern").agg(
            F.least(F.lit(1.0), F.sum(F.col("score") * F.col("n")) / F.max("total")).alias("confidence")).checkpoint()
        scores = spread_join(edges, patterns, "pattern", "inner").groupBy("found").agg(
            F.max(F.greatest("seed", F.when(F.col("confidence") >= confidence, F.col("confidence"))
                             .otherwise(0.0))).alias("score"))
    return patterns.where(F.col("confidence") >= confidence)


def find_personal_data(df: DataFrame, text: str = "text", confidence: float = 0.5,
                       support: int = 5) -> DataFrame:
    """Spans of personal data in every distinct text that has any.

    Returns ``print``, the md5 of the text, and ``spans``, an array of ``start``,
    ``rank`` (of the kind), ``kind`` and ``end`` in code points, sorted. A span found
    by its form is never changed by what the context adds as kind ``id``; NULL and
    empty texts have no spans.
    """
    use_checkpoints(df.sparkSession)
    texts = df.select(F.col(text).alias("text"))
    rows = _matches(texts).where(_valid(F.col("kind"), F.col("found"))).checkpoint()
    formed = F.col("kind") != "id"
    at = Window.partitionBy("print").orderBy("start")
    reached = F.max(F.when(formed, F.col("end"))).over(at.rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(formed, F.col("start"))).over(at.rangeBetween(0, Window.unboundedFollowing))
    clear = ~(F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(ahead < F.col("end"), F.lit(False)))
    placed = rows.withColumn("_clear", clear).where(formed | F.col("_clear")).drop("_clear").checkpoint()
    loose = placed.where(~formed)
    # Matches are those of distinct texts, so words are counted in distinct texts as well.
    patterns = learned_patterns(texts.distinct(), placed.where(formed), loose, confidence, support)
    learned = spread_join(loose, patterns.select("pattern"), "pattern", "inner")
    # The punctuation around a word is not part of the identifier.
    head, tail = "\"'([{<", "\"')]}>.,;:!?"
    lead = F.length("found") - F.length(F.ltrim("found", F.lit(head)))
    trail = F.length("found") - F.length(F.rtrim("found", F.lit(tail)))
    learned = learned.withColumns({"start": F.col("start") + lead, "end": F.col("end") - trail})
    rank = F.array_position(F.array(*map(F.lit, _KINDS)), F.col("kind"))
    spans = placed.where(formed).select("print", "kind", "start", "end").union(
        learned.select("print", "kind", "start", "end").where("start < end"))
    return spans.groupBy("print").agg(F.sort_array(F.collect_list(
        F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))


def with_personal_data(df: DataFrame, text: str = "text", **options) -> DataFrame:
    """Append ``spans`` (see :func:`find_personal_data`; empty where there are none) to every row."""
    found = find_personal_data(df, text, **options)
    keyed = df.drop("spans").withColumn("_print", F.md5(text))
    joined = spread_join(keyed, found.withColumnRenamed("print", "_print"), "_print").drop("_print")
    none = F.array().cast(found.schema["spans"].dataType)
    return joined.withColumn("spans", F.coalesce("spans", none))


def masked(text: str, spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def put(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(F.col(text), state["at"].cast("int") + 1,
                              F.greatest(F.lit(0), span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            state["out"], F.array(F.concat(between, F.lit("["), span["kind"], F.lit("]"))))
        ).otherwise(state["out"]).alias("out"))

    whole = F.aggregate(spans, start, put, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(F.col(text), s["at"].cast("int") + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(F.col(text))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and a digest of the personal data in every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    based = F.filter("spans", lambda s: s["kind"] != "id")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_personal_data(docs).select(
        "doc_id", *map(count, FORMS), F.sha2(listed(based), 256).alias("base_sha256"), listed("spans").alias("spans"))
