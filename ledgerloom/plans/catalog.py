"""Streaming-catalog analyses over ``titles``, whose text columns hold lists, dates and units.

List columns (``country``, ``casts``, ``listed_in``) are split into arrays and
exploded inside the scan stage; counts are partially aggregated before the
shuffle, so a very frequent entry (a country holding a third of all titles)
is reduced map-side. Dates such as ``March 4, 2021`` are parsed with
built-in functions; a value that does not parse fails the job unless the
analysis says otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import contains_ci, half_up_ratio, list_items, parse_long_date, whole_word_any
from ledgerloom.functions.text import whole_word_pattern
from ledgerloom.operators.analytics import explode_count, top_k
from ledgerloom.operators.cleaning import enforce
from ledgerloom.operators.profiling import column_profile
from ledgerloom.plans import _sql
from ledgerloom.schemas import TITLE_LENGTHS
from ledgerloom.sources import read_table, replace_table
from ledgerloom.sources.tables import table_path

#: Date the recency questions are answered as of when the caller does not pin one.
AS_OF = dt.date(2025, 7, 1)
#: Duration text: a whole number followed by a unit.
DURATION_FORM = r"^[0-9]+ (min|Season|Seasons)$"
#: Keywords that mark a description as violent content.
VIOLENCE_KEYWORDS = ("kill", "violence")
ALL_COLUMNS = ("show_id", "type", "title", "director", "casts", "country", "date_added",
               "release_year", "rating", "duration", "listed_in", "description")


def count_by_type(t: DataFrame) -> DataFrame:
    """Number of titles per type (movies versus shows); NULL is its own row."""
    return t.groupBy("type").agg(F.count(F.lit(1)).alias("total_count"))


COUNT_BY_TYPE_SQL = "SELECT type, CAST(count(*) AS BIGINT) AS total_count FROM titles GROUP BY 1"


def most_common_rating(t: DataFrame) -> DataFrame:
    """The modal rating of each type, keeping every tied rating; NULL can win."""
    counts = t.groupBy("type", "rating").agg(F.count(F.lit(1)).alias("total_count"))
    top = F.max("total_count").over(Window.partitionBy("type"))
    return (counts.withColumn("_top", top).where(F.col("total_count") == F.col("_top"))
            .select("type", "rating", "total_count"))


MOST_COMMON_RATING_SQL = """
WITH c AS (SELECT type, rating, count(*) AS n FROM titles GROUP BY 1, 2)
SELECT type, rating, CAST(n AS BIGINT) AS total_count FROM c
QUALIFY n = max(n) OVER (PARTITION BY type)
"""


def released_in(t: DataFrame, year: int = 2020, type_: str = "Movie") -> DataFrame:
    """Titles of one type (matched exactly) released in one year."""
    return (t.where((F.col("type") == type_) & (F.col("release_year") == year))
            .select("title", "release_year"))


RELEASED_IN_YEAR_SQL = """
SELECT title, release_year FROM titles WHERE type = 'Movie' AND release_year = 2020
"""


def top_countries(t: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries named most often; each listed occurrence counts once."""
    counts = explode_count(t, list_items("country"), "new_country", "total_content")
    return top_k(counts, [F.col("total_content").desc(), F.col("new_country").asc()], k)


TOP_COUNTRIES_SQL = f"""
SELECT new_country, CAST(count(*) AS BIGINT) AS total_content
FROM (SELECT unnest({_sql.items('country')}) AS new_country FROM titles)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 5
"""


def longest_movie(t: DataFrame) -> DataFrame:
    """Movies whose duration text equals the largest duration text of the whole catalog.

    Text comparison makes ``99 min`` beat ``312 min``, and the result is empty
    when a show holds the largest text; this is the question's default
    definition. See :func:`longest_movie_numeric` for the intended answer. The
    maximum is a scalar subquery, computed once by a partial aggregation.
    """
    top = t.agg(F.max("duration")).scalar()
    return (t.where((F.col("type") == "Movie") & (F.col("duration") == top))
            .select("type", "title", "duration"))


LONGEST_MOVIE_SQL = """
SELECT type, title, duration FROM titles
WHERE type = 'Movie' AND duration = (SELECT max(duration) FROM titles)
"""


def longest_movie_numeric(t: DataFrame) -> DataFrame:
    """The movies with the most minutes, among durations written ``<number> min``."""
    movies = t.where((F.col("type") == "Movie") & F.col("duration").rlike(r"^[0-9]+ min$"))
    minutes = F.split_part(F.col("duration"), F.lit(" "), F.lit(1)).try_cast("decimal(38,0)")
    movies = movies.withColumn("_minutes", minutes)
    top = movies.agg(F.max("_minutes")).scalar()
    return movies.where(F.col("_minutes") == top).select("type", "title", "duration")


LONGEST_MOVIE_NUMERIC_SQL = """
WITH m AS (SELECT type, title, duration,
                  TRY_CAST(split_part(duration, ' ', 1) AS DECIMAL(38,0)) AS minutes
           FROM titles WHERE type = 'Movie' AND regexp_full_match(duration, '[0-9]+ min'))
SELECT type, title, duration FROM m WHERE minutes = (SELECT max(minutes) FROM m)
"""


def recently_added(t: DataFrame, as_of: "dt.date | str" = AS_OF, years: int = 5) -> DataFrame:
    """Titles added on or after ``as_of`` less ``years`` calendar years (no upper bound)."""
    cutoff = F.add_months(F.lit(str(as_of)).cast("date"), -12 * years)
    return (t.where(parse_long_date("date_added") >= cutoff)
            .select("type", "title", "date_added"))


RECENTLY_ADDED_SQL = f"""
SELECT type, title, date_added FROM titles
WHERE {_sql.long_date('date_added')} >= DATE '2020-07-01'
"""


def by_director(t: DataFrame, name: str = "Kofi") -> DataFrame:
    """Titles whose director list mentions ``name``, ignoring case."""
    return t.where(contains_ci("director", name)).select("type", "title", "director")


TITLES_BY_DIRECTOR_SQL = """
SELECT type, title, director FROM titles WHERE contains(lower(director), lower('Kofi'))
"""


def long_running_shows(t: DataFrame, more_than: int = 5) -> DataFrame:
    """TV shows whose season count (the number before the first space) exceeds ``more_than``."""
    seasons = F.split_part(F.col("duration"), F.lit(" "), F.lit(1)).try_cast("decimal(38,6)")
    return (t.where((F.col("type") == "TV Show") & (seasons > more_than))
            .select("type", "title", "duration"))


LONG_RUNNING_SHOWS_SQL = """
SELECT type, title, duration FROM titles
WHERE type = 'TV Show' AND TRY_CAST(split_part(duration, ' ', 1) AS DECIMAL(38,6)) > 5
"""


def genre_counts(t: DataFrame) -> DataFrame:
    """Number of titles listed under each genre; repeats within a title count each time."""
    return explode_count(t, list_items("listed_in"), "genre", "total_content")


GENRE_COUNTS_SQL = f"""
SELECT genre, CAST(count(*) AS BIGINT) AS total_content
FROM (SELECT unnest({_sql.items('listed_in')}) AS genre FROM titles) GROUP BY 1
"""


def country_yearly_share(t: DataFrame, country: str = "India", k: int = 5,
                         match: str = "exact") -> DataFrame:
    """Top years by share of one country's titles added that year.

    ``match='exact'`` takes titles whose whole country value equals
    ``country`` (co-productions excluded), the default definition;
    ``match='member'`` takes titles listing the country anywhere. Undated
    titles form a NULL year that counts in the total.
    """
    if match == "exact":
        mine = t.where(F.col("country") == country)
    elif match == "member":
        mine = t.where(F.array_contains(list_items("country"), country))
    else:
        raise ValueError("match must be 'exact' or 'member'")
    yearly = mine.groupBy(F.year(parse_long_date("date_added")).alias("year")).agg(
        F.count(F.lit(1)).alias("yearly_content"))
    total = F.sum("yearly_content").over(Window.partitionBy())
    share = yearly.withColumn("avg_content_per_year",
                              half_up_ratio(F.col("yearly_content") * 100, total, 2))
    return top_k(share, [F.col("avg_content_per_year").desc(), F.col("year").asc_nulls_last()], k)


def _country_share_sql(member: bool) -> str:
    where = ("list_contains(" + _sql.items("country") + ", 'India')") if member \
        else "country = 'India'"
    return f"""
WITH y AS (SELECT CAST(year({_sql.long_date('date_added')}) AS INTEGER) AS year,
                  CAST(count(*) AS BIGINT) AS yearly_content
           FROM titles WHERE {where} GROUP BY 1)
SELECT year, yearly_content,
       {_sql.half_up('yearly_content * 100', 'sum(yearly_content) OVER ()')} AS avg_content_per_year
FROM y ORDER BY avg_content_per_year DESC, year ASC NULLS LAST LIMIT 5
"""


COUNTRY_YEARLY_SHARE_SQL = _country_share_sql(False)
COUNTRY_YEARLY_SHARE_MEMBER_SQL = _country_share_sql(True)


def in_genre(t: DataFrame, genre: str = "Documentaries", type_: str = "Movie") -> DataFrame:
    """Titles of one type whose genre list mentions ``genre``, ignoring case."""
    return (t.where((F.col("type") == type_) & contains_ci("listed_in", genre))
            .select("type", "title", "listed_in"))


DOCUMENTARY_MOVIES_SQL = """
SELECT type, title, listed_in FROM titles
WHERE type = 'Movie' AND contains(lower(listed_in), lower('Documentaries'))
"""


def missing_director(t: DataFrame) -> DataFrame:
    """Titles with a NULL director (an empty director is not missing)."""
    return t.where(F.col("director").isNull())


MISSING_DIRECTOR_SQL = "SELECT * FROM titles WHERE director IS NULL"


def actor_titles(t: DataFrame, name: str = "Mira", as_of: "dt.date | str" = AS_OF,
                 years: int = 10, type_: str | None = None, count: bool = False) -> DataFrame:
    """Titles featuring ``name`` (a substring of the cast, ignoring case) released in the
    last ``years`` years.

    By default movies and shows are listed;
    ``type_='Movie'`` keeps one type and ``count=True`` returns the number of
    such titles (one row, ``titles``) instead of the rows.
    """
    since = F.year(F.lit(str(as_of)).cast("date")) - years
    rows = t.where(contains_ci("casts", name) & (F.col("release_year") > since))
    if type_ is not None:
        rows = rows.where(F.col("type") == type_)
    return rows.agg(F.count(F.lit(1)).alias("titles")) if count else rows


ACTOR_RECENT_TITLES_SQL = """
SELECT * FROM titles WHERE contains(lower(casts), lower('Mira')) AND release_year > 2025 - 10
"""


ACTOR_RECENT_MOVIE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS titles FROM titles
WHERE contains(lower(casts), lower('Mira')) AND release_year > 2025 - 10 AND type = 'Movie'
"""


def top_actors(t: DataFrame, country: str = "India", k: int = 10,
               type_: str | None = None) -> DataFrame:
    """The ``k`` cast members appearing most often in titles whose country mentions ``country``.

    Movies and shows both count unless ``type_`` keeps one type.
    """
    mine = t.where(contains_ci("country", country))
    if type_ is not None:
        mine = mine.where(F.col("type") == type_)
    counts = explode_count(mine, list_items("casts"), "actors", "appearances")
    return top_k(counts, [F.col("appearances").desc(), F.col("actors").asc()], k)


TOP_ACTORS_IN_COUNTRY_SQL = f"""
SELECT actors, CAST(count(*) AS BIGINT) AS appearances
FROM (SELECT unnest({_sql.items('casts')}) AS actors FROM titles
      WHERE contains(lower(country), lower('India')))
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10
"""


TOP_MOVIE_ACTORS_IN_COUNTRY_SQL = f"""
SELECT actors, CAST(count(*) AS BIGINT) AS appearances
FROM (SELECT unnest({_sql.items('casts')}) AS actors FROM titles
      WHERE contains(lower(country), lower('India')) AND type = 'Movie')
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10
"""


def keyword_labels(t: DataFrame, keywords: Sequence[str] = VIOLENCE_KEYWORDS,
                   whole_word: bool = False) -> DataFrame:
    """Count titles labelled ``Bad_Content`` (a keyword in the description) or ``Good_Content``.

    By default a keyword matches as a substring ignoring case, so ``skill``
    matches ``kill`` (the default definition); ``whole_word``
    matches whole words only. A NULL description is Good_Content.
    """
    if whole_word:
        bad = whole_word_any("description", keywords)
    else:
        bad = None
        for kw in keywords:
            hit = contains_ci("description", kw)
            bad = hit if bad is None else bad | hit
    label = F.when(F.coalesce(bad, F.lit(False)), "Bad_Content").otherwise("Good_Content")
    return t.groupBy(label.alias("category")).agg(F.count(F.lit(1)).alias("total_count"))


KEYWORD_LABELS_SQL = """
SELECT CASE WHEN contains(lower(description), 'kill') OR contains(lower(description), 'violence')
            THEN 'Bad_Content' ELSE 'Good_Content' END AS category,
       CAST(count(*) AS BIGINT) AS total_count
FROM titles GROUP BY 1
"""

KEYWORD_LABELS_WHOLE_WORD_SQL = f"""
SELECT CASE WHEN regexp_matches(description, '{whole_word_pattern(VIOLENCE_KEYWORDS).replace('(?iu)', '(?i)')}')
            THEN 'Bad_Content' ELSE 'Good_Content' END AS category,
       CAST(count(*) AS BIGINT) AS total_count
FROM titles GROUP BY 1
"""


def title_profile(t: DataFrame) -> DataFrame:
    """Audit of the raw catalog: NULL, blank, padded and ill-formed values per column.

    Ill-formed means: a ``date_added`` that does not parse as ``Month D, YYYY``
    after leading spaces; a ``duration`` that is not a number then ``min``,
    ``Season`` or ``Seasons``; a ``rating`` or ``type`` that looks like a
    duration; a ``release_year`` outside 1900-2100.
    """
    bad = {
        "date_added": parse_long_date("date_added", strict=False).isNull(),
        "duration": ~F.col("duration").rlike(DURATION_FORM),
        "rating": F.col("rating").rlike(DURATION_FORM),
        "type": F.col("type").rlike(DURATION_FORM),
        "release_year": ~F.col("release_year").between(1900, 2100),
    }
    return column_profile(t.select(*ALL_COLUMNS), bad)


def _profile_sql() -> str:
    form = "'[0-9]+ (min|Season|Seasons)'"
    bad = {
        "date_added": f"{_sql.long_date('date_added')} IS NULL",
        "duration": f"NOT regexp_full_match(duration, {form})",
        "rating": f"regexp_full_match(rating, {form})",
        "type": f"regexp_full_match(type, {form})",
        "release_year": "release_year NOT BETWEEN 1900 AND 2100",
    }
    parts = []
    for c in ALL_COLUMNS:
        text = c != "release_year"
        blanks = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if text else "0"
        padded = (f"count(*) FILTER (WHERE trim({c}, ' ') <> '' AND trim({c}, ' ') <> {c})"
                  if text else "0")
        b = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {bad[c]})" if c in bad else "0"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
                     f"CAST({blanks} AS BIGINT) AS blanks, CAST({padded} AS BIGINT) AS padded, "
                     f"CAST({b} AS BIGINT) AS bad FROM titles")
    return "\nUNION ALL ".join(parts)


CATALOG_TITLE_PROFILE_SQL = _profile_sql()


def load_titles(spark: SparkSession, path: str, namespace: str = "catalog",
                root: str | None = None) -> DataFrame:
    """Load the catalog with its declared schema into a replaced table and return it.

    A text value longer than its declared length fails the load, which then
    leaves any earlier table in place. Values are otherwise kept as read.
    """
    from ledgerloom.schemas import TITLES
    raw = spark.read.schema(TITLES).parquet(path)
    return replace_table(enforce(raw, TITLE_LENGTHS), namespace, "titles", root)


LOAD_TITLES_SQL = "SELECT * FROM titles"


# --------------------------------------------------------------------------- jobs

def _titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "titles")


def catalog_trend(t: DataFrame) -> DataFrame:
    """Titles added per year and type, and how many of the type the catalog then holds.

    Titles without a date form a row of year NULL and count in no size.
    """
    added = t.groupBy(F.year(parse_long_date("date_added")).alias("year"), "type").agg(
        F.count(F.lit(1)).alias("titles_added"))
    dated = F.when(F.col("year").isNotNull(), F.col("titles_added"))
    so_far = F.sum(dated).over(Window.partitionBy("type").orderBy("year"))
    return added.withColumn("catalog_size", F.when(F.col("year").isNotNull(), so_far))


CATALOG_TREND_SQL = f"""
WITH a AS (SELECT CAST(year({_sql.long_date('date_added')}) AS INTEGER) AS year, type,
                  count(*) AS titles_added FROM titles GROUP BY 1, 2)
SELECT year, type, titles_added, CASE WHEN year IS NOT NULL THEN
  (SELECT CAST(sum(b.titles_added) AS BIGINT) FROM a b
   WHERE b.type IS NOT DISTINCT FROM a.type AND b.year <= a.year) END AS catalog_size
FROM a
"""


def catalog_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Growth of the catalog per year and type."""
    return catalog_trend(_titles(spark, root))


def count_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_type(_titles(spark, root))


def most_common_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return most_common_rating(_titles(spark, root))


def released_in_year_job(spark: SparkSession, root: str) -> DataFrame:
    return released_in(_titles(spark, root), 2020, "Movie")


def top_countries_job(spark: SparkSession, root: str) -> DataFrame:
    return top_countries(_titles(spark, root), 5)


def longest_movie_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_movie(_titles(spark, root))


def longest_movie_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_movie_numeric(_titles(spark, root))


def recently_added_job(spark: SparkSession, root: str) -> DataFrame:
    return recently_added(_titles(spark, root), AS_OF, 5)


def titles_by_director_job(spark: SparkSession, root: str) -> DataFrame:
    return by_director(_titles(spark, root), "Kofi")


def long_running_shows_job(spark: SparkSession, root: str) -> DataFrame:
    return long_running_shows(_titles(spark, root), 5)


def genre_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_counts(_titles(spark, root))


def country_yearly_share_job(spark: SparkSession, root: str) -> DataFrame:
    return country_yearly_share(_titles(spark, root), "India", 5, "exact")


def country_yearly_share_member_job(spark: SparkSession, root: str) -> DataFrame:
    return country_yearly_share(_titles(spark, root), "India", 5, "member")


def documentary_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return in_genre(_titles(spark, root), "Documentaries", "Movie")


def missing_director_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_director(_titles(spark, root))


def actor_recent_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_titles(_titles(spark, root), "Mira", AS_OF, 10)


def actor_recent_movie_count_job(spark: SparkSession, root: str) -> DataFrame:
    """How many movies featuring the actor were released in the last ten years."""
    return actor_titles(_titles(spark, root), "Mira", AS_OF, 10, type_="Movie", count=True)


def top_movie_actors_in_country_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten actors appearing in most movies from the country."""
    return top_actors(_titles(spark, root), "India", 10, type_="Movie")


def top_actors_in_country_job(spark: SparkSession, root: str) -> DataFrame:
    return top_actors(_titles(spark, root), "India", 10)


def keyword_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_labels(_titles(spark, root))


def keyword_labels_whole_word_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_labels(_titles(spark, root), whole_word=True)


def catalog_title_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return title_profile(_titles(spark, root))


def load_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return load_titles(spark, table_path(root, "titles"))
