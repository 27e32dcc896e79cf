"""Layoff tracker: clean the raw export into a staging table, then analyse it.

The cleaning is a chain of pure transforms (see ``ledgerloom.operators.cleaning``)
in a fixed order; Catalyst fuses the text fixes into one projection, so the
whole pipeline costs one deduplication aggregate, one donor aggregate and
one join. The raw table is never modified, and the cleaned rows are written
once to a staging table that the analyses can scan instead of re-cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_month_day_year
from ledgerloom.operators import cleaning as cln
from ledgerloom.operators import variants
from ledgerloom.operators.analytics import running_total, top_k_per_group
from ledgerloom.operators.profiling import (distinct_values, fill_candidates, lookup,
                                            null_rows, preview_change)
from ledgerloom.plans import _sql
from ledgerloom.sources import read_table, stage

COLUMNS = ("company", "location", "industry", "total_laid_off", "percentage_laid_off", "date",
           "stage", "country", "funds_raised_millions")
MEASURES = ("total_laid_off", "percentage_laid_off")


def fix_country(c: str = "country"):
    """Country with trailing dots removed when it starts with 'United States' (any case)."""
    col = F.col(c)
    return F.when(F.lower(col).startswith("united states"), F.rtrim(col, F.lit("."))).otherwise(col)


def standardize(df: DataFrame) -> DataFrame:
    """Text and type fixes, in order: trim company, fold Crypto spellings,
    strip dots from United States, parse dates (failing on bad text), and
    turn a blank industry into NULL."""
    return (df.transform(cln.trim_columns, ["company"])
            .transform(cln.canonicalize_prefix, "industry", "crypto", "Crypto")
            .withColumn("country", fix_country())
            .transform(cln.parse_dates, "date")
            .transform(cln.blank_to_null, ["industry"]))


def prepare_layoffs(raw: DataFrame, through: int = 7) -> DataFrame:
    """The cleaning steps 1 to ``through``: deduplicate (1), standardize (2-6), fill (7)."""
    df = cln.drop_duplicates(raw)
    if through >= 6:
        df = standardize(df)
    if through >= 7:
        df = cln.fill_from_peers(df, "company", "industry", peers=standardize(raw))
    return df.select(*COLUMNS)


def clean_layoffs(raw: DataFrame, dedupe_last: bool = False,
                  check_deleted: bool = False) -> DataFrame:
    """Clean the raw layoff export.

    In order: (1) keep one of each group of fully equal rows, (2) trim
    company, (3) fold industries starting with 'crypto' to 'Crypto', (4) strip
    trailing dots from countries starting with 'United States', (5) parse
    ``M/D/YYYY`` dates, failing on any other text, (6) blank industry to
    NULL, (7) fill a NULL industry with the smallest industry of the same
    company, (8) delete rows with neither a headcount nor a fraction. With
    ``dedupe_last`` the deduplication runs after step 8 instead, so rows that
    only become equal through cleaning collapse too. With ``check_deleted`` a bad
    date also fails the job in a row that step 8 deletes, which reads every date.
    """
    checked = ["date"] if check_deleted else []
    if dedupe_last:
        df = cln.fill_from_peers(standardize(raw), "company", "industry")
        df = cln.drop_if_all_null(df, MEASURES, checked)
        return cln.drop_duplicates(df).select(*COLUMNS)
    return cln.drop_if_all_null(prepare_layoffs(raw, 7), MEASURES, checked)


def _steps_sql(dedupe: bool) -> str:
    src = "(SELECT DISTINCT * FROM layoffs)" if dedupe else "layoffs"
    return f"""
s AS (
  SELECT trim(company, ' ') AS company, location,
         nullif(CASE WHEN starts_with(lower(industry), 'crypto') THEN 'Crypto' ELSE industry END, '')
           AS industry,
         total_laid_off, percentage_laid_off, {_sql.mdy_date('date')} AS date, stage,
         CASE WHEN starts_with(lower(country), 'united states') THEN rtrim(country, '.')
              ELSE country END AS country,
         funds_raised_millions
  FROM {src}),
donor AS (SELECT company, min(industry) AS d FROM s
          WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1),
f AS (
  SELECT s.company, s.location, coalesce(s.industry, donor.d) AS industry, s.total_laid_off,
         s.percentage_laid_off, s.date, s.stage, s.country, s.funds_raised_millions
  FROM s LEFT JOIN donor ON s.company = donor.company)"""


#: Common table expression ``c``: the layoffs cleaned as :func:`clean_layoffs` does.
CLEAN_CTE = f"""WITH {_steps_sql(True).strip()},
c AS (SELECT * FROM f WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL)"""

CLEAN_LAYOFFS_SQL = CLEAN_CTE + "\nSELECT * FROM c"

CLEAN_LAYOFFS_DEDUPE_LAST_SQL = f"""WITH {_steps_sql(False).strip()}
SELECT DISTINCT * FROM f WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
"""


# --------------------------------------------------------------------------- audits

def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Surplus copies of exactly repeated raw rows, numbered 2..n per group."""
    return cln.find_duplicates(raw.select(*COLUMNS))


DUPLICATE_LAYOFF_ROWS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM layoffs GROUP BY ALL)
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
       funds_raised_millions, CAST(r AS INTEGER) AS row_num
FROM g, range(2, n + 1) AS t(r)
"""


def industry_fill_candidates(raw: DataFrame) -> DataFrame:
    """Every (row lacking an industry, row of the same company that has one) pair."""
    return fill_candidates(prepare_layoffs(raw, 6), "company", "industry", "donor_industry")


INDUSTRY_FILL_CANDIDATES_SQL = f"""WITH {_steps_sql(True).strip()}
SELECT a.company, b.industry AS donor_industry
FROM s a JOIN s b ON a.company = b.company
WHERE a.industry IS NULL AND b.industry IS NOT NULL
"""


def without_measures(raw: DataFrame) -> DataFrame:
    """Rows that carry neither a headcount nor a fraction: those the cleaning deletes."""
    return null_rows(prepare_layoffs(raw, 7), MEASURES)


LAYOFFS_WITHOUT_MEASURES_SQL = f"""WITH {_steps_sql(True).strip()}
SELECT * FROM f WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL
"""


def distinct_industries(raw: DataFrame) -> DataFrame:
    """The raw industry domain, NULL and blanks included, to spot spelling variants."""
    return distinct_values(raw, "industry")


DISTINCT_INDUSTRIES_SQL = "SELECT DISTINCT industry FROM layoffs"


def date_parse_preview(raw: DataFrame) -> DataFrame:
    """Each distinct raw date text next to the date it parses to (NULL if it does not)."""
    return preview_change(raw.withColumnRenamed("date", "date_text"), "date_text",
                          parse_month_day_year("date_text", strict=False), "parsed_date")


DATE_PARSE_PREVIEW_SQL = f"""
SELECT date_text, {_sql.mdy_date('date_text')} AS parsed_date
FROM (SELECT DISTINCT date AS date_text FROM layoffs)
"""


def country_fix_preview(raw: DataFrame) -> DataFrame:
    """Each distinct raw country next to its standardized form."""
    return preview_change(raw, "country", fix_country(), "fixed_country")


COUNTRY_FIX_PREVIEW_SQL = """
SELECT country, CASE WHEN starts_with(lower(country), 'united states') THEN rtrim(country, '.')
                     ELSE country END AS fixed_country
FROM (SELECT DISTINCT country FROM layoffs)
"""


def company_lookup(raw: DataFrame, company=None) -> DataFrame:
    """All raw rows of one company, compared ignoring case; surrounding spaces count.

    Without ``company`` the alphabetically first company of the table is
    shown, computed as a scalar subquery rather than collected.
    """
    value = raw.agg(F.min("company")).scalar() if company is None else company
    return lookup(raw.select(*COLUMNS), "company", value)


COMPANY_LOOKUP_SQL = """
SELECT * FROM layoffs WHERE lower(company) = lower((SELECT min(company) FROM layoffs))
"""


def spelling_variants(raw: DataFrame) -> DataFrame:
    """Values of the text columns that may be spellings of the same thing, to decide what to unify."""
    return variants.spelling_variants(raw, ["company", "location", "industry", "country"])


# --------------------------------------------------------------------------- analyses

def extremes(c: DataFrame) -> DataFrame:
    """Largest headcount and largest fraction laid off (the fraction read as a number)."""
    return c.agg(F.max("total_laid_off").alias("max_total_laid_off"),
                 F.max(F.col("percentage_laid_off").try_cast("double"))
                 .alias("max_percentage_laid_off"))


LAYOFF_EXTREMES_SQL = CLEAN_CTE + """
SELECT max(total_laid_off) AS max_total_laid_off,
       max(TRY_CAST(percentage_laid_off AS DOUBLE)) AS max_percentage_laid_off FROM c
"""


def full_shutdowns(c: DataFrame) -> DataFrame:
    """Events that cut the whole workforce (fraction 1), best funded first."""
    whole = F.col("percentage_laid_off").try_cast("decimal(38,10)") == 1
    return c.where(whole).orderBy(F.col("funds_raised_millions").desc_nulls_last())


FULL_SHUTDOWNS_SQL = CLEAN_CTE + """
SELECT * FROM c WHERE TRY_CAST(percentage_laid_off AS DECIMAL(38,10)) = 1
"""


def _total(name: str = "total_laid_off"):
    return F.sum("total_laid_off").cast("bigint").alias(name)


def by_company(c: DataFrame) -> DataFrame:
    """Total laid off per company, largest first."""
    return c.groupBy("company").agg(_total()).orderBy(F.col("total_laid_off").desc_nulls_last())


LAYOFFS_BY_COMPANY_SQL = CLEAN_CTE + """
SELECT company, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off FROM c GROUP BY 1
"""


def by_date(c: DataFrame) -> DataFrame:
    """Total laid off per day; NULL date is its own row."""
    return c.groupBy("date").agg(_total())


LAYOFFS_BY_DATE_SQL = CLEAN_CTE + """
SELECT date, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off FROM c GROUP BY 1
"""


def by_year(c: DataFrame) -> DataFrame:
    """Total laid off per calendar year; NULL year is its own row."""
    return c.groupBy(F.year("date").alias("year")).agg(_total())


LAYOFFS_BY_YEAR_SQL = CLEAN_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM c GROUP BY 1
"""


def rolling(c: DataFrame) -> DataFrame:
    """Monthly totals ('YYYY-MM') and their running total; undated rows dropped.

    The running total is a window over the monthly rows only.
    """
    monthly = (c.where(F.col("date").isNotNull())
               .groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(_total("total_off")))
    return monthly.select("month", "total_off",
                          running_total("total_off", [F.col("month")]).cast("bigint")
                          .alias("rolling_total"))


ROLLING_LAYOFFS_SQL = CLEAN_CTE + """
, m AS (SELECT strftime(date, '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS total_off
        FROM c WHERE date IS NOT NULL GROUP BY 1)
SELECT month, total_off, CAST(sum(total_off) OVER (ORDER BY month) AS BIGINT) AS rolling_total
FROM m
"""


def by_company_year(c: DataFrame) -> DataFrame:
    """Total laid off per company and year; NULL year is its own value."""
    return c.groupBy("company", F.year("date").alias("year")).agg(_total())


LAYOFFS_BY_COMPANY_YEAR_SQL = CLEAN_CTE + """
SELECT company, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off FROM c GROUP BY 1, 2
"""


def top_companies_per_year(c: DataFrame, k: int = 5) -> DataFrame:
    """Companies with the ``k`` largest yearly totals in each year, by dense rank (ties kept).

    The ranking window runs on per-company yearly totals, and Spark limits
    each year's rows to the top ranks before and after the shuffle.
    """
    yearly = by_company_year(c).where(F.col("year").isNotNull())
    ranked = top_k_per_group(yearly, ["year"], [F.col("total_laid_off").desc_nulls_last()], k,
                             method="dense_rank", rank_col="ranking")
    return ranked.select("company", F.col("year").alias("years"), "total_laid_off",
                         F.col("ranking").cast("int").alias("ranking"))


TOP_COMPANIES_PER_YEAR_SQL = CLEAN_CTE + """
, y AS (SELECT company, CAST(year(date) AS INTEGER) AS years,
               CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
        FROM c WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY years ORDER BY total_laid_off DESC NULLS LAST)
                     AS INTEGER) AS ranking FROM y)
SELECT * FROM r WHERE ranking <= 5
"""


def report(c: DataFrame) -> DataFrame:
    """Companies, events, people laid off, full shutdowns and the latest event per industry and country.

    NULL is an industry and a country of its own. Rows are reduced to one per company first,
    which leaves nothing to count twice.
    """
    per = c.groupBy("industry", "country", "company").agg(
        F.count(F.lit(1)).alias("events"), _total(), F.max("date").alias("last_date"),
        F.count_if(F.col("percentage_laid_off").try_cast("decimal(38,10)") == 1).alias("shutdowns"))
    return per.groupBy("industry", "country").agg(
        F.count("company").alias("companies"), F.sum("events").alias("events"), _total(),
        F.sum("shutdowns").alias("shutdowns"), F.max("last_date").alias("last_date"))


LAYOFF_REPORT_SQL = CLEAN_CTE + """
SELECT industry, country, count(DISTINCT company) AS companies, count(*) AS events,
       CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off,
       count(*) FILTER (WHERE TRY_CAST(percentage_laid_off AS DECIMAL(38,10)) = 1) AS shutdowns, max(date) AS last_date
FROM c GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- jobs

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "layoffs")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_layoffs(_raw(spark, root))


def clean_layoffs_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw export and write the rows to a new staging table."""
    return stage(clean_layoffs(_raw(spark, root), check_deleted=True), "layoffs_clean")


def clean_layoffs_dedupe_last_job(spark: SparkSession, root: str) -> DataFrame:
    return stage(clean_layoffs(_raw(spark, root), dedupe_last=True, check_deleted=True),
                 "layoffs_clean_dedupe_last")


def duplicate_layoff_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(_raw(spark, root))


def industry_fill_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return industry_fill_candidates(_raw(spark, root))


def layoffs_without_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return without_measures(_raw(spark, root))


def distinct_industries_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_industries(_raw(spark, root))


def date_parse_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return date_parse_preview(_raw(spark, root))


def country_fix_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return country_fix_preview(_raw(spark, root))


def company_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return company_lookup(_raw(spark, root))


def layoff_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    return extremes(_clean(spark, root))


def full_shutdowns_job(spark: SparkSession, root: str) -> DataFrame:
    return full_shutdowns(_clean(spark, root))


def layoffs_by_company_job(spark: SparkSession, root: str) -> DataFrame:
    return by_company(_clean(spark, root))


def layoffs_by_date_job(spark: SparkSession, root: str) -> DataFrame:
    return by_date(_clean(spark, root))


def layoffs_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return by_year(_clean(spark, root))


def rolling_layoffs_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling(_clean(spark, root))


def layoffs_by_company_year_job(spark: SparkSession, root: str) -> DataFrame:
    return by_company_year(_clean(spark, root))


def top_companies_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return top_companies_per_year(_clean(spark, root), 5)


def layoff_report_job(spark: SparkSession, root: str) -> DataFrame:
    return report(_clean(spark, root))


def spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return spelling_variants(_raw(spark, root))
