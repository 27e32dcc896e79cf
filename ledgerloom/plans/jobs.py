"""Job-market dashboard over ``job_postings``: salaries per role and per skill.

A posting's skills are the distinct, trimmed, lower-cased, non-empty pieces
of its comma list. Per-skill figures explode that array inside the scan
stage and aggregate map-side, so a skill named on a third of all postings
costs no more than any other. Salaries average the non-NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import skill_set
from ledgerloom.operators.analytics import top_k_per_group
from ledgerloom.operators.joins import spread_join
from ledgerloom.sources import read_table

#: What narrows a salary estimate down step by step, and as how many postings the wider estimate counts.
ESTIMATE_STEPS = (("role", 2), ("job_country", 50), ("job_title", 50), ("company_name", 50))
#: Skill set checked against each role's demand in the role-match question.
DEFAULT_SKILLS = ("sql", "python", "excel")

_SKILLS_SQL = ("list_distinct(list_filter(list_transform(string_split(skills, ','), "
               "lambda x: lower(trim(x, ' '))), lambda x: x <> ''))")


def posting_skills(j: DataFrame) -> DataFrame:
    """One row per (posting, distinct skill) with the posting's role and salary."""
    return j.select("job_id", "role", "annual_salary",
                    F.explode(skill_set("skills")).alias("skill"))


def salary_by_role(j: DataFrame) -> DataFrame:
    """Postings, mean, minimum and maximum salary per role, ranked by mean (NULL last)."""
    roles = j.groupBy("role").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("annual_salary").alias("avg_salary"),
        F.min("annual_salary").alias("min_salary"), F.max("annual_salary").alias("max_salary"))
    rank = F.rank().over(Window.orderBy(F.col("avg_salary").desc_nulls_last()))
    return roles.withColumn("salary_rank", rank.cast("int"))


SALARY_BY_ROLE_SQL = """
SELECT role, CAST(count(*) AS BIGINT) AS postings, avg(annual_salary) AS avg_salary,
       min(annual_salary) AS min_salary, max(annual_salary) AS max_salary,
       CAST(rank() OVER (ORDER BY avg(annual_salary) DESC NULLS LAST) AS INTEGER) AS salary_rank
FROM job_postings GROUP BY 1
"""


def skills_for_role(j: DataFrame, k: int = 10) -> DataFrame:
    """Each role's ``k`` most requested skills and the share of its postings asking for each.

    The share's denominator counts all of the role's postings, with or
    without skills. Ties are broken by skill name.
    """
    counts = posting_skills(j).groupBy("role", "skill").agg(F.count(F.lit(1)).alias("postings"))
    totals = j.groupBy("role").agg(F.count(F.lit(1)).alias("_all"))
    shared = counts.join(totals, "role").withColumn(
        "share", F.col("postings").cast("double") / F.col("_all").cast("double"))
    top = top_k_per_group(shared, ["role"], [F.col("postings").desc(), F.col("skill").asc()], k)
    return top.select("role", "skill", "postings", "share")


SKILLS_FOR_ROLE_SQL = f"""
WITH s AS (SELECT role, unnest({_SKILLS_SQL}) AS skill FROM job_postings),
c AS (SELECT role, skill, count(*) AS postings FROM s GROUP BY 1, 2),
t AS (SELECT role, count(*) AS n FROM job_postings GROUP BY 1)
SELECT role, skill, CAST(postings AS BIGINT) AS postings, postings / n AS share
FROM c JOIN t USING (role)
QUALIFY row_number() OVER (PARTITION BY role ORDER BY postings DESC, skill ASC) <= 10
"""


def salary_by_skill(j: DataFrame, by_role: bool = False) -> DataFrame:
    """Postings naming each skill and their mean salary, optionally within each role."""
    keys = ["role", "skill"] if by_role else ["skill"]
    return posting_skills(j).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"), F.avg("annual_salary").alias("avg_salary"))


SALARY_BY_SKILL_SQL = f"""
SELECT skill, CAST(count(*) AS BIGINT) AS postings, avg(annual_salary) AS avg_salary
FROM (SELECT annual_salary, unnest({_SKILLS_SQL}) AS skill FROM job_postings) GROUP BY 1
"""
SALARY_BY_SKILL_AND_ROLE_SQL = f"""
SELECT role, skill, CAST(count(*) AS BIGINT) AS postings, avg(annual_salary) AS avg_salary
FROM (SELECT role, annual_salary, unnest({_SKILLS_SQL}) AS skill FROM job_postings) GROUP BY 1, 2
"""


def high_value_skills(j: DataFrame) -> DataFrame:
    """Skills at or above the mean skill in both demand and pay (NULL pay never qualifies).

    Sums are compared as exact numbers instead of dividing them, so that a skill
    exactly at the mean qualifies.
    """
    skills = salary_by_skill(j).withColumn("_pay", F.col("avg_salary").cast("decimal(28,10)"))
    every = Window.partitionBy()
    popular = F.col("postings") * F.count(F.lit(1)).over(every) >= F.sum("postings").over(every)
    well_paid = F.col("_pay") * F.count("_pay").over(every).cast("decimal(10,0)") >= F.sum("_pay").over(every)
    return skills.withColumn("_high", popular & well_paid).where("_high").select("skill", "postings", "avg_salary")


HIGH_VALUE_SKILLS_SQL = f"""
WITH s AS (SELECT *, CAST(avg_salary AS DECIMAL(28,10)) AS pay FROM ({SALARY_BY_SKILL_SQL}))
SELECT skill, postings, avg_salary FROM s
WHERE postings * (SELECT count(*) FROM s) >= (SELECT sum(postings) FROM s)
  AND pay * (SELECT CAST(count(pay) AS DECIMAL(10,0)) FROM s) >= (SELECT sum(pay) FROM s)
"""


def best_role_match(j: DataFrame, skills: Sequence[str] = DEFAULT_SKILLS) -> DataFrame:
    """Rank roles by the share of their skill mentions that ``skills`` covers, then by pay.

    A mention is a (posting, skill) pair; roles with no mentions have a NULL
    coverage and sort last.
    """
    wanted = sorted({s.strip().lower() for s in skills})
    mentions = posting_skills(j).groupBy("role").agg(
        F.count(F.lit(1)).alias("_mentions"),
        F.count_if(F.col("skill").isin(wanted)).alias("_covered"))
    pay = j.groupBy("role").agg(F.avg("annual_salary").alias("avg_salary"))
    out = pay.join(mentions, "role", "left").select(
        "role", (F.col("_covered").cast("double") / F.col("_mentions").cast("double"))
        .alias("skill_coverage"), "avg_salary")
    return out.orderBy(F.col("skill_coverage").desc_nulls_last(),
                       F.col("avg_salary").desc_nulls_last())


BEST_ROLE_MATCH_SQL = f"""
WITH m AS (SELECT role, count(*) AS n, count(*) FILTER (WHERE skill IN ('sql', 'python', 'excel')) AS c
           FROM (SELECT role, unnest({_SKILLS_SQL}) AS skill FROM job_postings) GROUP BY 1),
p AS (SELECT role, avg(annual_salary) AS avg_salary FROM job_postings GROUP BY 1)
SELECT p.role, m.c / m.n AS skill_coverage, p.avg_salary FROM p LEFT JOIN m USING (role)
"""


def role_trends(j: DataFrame) -> DataFrame:
    """Each role's share of a month's postings and its mean salary, next to the same month a year before.

    ``share_year_ago`` is 0 for a role that nobody looked for in a month with other
    postings, and NULL for a month without any. ``avg_salary_year_ago`` is NULL in both cases.
    """
    per = j.groupBy(F.trunc("posted_at", "month").alias("month"), "role").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("annual_salary").alias("avg_salary"))
    per = per.withColumn("_all", F.sum("postings").over(Window.partitionBy("month"))).withColumn(
        "share", F.col("postings") / F.col("_all"))
    later = F.add_months("month", 12).alias("month")
    before = per.select(later, "role", F.col("share").alias("_share"), F.col("avg_salary").alias("avg_salary_year_ago"))
    months = per.select(later).distinct().withColumn("_known", F.lit(0.0))
    return per.join(months, "month", "left").join(before, ["month", "role"], "left").select(
        "month", "role", "postings", "share", "avg_salary", F.coalesce("_share", "_known").alias("share_year_ago"),
        "avg_salary_year_ago")


ROLE_TRENDS_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, role, count(*) AS postings, avg(annual_salary) AS pay
           FROM job_postings GROUP BY 1, 2),
s AS (SELECT *, postings / sum(postings) OVER (PARTITION BY month) AS share FROM m)
SELECT month, role, postings, share, pay AS avg_salary,
       CASE WHEN month - INTERVAL 1 YEAR IN (SELECT month FROM s) THEN
         coalesce((SELECT share FROM s b WHERE b.month = a.month - INTERVAL 1 YEAR AND b.role = a.role), 0) END AS share_year_ago,
       (SELECT pay FROM s b WHERE b.month = a.month - INTERVAL 1 YEAR AND b.role = a.role) AS avg_salary_year_ago
FROM s a
"""


def role_switches(j: DataFrame) -> DataFrame:
    """For every ordered pair of roles: how far known skills carry, both salaries, and what to learn first.

    A skill's demand is the share of a role's postings that name it. ``skill_overlap`` is
    the part of the new role's demand that the old role's covers, NULL if the new role names no
    skills. ``learn_first`` is the skill whose demand grows the most, the first by name if several do.

    Demands are compared over the common denominator of both roles' postings, as whole numbers, so ties
    are exact. Postings are read once per skill and once per role; pairs are made from these counts.
    """
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    roles = j.groupBy("role").agg(F.count(F.lit(1)).alias("n"), F.avg("annual_salary").alias("salary"))
    # The result has a row for every pair, so one list of all roles is small next to it.
    every = roles.agg(F.collect_list(F.struct("role", "n", "salary"))).scalar()
    demand = posting_skills(j).groupBy("role", "skill").agg(F.count(F.lit(1)).alias("c"))
    skills = demand.groupBy("skill").agg(F.collect_list(F.struct("role", "c")).alias("_asked"))
    sizes = roles.agg(F.map_from_entries(F.collect_list(F.struct("role", "n")))).scalar()
    compared = skills.select("skill", "_asked", F.explode("_asked").alias("_to"), F.map_from_entries("_asked").alias("_counts")).select(
        "skill", "_to", "_counts", F.explode(every).alias("_from")).where("_from.role != _to.role").select(
        "skill", F.col("_from.role").alias("from_role"), F.col("_to.role").alias("to_role"), F.col("_to.c").alias("_to_count"),
        F.coalesce(F.col("_counts")[F.col("_from.role")], F.lit(0)).alias("_from_count"), F.col("_from.n").alias("_from_n"),
        sizes[F.col("_to.role")].alias("_to_n"))
    wanted, known = exact("_to_count") * exact("_from_n"), exact("_from_count") * exact("_to_n")
    more = F.when(wanted > known, F.struct((known - wanted).alias("less"), "skill"))
    overlaps = compared.groupBy("from_role", "to_role").agg(
        (F.sum(F.least(wanted, known)).cast("double") / F.sum(wanted).cast("double")).alias("skill_overlap"),
        F.min(more)["skill"].alias("learn_first"))
    pairs = roles.select(F.col("role").alias("from_role"), F.col("salary").alias("from_salary"), F.explode(every).alias("_to")).select(
        "from_role", F.col("_to.role").alias("to_role"), "from_salary", F.col("_to.salary").alias("to_salary")).where("from_role != to_role")
    return pairs.join(overlaps, ["from_role", "to_role"], "left").select(
        "from_role", "to_role", "skill_overlap", "from_salary", "to_salary", "learn_first")


ROLE_SWITCHES_SQL = f"""
WITH r AS (SELECT role, count(*) AS n, avg(annual_salary) AS salary FROM job_postings GROUP BY 1),
d AS (SELECT role, skill, count(*) AS c FROM (SELECT role, unnest({_SKILLS_SQL}) AS skill FROM job_postings) GROUP BY 1, 2),
p AS (SELECT f.role AS from_role, t.role AS to_role, f.n AS from_n, t.n AS to_n, f.salary AS from_salary, t.salary AS to_salary
      FROM r f JOIN r t ON f.role <> t.role),
x AS (SELECT p.*, t.skill, CAST(t.c AS HUGEINT) * from_n AS wanted, CAST(coalesce(f.c, 0) AS HUGEINT) * to_n AS known
      FROM p LEFT JOIN d t ON t.role = to_role LEFT JOIN d f ON f.role = from_role AND f.skill = t.skill)
SELECT from_role, to_role, CAST(sum(least(wanted, known)) AS DOUBLE) / sum(wanted) AS skill_overlap,
       any_value(from_salary) AS from_salary, any_value(to_salary) AS to_salary,
       first(skill ORDER BY known - wanted, skill) FILTER (WHERE wanted > known) AS learn_first
FROM x GROUP BY 1, 2
"""


def salary_percentiles_by_role(j: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate salary quartiles per role, with the exact number of salaries.

    ``percentile_approx`` keeps a bounded summary per role that is merged
    map-side, so no role's salaries are ever sorted in one task; its rank
    error is at most ``1 / accuracy`` of the role's salaries.
    """
    q = F.percentile_approx("annual_salary", [0.25, 0.5, 0.75], accuracy)
    stats = (j.where(F.col("annual_salary").isNotNull())
             .groupBy("role").agg(F.count(F.lit(1)).alias("salaries"), q.alias("_q")))
    return stats.select("role", "salaries", *[F.col("_q")[i].cast("double").alias(name)
                                              for i, name in enumerate(["p25", "p50", "p75"])])


def salary_estimates(j: DataFrame, steps: Sequence[tuple[str, int]] = ESTIMATE_STEPS) -> DataFrame:
    """An expected salary for every posting, from the salaries of the others.

    The mean of all postings is narrowed down to those of the same role, then of the
    same country as well, and so on. At each step the wider estimate counts as if it
    were a number of further postings, so a mean of few salaries changes little. A posting's own
    salary is taken out of every sum and never influences its estimate.
    """
    own, one = F.coalesce("annual_salary", F.lit(0)), F.col("annual_salary").isNotNull().cast("int")
    names = [name for name, _ in steps]
    sums = [F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")]
    finest = j.where("annual_salary IS NOT NULL").groupBy(*names).agg(
        F.sum("annual_salary").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    total, n = finest.agg(*sums).first()
    rows = j.select("job_id", "annual_salary", *names, (
        (F.lit(total or 0) - own) / F.nullif(F.lit(n or 0) - one, F.lit(0))).alias("expected_salary"))
    for i, (_, weight) in enumerate(steps, 1):
        # A struct also matches where a part of it is NULL.
        key = F.struct(*names[:i]).alias("_key")
        known = finest.groupBy(key).agg(*sums)
        others, count = F.coalesce("_sum", F.lit(0)) - own, F.coalesce("_n", F.lit(0)) - one
        rows = spread_join(rows.withColumn("_key", key), known, "_key").withColumn(
            "expected_salary", (others + weight * F.col("expected_salary")) / (count + weight)).drop("_key", "_sum", "_n")
    return rows.select("job_id", "expected_salary")


def _estimates_sql() -> str:
    """Each step is one more subquery around the estimate of the step before."""
    own, names = "coalesce(annual_salary, 0)", ", ".join(name for name, _ in ESTIMATE_STEPS)
    sql = f"""SELECT job_id, annual_salary, {names}, CAST(coalesce(sum(annual_salary) OVER (), 0) - {own} AS DOUBLE)
       / nullif(count(annual_salary) OVER () - (annual_salary IS NOT NULL)::INT, 0) AS expected_salary FROM job_postings"""
    for i, (_, weight) in enumerate(ESTIMATE_STEPS, 1):
        same = "OVER (PARTITION BY " + ", ".join(name for name, _ in ESTIMATE_STEPS[:i]) + ")"
        sql = f"""SELECT * REPLACE ((CAST(coalesce(sum(annual_salary) {same}, 0) - {own} AS DOUBLE) + {weight} * expected_salary)
       / (count(annual_salary) {same} - (annual_salary IS NOT NULL)::INT + {weight}) AS expected_salary) FROM ({sql})"""
    return f"SELECT job_id, expected_salary FROM ({sql})"


SALARY_ESTIMATES_SQL = _estimates_sql()


# --------------------------------------------------------------------------- jobs

def _postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_postings")


def salary_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_by_role(_postings(spark, root))


def skills_for_role_job(spark: SparkSession, root: str) -> DataFrame:
    return skills_for_role(_postings(spark, root), 10)


def salary_by_skill_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_by_skill(_postings(spark, root))


def salary_by_skill_and_role_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_by_skill(_postings(spark, root), by_role=True)


def high_value_skills_job(spark: SparkSession, root: str) -> DataFrame:
    return high_value_skills(_postings(spark, root))


def best_role_match_job(spark: SparkSession, root: str) -> DataFrame:
    return best_role_match(_postings(spark, root), DEFAULT_SKILLS)


def salary_percentiles_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_percentiles_by_role(_postings(spark, root))


def role_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return role_trends(_postings(spark, root))


def role_switches_job(spark: SparkSession, root: str) -> DataFrame:
    return role_switches(_postings(spark, root))


def salary_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_estimates(_postings(spark, root))
