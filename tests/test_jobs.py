"""Job-market analyses: figures worked out by hand, and the SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.plans import jobs
from tests.frames import d, frame
from tests.sqlcheck import assert_same, duck

CASES = [(jobs.role_trends_job, jobs.ROLE_TRENDS_SQL), (jobs.role_switches_job, jobs.ROLE_SWITCHES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


# All postings below are made up for the tests.

def postings(spark, rows):
    keys = ("role", "posted_at", "annual_salary", "skills")
    return frame(spark, "job_postings", [{"job_id": i, **dict(zip(keys, r))} for i, r in enumerate(rows)])


def test_skills_exactly_at_the_mean_are_kept(spark):
    skills = ", ".join("abcdefg")
    rows = [("x", None, pay, skills) for pay in (100_000, 100_000, 100_001)]
    assert jobs.high_value_skills(postings(spark, rows)).count() == 7


def test_role_trends(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    rows = [("a", at("2023-02-28T23:59"), 10, None), ("a", at("2023-02-01"), None, None), ("b", at("2023-02-05"), 30, None),
            ("a", at("2024-02-29"), 40, None), ("c", at("2024-02-01"), None, None), ("b", at("2024-03-01"), 5, None)]
    got = {(r.month, r.role): tuple(r)[2:] for r in jobs.role_trends(postings(spark, rows)).collect()}
    assert got == {
        (d("2023-02-01"), "a"): (2, 2 / 3, 10.0, None, None), (d("2023-02-01"), "b"): (1, 1 / 3, 30.0, None, None),
        (d("2024-02-01"), "a"): (1, 0.5, 40.0, 2 / 3, 10.0), (d("2024-02-01"), "c"): (1, 0.5, None, 0.0, None),
        (d("2024-03-01"), "b"): (1, 1.0, 5.0, None, None)}


def test_role_switches(spark):
    rows = [("a", None, 100, "SQL, sql , r"), ("a", None, None, "sql"), ("b", None, 50, "sql, python"), ("b", None, 70, "java"),
            ("b", None, None, " Java,python"), ("c", None, None, None)]
    got = {(r.from_role, r.to_role): tuple(r)[2:] for r in jobs.role_switches(postings(spark, rows)).collect()}
    assert len(got) == 6
    # b asks for sql in 1/3 of postings, python and java in 2/3 each; a for sql in all of them.
    assert got["a", "b"] == (pytest.approx((1 / 3) / (5 / 3)), 100.0, 60.0, "java")
    assert got["b", "a"] == (pytest.approx((1 / 3) / 1.5), 60.0, 100.0, "sql")
    assert got["a", "c"] == (None, 100.0, None, None) and got["c", "a"] == (0.0, None, 100.0, "sql")


def test_salaries_and_skills_by_role(spark):
    df = postings(spark, [("a", None, 10, "x, y"), ("a", None, 30, "x"), ("a", None, None, None), ("b", None, 40, "y"), ("c", None, None, "")])
    assert {tuple(r) for r in jobs.salary_by_role(df).collect()} == {
        ("a", 3, 20.0, 10, 30, 2), ("b", 1, 40.0, 40, 40, 1), ("c", 1, None, None, None, 3)}
    assert {tuple(r) for r in jobs.skills_for_role(df).collect()} == {("a", "x", 2, 2 / 3), ("a", "y", 1, 1 / 3), ("b", "y", 1, 1.0)}
    assert {tuple(r) for r in jobs.salary_by_skill(df).collect()} == {("x", 2, 20.0), ("y", 2, 25.0)}
    assert {tuple(r) for r in jobs.salary_by_skill(df, by_role=True).collect()} == {("a", "x", 2, 20.0), ("a", "y", 1, 10.0), ("b", "y", 1, 40.0)}
    assert [tuple(r) for r in jobs.best_role_match(df, ["Y"]).collect()] == [("b", 1.0, 40.0), ("a", 1 / 3, 20.0), ("c", None, None)]


def estimates(df):
    return {r.job_id: r.expected_salary for r in jobs.salary_estimates(df).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_estimates_are_as_close_as_the_mean_of_the_role(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    con.register("estimates", jobs.salary_estimates_job(spark, root).toArrow())
    ours, plain, missing, same = con.execute("""
        WITH s AS (SELECT *, sum(annual_salary) OVER r - annual_salary AS others, count(*) OVER r - 1 AS n,
                          (sum(annual_salary) OVER () - annual_salary) / (count(*) OVER () - 1) AS every
                   FROM job_postings WHERE annual_salary IS NOT NULL WINDOW r AS (PARTITION BY role))
        SELECT sum((expected_salary - annual_salary) ** 2),
               sum((CASE WHEN n > 0 THEN others / n ELSE every END - annual_salary) ** 2),
               (SELECT count(*) FROM estimates WHERE expected_salary IS NULL),
               (SELECT count(*) FROM estimates) = (SELECT count(*) FROM job_postings)
        FROM s JOIN estimates USING (job_id)""").fetchone()
    assert ours <= 1.05 * plain and missing == 0 and same


def test_estimates_worked_out(spark):
    rows = [("a", None, 100, None), ("a", None, 200, None), ("b", None, 600, None), ("b", None, None, None)]
    df = postings(spark, rows)
    by_role = {r.job_id: r.expected_salary for r in jobs.salary_estimates(df, [("role", 2)]).collect()}
    # The first: 400 for all others, which counts twice, and 200 for the other one in its role.
    assert by_role == {0: (200 + 2 * 400) / 3, 1: (100 + 2 * 350) / 3, 2: 150.0, 3: (600 + 2 * 300) / 3}


def test_own_salary_does_not_matter(spark):
    rows = [("a", None, 100, None), ("a", None, 250, None), ("b", None, 70, None)]
    for pay in (None, 1, 10**9):
        changed = [("a", None, pay, None), *rows[1:]]
        assert estimates(postings(spark, changed))[0] == estimates(postings(spark, rows))[0]
    assert estimates(postings(spark, [("a", None, 5, None), ("b", None, None, None)])) == {0: None, 1: 5.0}
    assert estimates(postings(spark, [])) == {}
