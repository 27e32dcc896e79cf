"""SQL fragments for the DuckDB statements that restate each analysis.

Every analysis module keeps, beside its code, a SQL statement that computes
the same result over the raw tables registered as views under their names.
The tests run both and compare them. These helpers spell out, once, the
exact integer arithmetic those statements share.
"""

from __future__ import annotations


def _forward_months(a: str, b: str) -> str:
    return (f"((year({b}) - year({a})) * 12 + month({b}) - month({a})"
            f" - CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)")


def months(a: str, b: str) -> str:
    """Completed calendar months from date ``a`` to date ``b`` (negative when ``b < a``)."""
    return (f"(CASE WHEN ({b}) < ({a}) THEN -{_forward_months(b, a)} "
            f"ELSE {_forward_months(a, b)} END)")


def half_up_units(n: str, d: str, places: int = 2) -> str:
    """``n / d`` rounded half away from zero, in whole ``10**-places`` units (HUGEINT)."""
    n_, d_ = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    q = f"((2 * abs({n_}) * {10 ** places} + abs({d_})) // (2 * abs({d_})))"
    return (f"(CASE WHEN {d_} = 0 THEN NULL WHEN ({n_} < 0) <> ({d_} < 0) THEN -{q} "
            f"ELSE {q} END)")


def half_up(n: str, d: str, places: int = 2) -> str:
    """``n / d`` rounded half away from zero to ``places``, as DECIMAL(38, places)."""
    unit = "0." + "0" * (places - 1) + "1"
    return (f"CAST(CAST({half_up_units(n, d, places)} AS DECIMAL(38,0)) * "
            f"CAST({unit} AS DECIMAL({places + 1},{places})) AS DECIMAL(38,{places}))")


def floor_div(n: str, d: str) -> str:
    """Integer division rounding toward negative infinity, as BIGINT."""
    d_ = f"CAST(({d}) AS HUGEINT)"
    pn = f"(CASE WHEN {d_} < 0 THEN -CAST(({n}) AS HUGEINT) ELSE CAST(({n}) AS HUGEINT) END)"
    pd = f"abs({d_})"
    return (f"CAST(CASE WHEN {d_} = 0 THEN NULL ELSE "
            f"({pn} - ((({pn} % {pd}) + {pd}) % {pd})) // {pd} END AS BIGINT)")


def items(col: str) -> str:
    """Trimmed pieces of a comma list; NULL and '' give none (use with unnest)."""
    return f"list_transform(string_split(nullif({col}, ''), ','), lambda x: trim(x, ' '))"


def long_date(col: str) -> str:
    """Parse 'Month D, YYYY' after leading spaces (NULL when it does not parse)."""
    text = f"ltrim({col}, ' ')"
    return (f"CASE WHEN regexp_full_match({text}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN CAST(try_strptime({text}, '%B %d, %Y') AS DATE) END")


def mdy_date(col: str) -> str:
    """Parse 'M/D/YYYY' (NULL when it does not parse)."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END")
