"""Date arithmetic and date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._cols import col

#: Format of long dates such as ``March 4, 2021`` (full English month name).
LONG_DATE_FORMAT = "MMMM d, yyyy"
#: Text shape a long date must have: a word, a one- or two-digit day, a comma, a four-digit year.
LONG_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
#: Format of numeric dates such as ``3/6/2023`` (one- or two-digit month and day).
MONTH_DAY_YEAR_FORMAT = "M/d/yyyy"
#: Text shape a numeric date must have: one- or two-digit month and day, four-digit year.
MONTH_DAY_YEAR_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _forward_months(s: Column, e: Column) -> Column:
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)


def completed_months(start: "str | Column", end: "str | Column") -> Column:
    """Whole calendar months elapsed from ``start`` to ``end``.

    This is the month difference, less one when the later day-of-month is
    smaller: 2021-01-31 to 2021-02-28 is 0 months, to 2021-03-01 is 1 month.
    A backwards span is the negative of the forward one. Ages in completed
    years are ``completed_months(birth, day) div 12``.
    """
    s, e = col(start), col(end)
    return F.when(e < s, -_forward_months(e, s)).otherwise(_forward_months(s, e))


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    # Fails the job on a non-NULL value that does not parse, whatever the
    # session's ANSI setting is.
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.lit(f"value is not a valid {what} date"))).otherwise(parsed)


def parse_long_date(c: "str | Column", strict: bool = True) -> Column:
    """Parse text such as ``March 4, 2021``, ignoring leading spaces.

    The month name is matched ignoring case; any other spacing, a short year
    or trailing text does not parse.

    With ``strict`` a non-NULL value that does not parse fails the job;
    otherwise it becomes NULL.
    """
    raw = col(c)
    text = F.ltrim(raw)
    parsed = F.when(text.rlike(LONG_DATE_SHAPE), F.try_to_date(text, LONG_DATE_FORMAT))
    return _strict(parsed, raw, "'Month D, YYYY'") if strict else parsed


def parse_month_day_year(c: "str | Column", strict: bool = True) -> Column:
    """Parse ``M/D/YYYY`` text (one- or two-digit month and day, four-digit year).

    Impossible dates such as ``2/30/2023``, short or signed years and
    surrounding spaces do not parse. With ``strict`` they fail
    the job; otherwise they become NULL.
    """
    raw = col(c)
    parsed = F.when(raw.rlike(MONTH_DAY_YEAR_SHAPE), F.try_to_date(raw, MONTH_DAY_YEAR_FORMAT))
    return _strict(parsed, raw, "M/D/YYYY") if strict else parsed
