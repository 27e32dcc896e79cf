"""Exact decimal arithmetic.

Spark's ``/`` on integers returns a double, and decimal division keeps only
as many fraction digits as the result precision allows. Report figures that
are "rounded half-up to two places" are therefore computed here with integer
arithmetic on ``decimal(38,0)`` values, which is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._cols import col

_INT = "decimal(38,0)"


def _exact_quotient(num: Column, den: Column) -> Column:
    # num and den are non-negative integral decimals with den > 0: subtracting
    # the remainder first makes the division exact, so floor() loses nothing.
    return F.floor((num - F.pmod(num, den)) / den).cast(_INT)


def scaled_decimal(unscaled: Column, places: int) -> Column:
    """Turn an integral count of ``10**-places`` units into ``decimal(38, places)``."""
    if places == 0:
        return unscaled.cast(_INT)
    return (unscaled.cast(_INT) * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})")


def half_up_units(num: "str | Column", den: "str | Column", places: int = 2) -> Column:
    """``num / den`` rounded half away from zero, as a whole count of ``10**-places`` units.

    ``num`` and ``den`` must hold whole numbers. The result is an integral
    ``decimal(38,0)``; NULL when either input is NULL or ``den`` is 0. Use it
    where more places are needed than a decimal product can carry.
    """
    n = col(num).cast(_INT)
    d = col(den).cast(_INT)
    ad = F.abs(d)
    twice_scale = F.lit(2 * 10 ** places).cast(_INT)
    q = _exact_quotient(F.abs(n) * twice_scale + ad, ad * 2)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def half_up_ratio(num: "str | Column", den: "str | Column", places: int = 2) -> Column:
    """``num / den`` rounded once, half away from zero, to ``places`` decimals.

    ``num`` and ``den`` must hold whole numbers (counts, sums of integers, or
    decimal sums already multiplied up to whole units). The result is an exact
    ``decimal(38, places)``; it is NULL when either input is NULL or ``den`` is 0.
    """
    if places > 6:
        raise ValueError("use half_up_units for more than 6 places")
    return scaled_decimal(half_up_units(num, den, places), places)


def floor_div(num: "str | Column", den: "str | Column") -> Column:
    """Integer division rounding toward negative infinity, as a ``bigint``.

    NULL when ``den`` is 0. Used where a report truncates an average to a
    whole amount.
    """
    n = col(num).cast(_INT)
    d = col(den).cast(_INT)
    # floor(n / d) == floor(-n / -d): work with a positive divisor, for which
    # pmod is the non-negative remainder and the division below is exact.
    pn = F.when(d < 0, -n).otherwise(n)
    pd = F.abs(d)
    return F.when(d != 0, F.floor((pn - F.pmod(pn, pd)) / pd).cast("bigint"))


def sum_exact(c: "str | Column", places: int = 2) -> Column:
    """Exact sum of a decimal column with ``places`` fraction digits, as ``decimal(38, places)``.

    Values are accumulated as whole ``10**-places`` units in a ``bigint``
    instead of a wide decimal, which Spark would add up with arbitrary-precision
    objects row by row. Sums beyond the ``bigint`` range (about 9.2e18 units)
    fail under ANSI mode rather than wrap. NULL when every input is NULL.
    """
    units = (col(c) * F.lit(10 ** places)).cast("bigint")
    return scaled_decimal(F.sum(units), places)
