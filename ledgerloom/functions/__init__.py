"""Column-level helpers shared by the operators and analyses.

Each helper returns a :class:`pyspark.sql.Column` built from built-in
expressions, so it is evaluated inside whole-stage generated code.
"""

from ledgerloom.functions.dates import completed_months, parse_long_date, parse_month_day_year
from ledgerloom.functions.numeric import (floor_div, half_up_ratio, half_up_units, scaled_decimal,
                                          sum_exact)
from ledgerloom.functions.text import (concat_skip_null, contains_ci, list_items, skill_set,
                                       whole_word_any)

__all__ = [
    "completed_months", "parse_long_date", "parse_month_day_year",
    "floor_div", "half_up_ratio", "half_up_units", "scaled_decimal", "sum_exact",
    "concat_skip_null", "contains_ci", "list_items", "skill_set", "whole_word_any",
]
