"""Column expressions shared by the operators, all Spark built-ins."""

from tillroll.functions.columns import (
    blank_to_null,
    count_true,
    month_start,
    nan_to_null,
    round2,
    strict_date,
    trim_spaces,
)

__all__ = [
    "blank_to_null",
    "count_true",
    "month_start",
    "nan_to_null",
    "round2",
    "strict_date",
    "trim_spaces",
]
