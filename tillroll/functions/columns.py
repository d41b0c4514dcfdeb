"""Small column builders used throughout the cleaning and metric operators.

All of them compose Spark built-in functions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# A date text must be exactly four digits, dash, two digits, dash, two digits.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_spaces(c: Column) -> Column:
    """Strip outer U+0020 spaces only; tabs, no-break spaces and case stay."""
    return F.btrim(c, F.lit(" "))


def blank_to_null(c: Column) -> Column:
    """An empty string becomes NULL (apply after trimming)."""
    return F.nullif(c, F.lit(""))


def strict_date(c: Column, source_type: DataType | None = None) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; any other text becomes NULL.

    The text is not trimmed first, so ``' 2026-07-01'`` is not a date, and an
    impossible day such as ``2026-02-30`` is NULL rather than an error. Columns
    that already hold dates or timestamps are converted directly.
    """
    if isinstance(source_type, DateType):
        return c
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    if source_type is not None and not isinstance(source_type, StringType):
        c = c.cast("string")
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it never passes a comparison such as ``>= 0``."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def count_true(flag: Column) -> Column:
    """Number of rows whose flag is true; NULL when every flag is NULL.

    Summing the flag as an integer keeps SQL's rule that a sum over only
    NULLs is NULL, which the quality profiles report on purpose.
    """
    return F.sum(flag.cast("int")).cast("bigint")


def round2(c: Column) -> Column:
    """Round money to cents, half away from zero."""
    return F.round(c, 2)


def month_start(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")
