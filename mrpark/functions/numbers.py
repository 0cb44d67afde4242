"""Lenient number reading, safe division and null-aware sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def read_count(text: Column) -> Column:
    """Read text as a whole number truncated toward zero.

    ``'12.0'`` gives 12 and ``'1e3'`` gives 1000; text that is not a number
    (``'NA'``, empty, ``'1,234'``) gives null instead of failing the job.
    """
    return text.try_cast("double").try_cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when either side is null or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def strict_sum(col: Column) -> Column:
    """Sum that is null when any input row is null, like a plain sum in R."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def sum_or_zero(col: Column) -> Column:
    """Sum that skips nulls and gives 0 for a group with no value."""
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false, null when unknown."""
    return cond.cast("int")
