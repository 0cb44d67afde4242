"""Income bands and the stimulus eligibility rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mrpark.functions.codes import strip_space

# Income limits of the payment rule: a household of one is eligible below
# 75,000, a larger household below 150,000; both limits are strict.
SINGLE_LIMIT = 75000.0
FAMILY_LIMIT = 150000.0

# Texts that stand for a missing income band.
MISSING_BANDS = ("", "NA")


def band_missing(band: Column) -> Column:
    """True when the income band is empty or the text ``NA``."""
    return band.isin(*MISSING_BANDS)


def band_upper(band: Column) -> Column:
    """Upper bound of an income band such as ``'50000-74999'``.

    The bound is the text after the first ``-`` up to any next ``-``, read as a
    number with surrounding space ignored.  Text without ``-`` (an open band
    such as ``'250000+'``) is unbounded: +infinity.  An unreadable bound
    (``'$99999'``, empty) gives null.
    """
    part = F.get(F.split(band, "-"), 1)
    return (
        F.when(band.isNull(), F.lit(None).cast("double"))
        .when(~band.contains("-"), F.lit(float("inf")))
        .otherwise(strip_space(part).try_cast("double"))
    )


def stimulus_eligible(hh_size: Column, max_income: Column) -> Column:
    """1 if the household is eligible, 0 if not, null when unknown.

    Three-valued logic: a missing size with an income below the family limit is
    unknown; at or above it the household is ineligible whatever its size.
    """
    cond = ((hh_size < 2) & (max_income < SINGLE_LIMIT)) | (
        (hh_size > 1) & (max_income < FAMILY_LIMIT)
    )
    return cond.cast("int")
