"""Shared category codes for the survey and the voter file.

Both sources are mapped to the survey's codebook so that one model can be
trained on the survey and applied to the voter file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bucket breaks; buckets are right-closed: (18,29], (29,44], (44,65], (65,Inf].
AGE_BREAKS = (18, 29, 44, 65, math.inf)

# Survey race codes kept as they are (1 white, 2 black, 3 hispanic, 4 asian).
SURVEY_RACE_KEPT = (1, 2, 3, 4)
# Survey race codes folded into "other" (7), since the voter file cannot tell them apart.
SURVEY_RACE_OTHER = (5, 6, 7, 8)
# Survey race codes for skipped (98) and not asked (99), folded into 9.
SURVEY_RACE_UNKNOWN = (98, 99)
RACE_OTHER = 7
RACE_SURVEY_UNKNOWN = 9

# Vendor ethnic labels of the voter file and the survey race code each maps to;
# any other label, or none, is unknown (8).
VOTER_ETHNIC_CODES = {
    "European": 1,
    "Likely African-American": 2,
    "Hispanic or Portuguese": 3,
    "East and South Asian": 4,
    "Other": 7,
}
RACE_VOTER_UNKNOWN = 8

# Voter-file gender: 'F' is female (2), a missing value is "not asked" (9),
# any other text is male (1), as in the survey codebook.
GENDER_FEMALE_LETTER = "F"
GENDER_MALE, GENDER_FEMALE, GENDER_NOT_ASKED = 1, 2, 9

# Turnout marker of the voter file for people who voted in the 2020 general.
VOTED_MARKER = "Y"
# Survey answers: turnout question 5 = voted; choice 1 = candidate A, 2 = candidate B.
SURVEY_VOTED = 5
CHOICE_A, CHOICE_B = 1, 2
SURVEY_YEAR = 2020


def _fmt_break(b: float) -> str:
    return "Inf" if math.isinf(b) else str(int(b))


def age_bucket_labels(breaks=AGE_BREAKS) -> list[str]:
    return [f"({_fmt_break(lo)},{_fmt_break(hi)}]" for lo, hi in zip(breaks[:-1], breaks[1:])]


def age_bucket(age: Column, breaks=AGE_BREAKS, include_lowest: bool = False) -> Column:
    """Right-closed interval label of ``age``; null outside every interval.

    With ``include_lowest`` the first interval also takes its lower break.
    """
    labels = age_bucket_labels(breaks)
    expr = None
    for i, (lo, hi, label) in enumerate(zip(breaks[:-1], breaks[1:], labels)):
        low_ok = (age >= lo) if (include_lowest and i == 0) else (age > lo)
        cond = low_ok if math.isinf(hi) else (low_ok & (age <= hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_bucket_index(bucket: Column, breaks=AGE_BREAKS) -> Column:
    """Position 1..k of an age bucket label, null for no bucket."""
    expr = None
    for i, label in enumerate(age_bucket_labels(breaks), start=1):
        expr = F.when(bucket == label, i) if expr is None else expr.when(bucket == label, i)
    return expr


def survey_race(race: Column) -> Column:
    """Survey race code to the shared code; unknown codes give null."""
    return (
        F.when(race.isin(*SURVEY_RACE_KEPT), race)
        .when(race.isin(*SURVEY_RACE_OTHER), F.lit(RACE_OTHER))
        .when(race.isin(*SURVEY_RACE_UNKNOWN), F.lit(RACE_SURVEY_UNKNOWN))
        .cast("int")
    )


def voter_race(label: Column) -> Column:
    """Vendor ethnic label to the shared race code; exact text match, else 8."""
    expr = None
    for text, code in VOTER_ETHNIC_CODES.items():
        expr = F.when(label == text, code) if expr is None else expr.when(label == text, code)
    return expr.otherwise(RACE_VOTER_UNKNOWN).cast("int")


def voter_gender(letter: Column) -> Column:
    """Voter-file gender letter to the survey gender code."""
    return (
        F.when(letter.isNull(), GENDER_NOT_ASKED)
        .when(letter == GENDER_FEMALE_LETTER, GENDER_FEMALE)
        .otherwise(GENDER_MALE)
        .cast("int")
    )


def voted_flag(marker: Column) -> Column:
    """1 for the exact 'Y' marker, 0 for other text, null when missing."""
    return F.when(marker.isNull(), F.lit(None).cast("int")).otherwise(
        (marker == VOTED_MARKER).cast("int")
    )
