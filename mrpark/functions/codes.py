"""Geographic code handling: trimming, padding, slicing and joining codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, Unicode spaces included
# (plain ``trim`` only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove all leading and trailing white space, including tabs and Unicode spaces."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def pad_code(col: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer text is never shortened."""
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)


def code_part(col: Column, start: int, end: int) -> Column:
    """Characters ``start`` to ``end`` of a code, both inclusive and 1-based."""
    return F.substring(col, start, end - start + 1)


def is_digits(col: Column, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits."""
    return col.rlike(f"^[0-9]{{{n}}}\\z")


def join_codes(*cols: Column) -> Column:
    """Concatenate code parts; the result is null when any part is null."""
    return F.concat(*cols)


def state_of_county(county_fips: Column) -> Column:
    """The 2-character state part of a full county code."""
    return code_part(county_fips, 1, 2)
