"""Partitions with a bounded number of rows, for aggregations that combine little."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 250_000


def in_bounded_parts(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` into partitions of about ``ROWS_PER_PART`` rows.

    Where nearly every row is a group of its own, an aggregation holds all rows
    of its partition.  This keeps partitions, and so the memory of a task, at one
    size however large the table is.  Grouping by ``keys``, or by them and
    more columns, needs no further shuffle.  ``rows`` is the number of rows of
    ``df`` where it is known already; else they are counted.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(rows // ROWS_PER_PART + 1, *keys)
