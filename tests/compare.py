"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "state_codes", "state_covariates", "area_counties", "county_returns", "survey_responses",
    "voter_individuals", "voter_households",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__int__") and not isinstance(v, str):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def as_bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, base_dir: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = as_bag([tuple(r) for r in spark_df.collect()], digits)
    want = as_bag(expected, digits)
    if got != want:
        only_got = list((got - want).elements())[:5]
        only_want = list((want - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"only in result: {only_got}; only expected: {only_want}"
        )
