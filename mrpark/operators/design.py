"""The multilevel model's terms and their design entries.

The model (logit link) is

    logit P(B) = b0 + b1 * pvi + b2 * z_average_income
               + (a[state] + c[state] * xs) + (a[region] + c[region] * xs)
               + (a[county] + c[county] * xc)
               + a[state, gender] + a[state, race] + a[state, age]
               + a[region, gender] + a[region, race] + a[region, age]
               + a[gender, race] + a[race, age] + a[gender, age]

with ``xs`` and ``xc`` the candidate-A shares of the state and the county.
Each group term is zero-mean normal with its own variance; the intercept and
slope of state, region and county are correlated pairs.

Every cell (or person) expands into 18 design entries (term, level, x).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GroupTerm:
    name: str
    parts: tuple[str, ...]
    x: str | None = None  # slope variable; None for a varying intercept


@dataclass(frozen=True)
class ModelSpec:
    fixed: tuple[tuple[str, str | None], ...]
    groups: tuple[GroupTerm, ...]
    # Correlated (intercept, slope) pairs.
    pairs: tuple[tuple[str, str], ...]
    # The pair with one level per county, solved block by block.
    blocked_pair: tuple[str, str] | None = None
    level_sep: str = ":"
    variables: tuple[str, ...] = field(default=())


VOTE_MODEL = ModelSpec(
    fixed=(("intercept", None), ("pvi", "pvi"), ("z_average_income", "z_average_income")),
    groups=(
        GroupTerm("state", ("state_fips",)),
        GroupTerm("state_slope", ("state_fips",), "a_vote_frac_state"),
        GroupTerm("region", ("region",)),
        GroupTerm("region_slope", ("region",), "a_vote_frac_state"),
        GroupTerm("county", ("county_fips",)),
        GroupTerm("county_slope", ("county_fips",), "a_vote_frac_county"),
        GroupTerm("state_gender", ("state_fips", "gender")),
        GroupTerm("state_race", ("state_fips", "race")),
        GroupTerm("state_age", ("state_fips", "age_bucket")),
        GroupTerm("region_gender", ("region", "gender")),
        GroupTerm("region_race", ("region", "race")),
        GroupTerm("region_age", ("region", "age_bucket")),
        GroupTerm("gender_race", ("gender", "race")),
        GroupTerm("race_age", ("race", "age_bucket")),
        GroupTerm("gender_age", ("gender", "age_bucket")),
    ),
    pairs=(("state", "state_slope"), ("region", "region_slope"), ("county", "county_slope")),
    blocked_pair=("county", "county_slope"),
    variables=(
        "state_fips", "county_fips", "region", "gender", "race", "age_bucket",
        "pvi", "z_average_income", "a_vote_frac_state", "a_vote_frac_county",
    ),
)


def term_names(spec: ModelSpec = VOTE_MODEL) -> list[str]:
    return [t for t, _ in spec.fixed] + [g.name for g in spec.groups]


def level_expr(parts: tuple[str, ...], sep: str = ":") -> Column:
    """Level text of a group term: its parts joined by ``sep``; null if any part is null."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(F.col(p).cast("string"))
    return F.concat(*cols)


def entry_structs(spec: ModelSpec = VOTE_MODEL) -> list[Column]:
    """The design entries of a row as (term, level, x) structs."""
    out = []
    for term, col in spec.fixed:
        x = F.lit(1.0) if col is None else F.col(col).cast("double")
        out.append(F.struct(F.lit(term).alias("term"), F.lit("").alias("level"), x.alias("x")))
    for g in spec.groups:
        x = F.lit(1.0) if g.x is None else F.col(g.x).cast("double")
        out.append(
            F.struct(F.lit(g.name).alias("term"), level_expr(g.parts, spec.level_sep).alias("level"), x.alias("x"))
        )
    return out


def design_entries(cells: DataFrame, keep: list[str], spec: ModelSpec = VOTE_MODEL) -> DataFrame:
    """One row per (row of ``cells``, term): ``keep`` columns plus term, level, x."""
    return cells.select(*keep, F.inline(F.array(*entry_structs(spec))))


def group_levels(rows: DataFrame, weight: Column, spec: ModelSpec = VOTE_MODEL) -> DataFrame:
    """Per (group term, level): the summed ``weight`` of the rows carrying it.

    Levels with a null part are left out.
    """
    groups = [
        F.struct(F.lit(g.name).alias("term"), level_expr(g.parts, spec.level_sep).alias("level"))
        for g in spec.groups
    ]
    exploded = rows.select(weight.alias("_w"), F.inline(F.array(*groups)))
    return (
        exploded.where(F.col("level").isNotNull())
        .groupBy("term", "level")
        .agg(F.sum("_w").alias("weight"))
    )


def unseen_levels(voter_frame: DataFrame, survey_cells: DataFrame, spec: ModelSpec = VOTE_MODEL) -> DataFrame:
    """Group levels voters carry that no survey cell trained, with voter counts.

    Voters are first counted per distinct combination of the level parts, so
    the term expansion runs on cells, not people.
    """
    parts = sorted({p for g in spec.groups for p in g.parts})
    voter_cells = voter_frame.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    voter_levels = group_levels(voter_cells, F.col("_n"), spec)
    trained = group_levels(survey_cells.select(*parts).distinct(), F.lit(1), spec).select("term", "level")
    return voter_levels.join(trained, ["term", "level"], "left_anti").select(
        "term", "level", F.col("weight").cast("bigint").alias("voters")
    )
