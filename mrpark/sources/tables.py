"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema, so a column is bound by name and
keeps its declared type (county codes stay text with their leading zeros).
Parquet scans then prune to the columns a job selects and receive its
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared layout of each input table (column name and Spark type).
TABLE_SCHEMAS: dict[str, str] = {
    "state_codes": "state string, state_fips string",
    "state_covariates": (
        "state_fips string, average_income double, z_average_income double, "
        "pvi double, region string"
    ),
    "area_counties": "fips string, county string",
    "county_returns": (
        "fips string, geographic_name string, geographic_subtype string, "
        "total_vote string, dem_candidate string, rep_candidate string"
    ),
    "survey_responses": (
        "caseid bigint, row_id bigint, commonpostweight double, CC20_401 int, "
        "CC20_410 int, birthyr int, gender int, race int, inputstate int, "
        "countyfips string"
    ),
    "voter_individuals": (
        "lalvoterid string, state string, voters_fips string, general_2020 string, "
        "voters_gender string, voters_age int, EthnicGroups_EthnicGroup1Desc string"
    ),
    "voter_households": (
        "row_id bigint, lalvoterid string, state string, voters_fips string, "
        "general_2020 string, residence_families_householdid string, "
        "commercialdata_estimatedhhincome string, residence_families_hhcount int"
    ),
}


def table_schema(name: str) -> StructType:
    """The declared schema of an input table as a StructType."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).voters``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def state_codes(self) -> DataFrame:
        return self.read("state_codes")

    @property
    def state_covariates(self) -> DataFrame:
        return self.read("state_covariates")

    @property
    def area_counties(self) -> DataFrame:
        return self.read("area_counties")

    @property
    def county_returns(self) -> DataFrame:
        return self.read("county_returns")

    @property
    def survey(self) -> DataFrame:
        return self.read("survey_responses")

    @property
    def voters(self) -> DataFrame:
        return self.read("voter_individuals")

    @property
    def households(self) -> DataFrame:
        return self.read("voter_households")
