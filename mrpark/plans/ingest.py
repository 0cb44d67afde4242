"""Loading the voter file into a state-partitioned table.

The load writes distinct rows partitioned by state with dynamic partition
overwrite: a rerun replaces exactly the partitions it writes, and each
partition's files are committed by the output committer at the end of the
job, so a rerun after a stop part-way leaves the same table with no row lost
or written twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mrpark.sources.tables import TABLE_SCHEMAS, read_table
from mrpark.sources.workspace import stable_dir

VOTER_COLUMNS = [
    "lalvoterid", "state", "voters_fips", "general_2020", "voters_gender", "voters_age",
    "EthnicGroups_EthnicGroup1Desc",
]


def load_voter_table(voters: DataFrame, table_path: str) -> None:
    """Write distinct voter rows partitioned by state, replacing only the
    partitions present in ``voters``."""
    writer = voters.distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("state").parquet(table_path)


def read_voter_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["voter_individuals"]).parquet(table_path).select(*VOTER_COLUMNS)


def voter_file_to_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the voter file once into a state-partitioned table of distinct rows."""
    if table_path is None:
        key = hashlib.sha1(base_dir.encode()).hexdigest()[:16]
        table_path = stable_dir(spark, "voter_table", key)
    load_voter_table(read_table(spark, base_dir, "voter_individuals"), table_path)
    return read_voter_table(spark, table_path)
