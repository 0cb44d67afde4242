"""Importing the source files as their publishers deliver them.

Each input arrives as headed CSV: one file, or a folder of files read in the
order of their names.  Columns are found by heading, so their order and extra
columns do not matter, and get the names and types of the tables that all
other jobs read.  Tables that need a file order get a ``row_id``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mrpark.functions.codes import strip_space
from mrpark.operators.joins import broadcast_if_small
from mrpark.operators.parts import in_bounded_parts
from mrpark.sources.csv_io import read_csv_text
from mrpark.sources.tables import TABLE_SCHEMAS, read_table, table_path, table_schema
from mrpark.sources.workspace import run_dir

ROW_ID = "row_id"
# Published headings that differ from the column names of the tables.
HEADINGS = {
    "state_covariates": {"average_income": "average.income", "z_average_income": "z.average_income"},
    "county_returns": {
        "fips": "FIPS",
        "geographic_name": "Geographic Name",
        "geographic_subtype": "Geographic Subtype",
        "total_vote": "Total Vote",
        "dem_candidate": "Joseph R. Biden Jr.",
        "rep_candidate": "Donald J. Trump",
    },
}


def heading(table: str, column: str, headings: dict[str, dict[str, str]] = HEADINGS) -> str:
    return headings.get(table, {}).get(column, column)


def _value(name: str, type_name: str) -> Column:
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    return text if type_name == "string" else strip_space(text).try_cast(type_name)


def import_table(
    spark: SparkSession,
    path: str,
    table: str,
    base_dir: str,
    headings: dict[str, dict[str, str]] = HEADINGS,
    multi_line: bool = True,
) -> int:
    """Write the CSV at ``path`` as input table ``table`` of ``base_dir`` and return its number of rows.

    Empty fields and ``NA`` become null; other text is kept as it is.  Fields
    may hold line breaks, so each file is read by one task; a single very large
    file without them is split with ``multi_line=False``.
    """
    fields = table_schema(table).fields
    text = read_csv_text(spark, path, multi_line)
    columns = [
        _value(heading(table, f.name, headings), f.dataType.simpleString()).alias(f.name)
        for f in fields
        if f.name != ROW_ID
    ]
    target = table_path(base_dir, table)
    if ROW_ID not in [f.name for f in fields]:
        written = Observation()
        text.select(*columns).observe(written, F.count("*").alias("rows")).write.parquet(target)
        return written.get["rows"]
    # Rows get their place within a piece of a file, then pieces are counted
    # and laid end to end.  Storing the places first keeps them fixed.
    piece = ["_file", "_start"]
    staged = f"{run_dir(spark, 'import')}/{table}"
    text.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
    ).write.parquet(staged)
    placed = spark.read.parquet(staged)
    pieces = placed.groupBy(*piece).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before, sizes = 0, []
    for row in pieces.orderBy(*piece).toLocalIterator():
        sizes.append((row["_file"], row["_start"], before - row["_first"]))
        before += row["_rows"]
    offsets = broadcast_if_small(spark.createDataFrame(sizes, "_file string, _start bigint, _offset bigint"))
    numbered = placed.join(offsets, piece).withColumn(ROW_ID, F.col("_place") + F.col("_offset"))
    numbered.select(*[f.name for f in fields]).write.parquet(target)
    return before


def column_report(table: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Per column of a table: rows, values that are not null, different values and characters of text.

    Equal values are counted together before they are shuffled, in parts of the
    table whose different values fit in memory; the table is counted for that
    unless its number of ``rows`` is given.  ``characters`` is null for columns
    that hold no text.
    """
    columns = [(place, f.name, f.dataType.simpleString() == "string") for place, f in enumerate(table.schema.fields)]
    pairs = F.array(*[F.struct(F.lit(place).alias("place"), F.col(c).cast("string").alias("value")) for place, c, _ in columns])
    parts = in_bounded_parts(table, *table.columns, rows=rows)
    values = parts.select(F.inline(pairs)).groupBy("place", "value").agg(F.count("*").alias("n"))
    found = values.groupBy("place").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.sum(F.char_length("value") * F.col("n")).alias("characters"),
    )
    # An empty table still has its columns.
    names = table.sparkSession.createDataFrame(columns, "place int, column_name string, is_text boolean")
    counted = names.join(found, "place", "left").fillna(0, ["rows", "filled", "distinct_values"])
    return counted.select(
        F.lit(name).alias("table_name"),
        "column_name",
        "rows",
        "filled",
        "distinct_values",
        F.when(F.col("is_text"), F.coalesce("characters", F.lit(0))).alias("characters"),
    )


def import_source_files(
    spark: SparkSession,
    files: dict[str, str],
    base_dir: str,
    headings: dict[str, dict[str, str]] = HEADINGS,
    without_line_breaks: Collection[str] = (),
) -> DataFrame:
    """Load the source files (table name to CSV path) into ``base_dir`` and report on every column.

    ``base_dir`` can then be given to every other job.  Tables already there
    are an error and stay as they are.  Name in ``without_line_breaks`` the
    tables whose fields hold none, so that Spark splits their large files over
    tasks.
    """
    reports = None
    for name in TABLE_SCHEMAS:
        if name in files:
            rows = import_table(spark, files[name], name, base_dir, headings, multi_line=name not in without_line_breaks)
            report = column_report(read_table(spark, base_dir, name), name, rows)
            reports = report if reports is None else reports.unionByName(report)
    if reports is None:
        raise ValueError(f"no file for any of the tables {', '.join(TABLE_SCHEMAS)}")
    return reports
