"""Importing headed CSV files; all rows are made up for the test."""

from __future__ import annotations

import pytest

from mrpark.sources.published_files import import_source_files, import_table
from mrpark.sources.tables import read_table

RETURNS = (
    "Donald J. Trump,ignored,Geographic Name,FIPS,Total Vote,Geographic Subtype,Joseph R. Biden Jr.\n"
    '"1,200",x," Añasco ""A"", east\nside ",01001,3000,County,NA\n'
    '7,x,"",1003,"NA",County,12\n'
)
HOUSEHOLDS = (
    "state,lalvoterid,voters_fips,general_2020,residence_families_householdid,"
    "commercialdata_estimatedhhincome,residence_families_hhcount\n"
)


def test_columns_are_found_by_heading_and_rows_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "returns.csv").write_text(RETURNS)
    folder = tmp_path / "households"
    folder.mkdir()
    people = [f"AA{i:04d}" for i in range(3000)]
    for part, ids in enumerate([people[:2500], people[2500:2501], people[2501:]]):
        rows = "".join(f"AA,{p},007,Y,,50000-74999, 2\n" for p in ids)
        (folder / f"part-{part}.csv").write_text(HOUSEHOLDS + rows)
    files = {"county_returns": str(tmp_path / "returns.csv"), "voter_households": str(folder)}
    base = str(tmp_path / "tables")
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in import_source_files(spark, files, base).collect()}

    returns = sorted(tuple(r) for r in read_table(spark, base, "county_returns").collect())
    assert returns == [
        ("01001", ' Añasco "A", east\nside ', "County", "3000", None, "1,200"),
        ("1003", None, "County", None, "12", "7"),
    ]
    members = read_table(spark, base, "voter_households").orderBy("row_id").collect()
    assert [m["lalvoterid"] for m in members] == people
    assert len({m["row_id"] for m in members}) == len(people)
    assert members[0]["residence_families_hhcount"] == 2 and members[0]["voters_fips"] == "007"
    assert report["county_returns", "total_vote"] == (2, 1, 1, 4)
    assert report["voter_households", "residence_families_householdid"] == (3000, 0, 0, 0)
    assert report["voter_households", "residence_families_hhcount"] == (3000, 3000, 1, None)
    with pytest.raises(Exception, match="already exists"):
        import_source_files(spark, files, base)


def test_a_large_file_without_line_breaks_is_split_over_tasks(spark, tmp_path):
    people = [f"AA{i:05d}" for i in range(20_000)]
    (tmp_path / "voters.csv").write_text(HOUSEHOLDS + "".join(f"AA,{p},007,Y,,50000-74999,2\n" for p in people))
    files, base = {"voter_households": str(tmp_path / "voters.csv")}, str(tmp_path / "tables")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        import_source_files(spark, files, base, without_line_breaks=["voter_households"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    members = read_table(spark, base, "voter_households")
    assert [m["lalvoterid"] for m in members.orderBy("row_id").collect()] == people
    assert len(members.inputFiles()) > 1


def test_an_import_tells_how_many_rows_it_wrote(spark, tmp_path):
    folder = tmp_path / "households"
    folder.mkdir()
    for part, n in enumerate([3, 0, 2]):
        (folder / f"part-{part}.csv").write_text(HOUSEHOLDS + "AA,AA0001,007,Y,,NA,2\n" * n)
    (tmp_path / "returns.csv").write_text(RETURNS)
    (tmp_path / "codes.csv").write_text("state,state_fips\n")
    base = str(tmp_path / "tables")
    assert import_table(spark, str(folder), "voter_households", base) == 5
    assert import_table(spark, str(tmp_path / "returns.csv"), "county_returns", base) == 2
    assert import_table(spark, str(tmp_path / "codes.csv"), "state_codes", base) == 0
