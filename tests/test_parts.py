"""Aggregations over nearly unique rows work on parts of bounded size; all rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from mrpark.operators import audits, parts
from mrpark.sources.published_files import column_report

VOTERS = "lalvoterid string, state string, voters_age int"
MEMBERS = "row_id long, lalvoterid string, state string"


def test_repeated_people_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 100)
    people = [(f"AA{i:04d}", "AA", i % 70) for i in range(1000)]
    voters = spark.createDataFrame([*people, people[3], people[3], ("AA0007", None, 7), ("AA0007", None, 7)], VOTERS)
    members = spark.createDataFrame([(i, p, s) for i, (p, s, _) in enumerate([*people[:500], people[5]])], MEMBERS)
    found = audits.duplicate_person_audit(voters, members)
    assert found.rdd.getNumPartitions() == 11 + 6
    assert sorted(map(tuple, found.collect())) == [
        ("households", "AA0005", 2, 1), ("individuals", "AA0003", 3, 1), ("individuals", "AA0007", 3, 2)
    ]


def test_different_values_are_counted_in_parts_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 100)
    people = [(f"AA{i:04d}", None if i % 2 else "é", i % 70) for i in range(1000)]
    report = column_report(spark.createDataFrame([*people, people[0]], VOTERS), "people")
    report.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, report.collect())) == [
        ("people", "lalvoterid", 1001, 1001, 1000, 6006), ("people", "state", 1001, 501, 1, 501), ("people", "voters_age", 1001, 1001, 70, None)
    ]


def test_rows_known_already_are_not_counted_again(spark, monkeypatch, capsys):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 100)
    unreadable = spark.range(1).select(F.raise_error(F.lit("rows were read")).alias("person"))
    parts.in_bounded_parts(unreadable, "person", rows=1000).explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
