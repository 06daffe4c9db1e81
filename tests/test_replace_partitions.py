"""Partitions change to their new rows only when all of these are written."""

import pytest
from pyspark.sql import functions as F

from loglift.sinks import tables
from loglift.sinks.tables import append_table, ensure_table, fresh_database, replace_partitions


def rows_of(spark, table):
    return sorted((tuple(r) for r in spark.table(table).collect()), key=str)


@pytest.fixture
def table(spark):
    name = f"{fresh_database(spark, 'replace')}.days"
    ensure_table(spark, name, "v BIGINT, day DATE, kind STRING", ("day", "kind"))
    append_table(made(spark, [(1, "2026-03-10", "a"), (2, "2026-03-10", "b"), (3, None, "it's 5%/x=1")]), name)
    return name


def made(spark, rows):
    return spark.createDataFrame(rows, "v long, day string, kind string").withColumn("day", F.col("day").cast("date"))


def test_only_partitions_with_new_rows_change(spark, table):
    new = made(spark, [(10, "2026-03-10", "b"), (11, None, "it's 5%/x=1"), (12, "2026-03-11", "é b"), (13, "2026-03-11", None)])
    replace_partitions(new, table)
    replace_partitions(new, table)
    assert sorted(r[0] for r in rows_of(spark, table)) == [1, 10, 11, 12, 13]
    assert {r[2] for r in rows_of(spark, table)} == {"a", "b", "it's 5%/x=1", "é b", None}
    append_table(made(spark, [(14, "2026-03-10", "b")]), table)
    assert sorted(r[0] for r in rows_of(spark, table)) == [1, 10, 11, 12, 13, 14]


def test_rows_may_come_from_the_table_itself(spark, table):
    replace_partitions(spark.table(table).withColumn("v", F.col("v") * 100), table)
    assert sorted(r[0] for r in rows_of(spark, table)) == [100, 200, 300]


def test_a_run_stopped_before_the_switch_leaves_the_old_rows(spark, table, monkeypatch):
    before = rows_of(spark, table)
    failing = made(spark, [(10, "2026-03-10", "a"), (11, "2026-03-10", "b")]).withColumn("v", F.when(F.col("v") == 11, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        replace_partitions(failing, table)
    assert rows_of(spark, table) == before
    monkeypatch.setattr(tables, "unquote", lambda name: 1 / 0)  # everything is written, and nothing switched yet
    with pytest.raises(ZeroDivisionError):
        replace_partitions(made(spark, [(10, "2026-03-10", "a")]), table)
    assert rows_of(spark, table) == before


def test_nothing_to_replace(spark, table):
    before = rows_of(spark, table)
    replace_partitions(made(spark, []), table)
    assert rows_of(spark, table) == before


def test_written_rows_are_not_read_again(spark, table):
    new = made(spark, [(10, "2026-03-10", "b"), (11, None, "100% é")])
    spark.sparkContext.setJobGroup("replace", "one write")
    try:
        replace_partitions(new, table)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("replace")) == 1
    assert {(1, "a"), (10, "b"), (11, "100% é")} <= {(r.v, r.kind) for r in spark.table(table).collect()}
