"""Archived files, day-by-day migration and broker routing keep every row, also after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from loglift.plans import migration
from loglift.sinks import tables
from loglift.sinks.tables import fresh_database


@pytest.fixture
def log(spark):
    db = fresh_database(spark, "migration")
    start = dt.datetime(2026, 3, 10, 22, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(hours=i)) for i in range(60)] + [(3, start + dt.timedelta(hours=3)), (99, None)]
    spark.createDataFrame(rows, "id long, at timestamp").write.saveAsTable(f"{db}.log")
    migration.create_daily_copy(spark, f"{db}.log", f"{db}.days", "at")
    return f"{db}.log", f"{db}.days"


def ids(spark, table):
    return sorted(r.id for r in spark.table(table).collect())


def test_a_stopped_migration_goes_on_where_it_was(spark, log, monkeypatch):
    source, target = log
    assert spark.table(target).columns == ["id", "at", "part_date"] and spark.table(target).count() == 0
    with pytest.raises(Exception, match="already exists"):
        migration.create_daily_copy(spark, source, target, "at")

    real, runs = migration.replace_partitions, []

    def stops_in_third_run(rows, table):
        runs.append(1)
        if len(runs) == 3:
            monkeypatch.setattr(tables, "unquote", lambda name: 1 / 0)  # after writing, before the switch
        real(rows, table)

    monkeypatch.setattr(migration, "replace_partitions", stops_in_third_run)
    with pytest.raises(ZeroDivisionError):
        migration.migrate(spark, source, target, days_per_run=1)
    monkeypatch.undo()
    assert 0 < spark.table(target).count() < 62 and migration.unfinished_days(spark, source, target).count() == 3  # of five
    for _ in range(2):
        migration.migrate(spark, source, target)
        assert ids(spark, target) == ids(spark, source)
    migration.copy_days(spark, source, target, F.lit(True))
    assert ids(spark, target) == ids(spark, source)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_appended_rows_land_in_their_utc_day(spark, log, zone):
    source, target = log
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        migration.append_to_days(spark.table(source), target)
        days = dict(spark.table(target).groupBy("part_date").count().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {dt.date(2026, 3, 10): 2, dt.date(2026, 3, 11): 25, dt.date(2026, 3, 12): 24, dt.date(2026, 3, 13): 10, None: 1}
