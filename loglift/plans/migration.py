"""Moving a table into a day-partitioned copy, in runs that can stop and be repeated.

The copy remembers in its properties which column gives a row's day, so every later
append works out ``part_date`` itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.sinks.tables import append_table, clone_empty_partitioned, cluster_for_partitions, fresh_database, replace_partitions
from loglift.sources.files import read_table

_DAY_OF = "day_of"


def utc_day(time: str) -> str:
    """SQL for the UTC date of a timestamp column, whatever the session's time zone."""
    return f"date_from_unix_date(CAST(floor(unix_micros(`{time}`) / 86400000000) AS INT))"


def create_daily_copy(spark: SparkSession, source: str, target: str, time: str) -> None:
    """Creates ``target`` empty, with the columns of ``source`` and partitioned by the day of ``time``; fails if it exists."""
    clone_empty_partitioned(spark, source, target, utc_day(time))
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{_DAY_OF}' = '{time}')")


def with_day(rows: DataFrame, target: str) -> DataFrame:
    """The rows with the ``part_date`` that the table derives."""
    time = rows.sparkSession.sql(f"SHOW TBLPROPERTIES {target}").where(F.col("key") == _DAY_OF).first()
    if time is None:
        raise ValueError(f"{target} does not say which column gives its days")
    return rows.withColumn("part_date", F.expr(utc_day(time["value"])))


def append_to_days(rows: DataFrame, target: str) -> None:
    """Appends rows to the partitions of their days."""
    append_table(with_day(rows, target), target)


def copy_days(spark: SparkSession, source: str, target: str, wanted: Column) -> None:
    """Copies all rows of the days for which ``wanted``, a condition on ``part_date``, holds.

    A day's rows replace those that the target has, once all of them are written, so a
    repeated run adds nothing and a stopped one leaves each day as it was or complete.
    Rows without a time have a null day.
    """
    rows = with_day(spark.table(source), target).where(wanted)
    replace_partitions(cluster_for_partitions(rows, ["part_date"], [F.spark_partition_id()]), target)


def unfinished_days(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Days with other row counts in the target than in the source: ``part_date, n_source, n_target``."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("part_date").alias(f"{name}_date")).agg(F.count(F.lit(1)).alias(name))

    ours, theirs = counted(with_day(spark.table(source), target), "n_source"), counted(spark.table(target), "n_target")
    both = ours.join(theirs, F.col("n_source_date").eqNullSafe(F.col("n_target_date")), "full")
    return both.select(F.coalesce("n_source_date", "n_target_date").alias("part_date"), F.coalesce("n_source", F.lit(0)).alias("n_source"),
                       F.coalesce("n_target", F.lit(0)).alias("n_target")).where("n_source != n_target")


def migrate(spark: SparkSession, source: str, target: str, days_per_run: int = 100) -> None:
    """Copies the unfinished days, some at a time, until none is left; continues a migration that stopped.

    Days that the target alone has are not touched.
    """
    left = [r["part_date"] for r in unfinished_days(spark, source, target).where("n_source > 0").select("part_date").collect()]  # one row per day
    left.sort(key=lambda day: day or dt.date.min)
    for at in range(0, len(left), days_per_run):
        some = left[at: at + days_per_run]
        dated = F.coalesce(F.col("part_date").isin([d for d in some if d is not None]), F.lit(False))
        copy_days(spark, source, target, dated | F.col("part_date").isNull() if None in some else dated)


def migrate_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves the delivery log into a new table partitioned by the day of the attempt, three days a run."""
    db = fresh_database(spark, "migration")
    source, target = f"{db}_deliveries", f"{db}.deliveries_by_day"
    read_table(spark, data_dir, "delivery_log").createOrReplaceTempView(source)
    create_daily_copy(spark, source, target, "attempted_at")
    migrate(spark, source, target, days_per_run=3)
    return spark.table(target)
