"""Laws of the table-writing jobs, on made-up lines."""

import pytest
from pyspark.sql import functions as F

from conftest import LINE_SCHEMA
from loglift.sinks.tables import clone_empty_partitioned, fresh_database, write_new_table

COMMON = "c1,app,ten,{t},1,0,10,20,3,link,300"


def bw(t, site="S"):
    return "bwMonLog," + COMMON.format(t=t) + f",{site},W,1,2"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_new_table_and_clone_fail_when_present(spark):
    db = fresh_database(spark, "t_new")
    df = spark.createDataFrame([(1, "2024-01-01 10:00:00.000 UTC")], "id long, _time string")
    write_new_table(df, f"{db}.src")
    with pytest.raises(Exception):
        write_new_table(df, f"{db}.src")
    clone = clone_empty_partitioned(spark, f"{db}.src", f"{db}.copy", "to_date(substr(_time, 1, 10))")
    assert clone.count() == 0 and clone.columns == ["id", "_time", "part_date"]
    with pytest.raises(Exception):
        clone_empty_partitioned(spark, f"{db}.src", f"{db}.copy", "to_date(substr(_time, 1, 10))")
    spark.table(f"{db}.src").withColumn("part_date", F.to_date(F.substring("_time", 1, 10))) \
        .write.insertInto(f"{db}.copy")
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {db}.copy").collect()]
    assert parts == ["part_date=2024-01-01"]
