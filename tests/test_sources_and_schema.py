"""File readers, literal records, schema fitting and zone-aware epoch times."""

import datetime

from pyspark.sql import functions as F

from loglift.functions.text import epoch_text_to_ntz
from loglift.operators.schema import conform_to_schema
from loglift.sources.files import create_from_records, read_csv_inferred, read_csv_positional


def test_header_csv_is_inferred_and_widened(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,score,ok\n1,"Doe, J",1.5,true\n2,"say ""hi""",NA,false\n')
    df = read_csv_inferred(spark, str(tmp_path / "a.csv"), null_value="NA")
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "score": "double", "ok": "boolean"}
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "Doe, J", 1.5, True), (2, 'say "hi"', None, False)]


def test_positional_csv_honours_quotes(spark, tmp_path):
    (tmp_path / "p.csv").write_text('a,"b,c",d\n\nx\n')
    rows = [r.fields for r in read_csv_positional(spark, str(tmp_path / "p.csv"), 3).collect()]
    assert sorted(rows, key=repr) == sorted([["a", "b,c", "d"], ["x", None, None]], key=repr)


def test_records_and_conform(spark):
    df = create_from_records(spark, [{"name": "January", "num": 1}, {"num": 2, "name": "February"}],
                             "name string, num bigint")
    assert [tuple(r) for r in df.collect()] == [("January", 1), ("February", 2)]
    raw = spark.createDataFrame([("7", "2024-01-01 00:00:00", "x")], "Run_ID string, ts string, extra string")
    out = conform_to_schema(raw, "Run_ID bigint, ts timestamp_ntz, missing string")
    assert out.columns == ["Run_ID", "ts", "missing"]
    assert tuple(out.first()) == (7, datetime.datetime(2024, 1, 1), None)


def test_epoch_in_a_zone(spark):
    df = spark.createDataFrame([("1704067589",), ("1.5",)], "s string")
    got = df.select(epoch_text_to_ntz("s").alias("utc"), epoch_text_to_ntz(F.col("s"), "Europe/Helsinki").alias("hel")).collect()
    assert got[0].utc == datetime.datetime(2024, 1, 1, 0, 6, 29) and got[0].hel == datetime.datetime(2024, 1, 1, 2, 6, 29)
    assert got[1].utc is None and got[1].hel is None
