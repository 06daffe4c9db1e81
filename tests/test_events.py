"""Event message flattening rules, on made-up messages."""

import datetime

from loglift.operators.events import flatten

SCHEMA = "message_id string, publish_time timestamp, data string"
T0 = datetime.datetime(2026, 3, 10)


def run(spark, bodies):
    df = spark.createDataFrame([(str(i), T0, b) for i, b in enumerate(bodies)], SCHEMA)
    return {r.message_id: r for r in flatten(df).collect()}


def test_rejections(spark):
    bodies = [
        '{"_raw": "x"} trailing',
        "{'_raw': 'x'}",
        '[{"_raw": "x"}]',
        "",
        '{"_raw": "x"',
        '{"host": "h"}',
        '{"_raw": null}',
        '{"_raw": 5}',
        '{"_raw": "x", "_raw": null}',
        '{"_raw": "x", "_indextime": "1.5"}',
        '{"_raw": "x", "_indextime": null}',
        '{"_raw": "x", "_indextime": 1.5}',
        '  {"_raw": "ok", "_indextime": 1704067589}  ',
        '{"_raw": null, "_raw": "ok"}',
    ]
    r = run(spark, bodies)
    reasons = [r[str(i)].reason for i in range(len(bodies))]
    assert reasons == ["not_json_object"] * 5 + ["missing_raw"] * 4 + ["bad_indextime"] * 3 + [None, None]


def test_defaults_nulls_and_types(spark):
    bodies = [
        '{"_raw": "a\\r\\nb\\nc", "_indextime": "1704067589", "host": null, "_si": ["a", "b"], "linecount": 2}',
        '{"_raw": "x", "_si": [], "index": "main"}',
        '{"_raw": "x", "_si": null}',
        '{"_raw": "x", "_si": "plain", "host": "h1", "host": "h2"}',
        '{"_raw": "x", "_si": ["it\'s", null, "b\\\\c"]}',
    ]
    r = run(spark, bodies)
    a = r["0"]
    assert a._raw == "a\rbc"
    assert a.datetime_indextime == datetime.datetime(2024, 1, 1, 0, 6, 29)
    assert a.host is None and a._bkt == "null" and a.splunk_server == "null"
    assert a._si == "['a', 'b']" and a.linecount == "2"
    b = r["1"]
    assert b._si == "[]" and b._indextime == "0" and b.datetime_indextime == datetime.datetime(1970, 1, 1)
    assert r["2"]._si == "None"
    assert r["3"]._si == "plain" and r["3"].host == "h2"
    assert r["4"]._si == "[\"it's\", None, 'b\\\\c']"


def test_numbers_keep_their_notation_and_nested_keys_may_repeat(spark):
    digits = "1234567890" * 5
    bodies = [
        '{"_raw": "at 7.50 \\"x\\" 1", "linecount": 1.50, "_cd": 1e3, "host": %s, "_time": -0, "_kv": 12}' % digits,
        '{"_raw": "x", "_indextime": 1700000000.0}',
        '{"_raw": "x", "_indextime": 17e8}',
        '{"_raw": "x", "_indextime": %s}' % digits,
        '{"_raw": "x", "_si": {"a": 1, "a": 2}, "_cd": 2.0, "_cd": 3.0}',
        '{"_raw": "x", "_indextime": -5}',
    ]
    r = run(spark, bodies)
    assert [r[str(i)].reason for i in range(6)] == [None, "bad_indextime", "bad_indextime", None, None, None]
    a = r["0"]
    assert (a._raw, a.linecount, a._cd, a.host, a._time, a._kv) == ('at 7.50 "x" 1', "1.50", "1e3", digits, "-0", "12")
    assert r["3"]._indextime == digits and r["3"].datetime_indextime is None
    assert r["4"]._cd == "3.0" and r["5"].datetime_indextime == datetime.datetime(1969, 12, 31, 23, 59, 55)


def test_result_does_not_depend_on_session_zone(spark):
    body = ['{"_raw": "x", "_indextime": "1704067589"}']
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = run(spark, body)["0"].datetime_indextime
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ny == run(spark, body)["0"].datetime_indextime == datetime.datetime(2024, 1, 1, 0, 6, 29)
