"""Routing rules of tagged network-log lines, on small made-up lines."""

from pyspark.sql import functions as F

from conftest import lines_df
from loglift.operators.tagged import classify, rejected_lines, routed_records

COMMON = "c1,app,ten,1704067589,1,0,10,20,3,link,300"


def outcomes(spark, values):
    rows = classify(lines_df(spark, values)).orderBy("line_no").select("outcome", "reason").collect()
    return [(r.outcome, r.reason) for r in rows]


def test_tags_route_and_reject(spark):
    values = [
        "bwMonLog," + COMMON + ",SITE,WAN1,40,1",
        "rule," + COMMON + ",SITE,WAN1,allow",
        "local," + COMMON + ",A,W1,B,W2,allow",
        "audit,7,bwMonLog,2024-01-01,5,f.csv.gz",
        "rule," + COMMON + ",SITE,WAN1",            # 14 fields: too few
        "rule," + COMMON + ",SITE,WAN1,allow,extra",  # extra field ignored
        "audit,x,bwMonLog,ts,1,f",                  # Run_ID not an integer
        "audit,1,bwMonLog,ts, 1,f",                 # padded number is not an integer
        "",                                         # blank line dropped
        "RULE," + COMMON + ",SITE,WAN1,allow",      # case variant dropped
        " rule," + COMMON + ",SITE,WAN1,allow",     # leading space dropped
        "alarmLog,x",
    ]
    assert outcomes(spark, values) == [
        ("bwmonlog", None), ("bwmonlog_rule", None), ("bwmonlog_local", None), ("audit_network", None),
        ("rejected", "too_few_fields"), ("bwmonlog_rule", None), ("rejected", "bad_integer"),
        ("rejected", "bad_integer"), ("dropped", None), ("dropped", None), ("dropped", None), ("dropped", None),
    ]


def test_split_keeps_empty_fields_and_ignores_quotes(spark):
    values = ['rule,' + COMMON + ',"SITE,WAN1",allow', "bwMonLog," + COMMON + ",,,,\r"]
    rows = routed_records(lines_df(spark, values)).orderBy("line_no").collect()
    assert rows[0].siteName == '"SITE' and rows[0].accCktName == 'WAN1"' and rows[0].ruleName == "allow"
    assert rows[1].target == "bwmonlog" and rows[1].siteName == "" and rows[1].accCktId == ""


def test_trailing_cr_removed_once_and_quarantine_keeps_value(spark):
    values = ["bwMonLog," + COMMON + ",S,W,1,2\r\r", "local,short\r"]
    rows = routed_records(lines_df(spark, values)).collect()
    assert rows[0].accCktId == "2\r"
    rej = rejected_lines(lines_df(spark, values)).collect()
    assert [(r.value, r.reason) for r in rej] == [("local,short\r", "too_few_fields")]


def test_every_line_accounted_for(spark):
    values = ["bwMonLog," + COMMON + ",S,W,1,2", "x", "", "audit,1", "rule," + COMMON + ",S,W,r"] * 3
    c = classify(lines_df(spark, values))
    counts = {r.outcome: r["count"] for r in c.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == len(values)
    assert counts == {"bwmonlog": 3, "dropped": 6, "rejected": 3, "bwmonlog_rule": 3}


def test_audit_integers_are_bigint(spark):
    rows = routed_records(lines_df(spark, ["audit,-12,bwMonLog,2024-01-01 00:00:00,99,a.gz"])).collect()
    assert rows[0].Run_ID == -12 and rows[0].No_of_Records_Loaded == 99
    assert dict(routed_records(lines_df(spark, ["x"])).dtypes)["Run_ID"] == "bigint"
    assert routed_records(lines_df(spark, ["x"])).where(F.col("target").isNotNull()).count() == 0
