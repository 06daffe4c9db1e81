"""One extreme line must not spoil the results of others."""

import random

import pytest

from loglift.functions.text import epoch_text_to_ntz
from loglift.operators.components import connected_components
from loglift.plans import network, raw


def _line(time, site, sent):
    return f"bwMonLog,c,ap1,tenant,{time},1,2,{sent},5,1,x,60,{site},WAN1,3,4"


def test_extreme_times_and_octets_leave_other_rows_alone(spark, table_dir):
    biggest = 2**63 - 1
    values = [_line(1773100800, "A", 10), _line(-(2**63), "A", 20), _line(biggest, "A", 30), _line(1773100800, "B", biggest), _line(1773100800, "B", 7)]
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    folder = table_dir("tagged_log_lines", rows, "file_name string, line_no long, value string")
    totals = {r[0]: r.asDict() for r in network.site_bandwidth_totals(spark, folder).selectExpr("siteName", "sent_octets", "recvd_octets").collect()}
    assert totals["A"]["sent_octets"] == 60 and totals["B"]["sent_octets"] is None and totals["B"]["recvd_octets"] == 10


def test_years_beyond_9999_are_times(spark):
    times = spark.createDataFrame([("253402300800",), ("-9223372036854775808",), ("x",)], "t string")
    assert [r[0] for r in times.select(epoch_text_to_ntz("t").cast("string")).collect()] == ["+10000-01-01 00:00:00", None, None]


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(f"{i:04}", f"{i + 1:04}") for i in range(300)] + [("x", "y"), ("y", "x"), (None, "x"), ("z", "z")], "src string, dst string")
    found = dict(connected_components(edges).groupBy("component").count().collect())
    assert found == {"0000": 301, "x": 2, "z": 1}


def _tagged(extreme):
    """Ordinary lines of two sites; with ``extreme`` also lines of others that hold the limits of 64 bits in every number field."""
    rng, values = random.Random(4), []
    for i in range(120):
        time, site = 1773100800 + 7200 * (i // 2), "AB"[i % 2]
        values.append(_line(time, site, rng.randrange(10**6)))
        values.append(f"rule,c,ap1,tenant,{time},1,2,{i},5,1,x,60,{site},WAN1,web")
        values.append(f"local,c,ap1,tenant,{time},1,2,{i},5,1,x,60,{site},WAN1,{'BA'[i % 2]},WAN1,web")
    values.append("audit,1,bwMonLog,2026-03-10 00:00:00,7,f.gz")
    for limit in (2**63 - 1, -(2**63), 2 * 10**18) if extreme else ():
        for time in (1773100800, limit):
            common = f"c,ap9,other,{time},{limit},{limit},{limit},{limit},{limit},x,"
            for duration in (60, limit):
                values += 2 * [f"bwMonLog,{common}{duration},X,WAN1,{limit},{limit}", f"rule,{common}{duration},X,WAN1,web", f"local,{common}{duration},X,WAN1,Y,WAN1,web"]
        values += 2 * [f"audit,{limit},other,2026-03-10 00:00:00,{limit},g.gz"]
    return [("f" if "ap9" not in v and "other" not in v else "g", i + 1, v) for i, v in enumerate(values)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    found = []
    for extreme in (False, True):
        folder = tmp_path_factory.mktemp("extreme")
        spark.createDataFrame(_tagged(extreme), "file_name string, line_no long, value string").write.parquet(f"{folder}/tagged_log_lines.parquet")
        found.append(str(folder))
    return found


def test_feed_comparison_survives_extreme_lines(spark, folders, table_dir):
    folder = table_dir("raw_log_lines", [("r", 1, "Mar 10 00:00:00 ap9 bwMonLog, siteName=X, generateTime=1773100800, sentOctets=9223372036854775807, recvdOctets=9")],
                       "file_name string, line_no long, value string")
    spark.read.parquet(f"{folders[1]}/tagged_log_lines.parquet").write.parquet(f"{folder}/tagged_log_lines.parquet")
    assert {r.siteName for r in raw.reconcile_log_feeds(spark, folder).collect()} == {"A", "B", "X"}
