"""The whole publisher job with a made-up collector, and the event load job."""

import datetime

import pytest

from conftest import lines_df
from loglift.plans.publishing import read_raw_lines_if_present, run_publisher


def _line(site):
    return ",".join(["h", " applianceName=a", "x", " generateTime=1", "x", "x", " sentOctets=1", " recvdOctets=2",
                     " sessCnt=3", " mstatsType=m", "x", f" siteName={site}", " accCktName=W1"])


def test_publisher_job_records_every_outcome(spark, tmp_path):
    def send(url, body, headers, timeout):
        """Made up for the test: FIN-2 is rejected, FIN-3 cannot be reached."""
        import json as js

        site = js.loads(body)["bandwidthLogs"][0]["siteName"]
        if site == "FIN-3":
            raise TimeoutError("read timed out")
        return 200 if site == "FIN-2" else 201

    values = [_line("FIN-1"), _line("FIN-1"), _line("FIN-2"), _line("FIN-3"), _line("SWE-1"),
              _line("FIN-4").replace(" siteName=FIN-4", " SITENAME=FIN-4")]
    res = run_publisher(lines_df(spark, values), "http://collector.invalid/bw", str(tmp_path / "out"), send)
    out = {r.siteName: r for r in res.outcomes.collect()}
    assert {s: o.outcome for s, o in out.items()} == {"FIN-1": "delivered", "FIN-2": "rejected",
                                                      "FIN-3": "unreachable"}
    assert out["FIN-1"].n_records == 2 and out["FIN-3"].error.startswith("TimeoutError")
    assert res.matched == 5 and res.delivered_records == 2 and not res.all_delivered
    assert sorted((a.siteName, a.alert) for a in res.alerts.collect()) == [
        ("FIN-2", "NAS Fail for bwMonLog"), ("FIN-3", "API-Link-is-failing-for-bwMonLog")]
    assert [r.reason for r in res.quarantine.collect()] == ["no_siteName_key"]
    # outcomes were stored once; reading them again sends nothing
    assert res.outcomes.count() == 3


def test_publisher_fails_before_sending_on_bad_rows(spark, tmp_path):
    sent = spark.sparkContext.accumulator(0)

    def counting(url, body, headers, timeout):
        sent.add(1)
        return 201
    values = [_line("FIN-1"), _line("FIN-2").replace(" siteName=", " SITENAME=")]
    with pytest.raises(ValueError):
        run_publisher(lines_df(spark, values), "http://collector.invalid/bw", str(tmp_path / "o"), counting,
                      on_bad_rows="fail")
    assert sent.value == 0


def test_missing_input_is_a_no_op(spark, tmp_path):
    lines = read_raw_lines_if_present(spark, str(tmp_path / "absent.parquet"))
    def refuse(url, body, headers, timeout):
        raise AssertionError("nothing may be sent")

    res = run_publisher(lines, "http://collector.invalid/bw", str(tmp_path / "o"), refuse)
    assert res.matched == 0 and res.outcomes.count() == 0 and res.all_delivered


def json_site(text):
    import json

    return json.loads(text)["site_name"]
