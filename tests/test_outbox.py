"""The outbox and the delivery ledger, with a transport that answers as the test says."""

import json

import pytest

from loglift.plans import outbox
from loglift.sinks.tables import fresh_database
from conftest import lines_df


def raw_line(site, n):
    """A made-up bandwidth line with thirteen fields."""
    keys = ["applianceName", "tenantName", "generateTime", "tenantId", "vsnId", "sentOctets", "recvdOctets", "sessCnt", "mstatsType", "duration"]
    return ",".join(["Mar 10 00:00:00 a bwMonLog", *(f" {k}={n}" for k in keys), f" siteName={site}", " accCktName=WAN1", " siteId=1"])


def by_site(answers):
    """A collector that answers each site's document with a status, or fails where it is None."""
    def post(url, body, headers, timeout):
        site = json.loads(body)["bandwidthLogs"][0]["siteName"] if b"bandwidthLogs" in body else None
        status = 200 if site is None else answers[site]
        if status is None:
            raise TimeoutError("too slow")
        return status
    return post


@pytest.fixture
def lines(spark):
    values = [raw_line(s, i) for i, s in enumerate(["FIN-A", "FIN-B", "FIN-A", "FIN-C", "SWE-X"])]
    return lines_df(spark, [*values, raw_line("FIN-D", 9).replace(" sentOctets=", " sentOctets")])


def test_documents_stay_until_they_are_accepted(spark, lines):
    db = fresh_database(spark, "outbox")
    outbox.queue_site_documents(lines, db)
    assert [r.line_no for r in spark.table(f"{db}.quarantine").collect()] == [6]
    assert outbox.pending_documents(spark, db).count() == 3 and spark.table(f"{db}.outcomes").count() == 0

    first = outbox.send_pending(spark, db, "http://c.invalid", "http://a.invalid", by_site({"FIN-A": 201, "FIN-B": 500, "FIN-C": None}))
    assert {(r.siteName, r.http_status, r.outcome, r.alert is None) for r in first.collect()} == {
        ("FIN-A", 201, "delivered", True), ("FIN-B", 500, "rejected", False), ("FIN-C", None, "unreachable", False)}
    assert {r.siteName for r in outbox.pending_documents(spark, db).collect()} == {"FIN-B", "FIN-C"}
    assert spark.table(f"{db}.notifications").count() == 2

    outbox.queue_site_documents(lines, db)  # the same input again is no new document
    second = outbox.send_pending(spark, db, "http://c.invalid", "http://a.invalid", by_site({"FIN-B": 201, "FIN-C": 201}))
    assert {r.siteName for r in second.collect()} == {"FIN-B", "FIN-C"}
    assert outbox.pending_documents(spark, db).count() == 0
    assert outbox.send_pending(spark, db, "http://c.invalid", "http://a.invalid", by_site({})).count() == 0


def test_only_records_without_an_accepted_post_are_sent_again(spark, lines):
    table = f"{fresh_database(spark, 'ledger')}.posts"
    posts = [(1, "f1.csv", "any name", [1, 99], 201), (1, "f1.csv", "any name", [1, 99], 201), (2, "f1.csv", "FIN-B", [2, 3], 500), (3, "f1.csv", "FIN-B", [2], None)]
    spark.createDataFrame(posts, "post_id long, file_name string, site_name string, line_nos array<long>, http_status int").selectExpr(
        "post_id", "file_name", "site_name", "line_nos", "current_timestamp() AS posted_at", "http_status", "'x' AS error").write.saveAsTable(table)
    sent = outbox.resend_undelivered(lines, table, "http://c.invalid", by_site({"FIN-A": 201, "FIN-B": 503, "FIN-C": 201})).collect()
    assert {(r.siteName, r.n_records, r.never_sent) for r in sent} == {("FIN-A", 1, 0), ("FIN-B", 1, 0), ("FIN-C", 1, 1)}
    assert [r["generateTime"] for s in sent if s.siteName == "FIN-A" for r in json.loads(s.payload)["bandwidthLogs"]] == ["2"]
    again = outbox.resend_undelivered(lines, table, "http://c.invalid", by_site({"FIN-B": 201})).collect()
    assert [(r.siteName, r.outcome) for r in again] == [("FIN-B", "delivered")]
    assert outbox.resend_undelivered(lines, table, "http://c.invalid", by_site({})).count() == 0
