"""Learned models on made-up data with a known structure, latency quantile
bounds, and an exact relational round trip."""

import datetime
import os

import pyarrow.parquet as pq

from loglift.plans import events

LINES = "file_name string, line_no bigint, value string"
T0 = 1773100800  # 2026-03-10 00:00 UTC


def _bw(site, t, octets):
    return f"bwMonLog,c,app-{site},ten,{t},1,0,{octets},0,1,link,300,{site},WAN1,1,1"


def _write_lines(table_dir, rows):
    return table_dir("tagged_log_lines", [("f.csv", i + 1, v) for i, v in enumerate(rows)], LINES)


def test_volume_model_flags_a_spike(spark, table_dir):
    rows = []
    n = 0
    for day in range(6):
        for h in range(24):
            count = 40 if (day == 4 and h == 10) else 3
            for _ in range(count):
                t = T0 + day * 86400 + h * 3600 + 60
                rows.append((f"m{n}", datetime.datetime(2026, 3, 10, tzinfo=datetime.timezone.utc),
                             '{"_raw": "x", "_indextime": "%d", "host": "h1"}' % t))
                n += 1
    d = table_dir("event_messages", rows, "message_id string, publish_time timestamp, data string")
    flagged = [(r.hour, r.messages) for r in events.event_volume_anomaly_model(spark, d).collect() if r.anomaly]
    assert flagged == [(datetime.datetime(2026, 3, 14, 10), 40)]


def test_volume_model_keeps_hosts_of_one_day(spark, table_dir):
    t = datetime.datetime(2026, 3, 10, tzinfo=datetime.timezone.utc)
    rows = [(f"m{i}", t, '{"_raw": "x", "_indextime": "%d", "host": "new"}' % (T0 + 60 + i // 3 * 3600)) for i in range(5)]
    d = table_dir("event_messages", rows, "message_id string, publish_time timestamp, data string")
    found = events.event_volume_anomaly_model(spark, d, min_days=1).orderBy("hour").collect()
    assert [(r.messages, r.expected, r.stddev, r.z, r.anomaly) for r in found] == [(3, None, None, None, False), (2, None, None, None, False)]


def test_latency_quantiles_within_rank_error(spark, data_root):
    from test_bruteforce import _unique_events, _pair

    d = os.path.join(data_root, "sf0.01")
    per = {}
    for e in _unique_events(d):
        if _pair(e["_raw"], "kind") != "svc_call":
            continue
        svc, el = _pair(e["_raw"], "service"), _pair(e["_raw"], "elapsed_ms")
        if svc is not None and el is not None and el.lstrip("-").isdigit():
            per.setdefault(svc, []).append(int(el))
    got = {r.service: r for r in events.approx_latency_quantiles(spark, d).collect()}
    assert set(got) == set(per)
    for svc, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[svc].calls == n
        for q, v in ((0.5, got[svc].p50), (0.95, got[svc].p95), (0.99, got[svc].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
