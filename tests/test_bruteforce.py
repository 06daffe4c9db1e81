"""Spark results against straightforward Python implementations of the same
rules, over the dirty test tables (Python's json and csv modules define the
parsing the rules describe)."""

import csv
import re
import datetime
import json
import os

import pyarrow.parquet as pq
import pytest

from loglift.plans import events, publishing

EPOCH = datetime.datetime(1970, 1, 1)
JSON_WS = " \t\n\r"
TEXT_KEYS = ["_bkt", "_cd", "_kv", "_serial", "_sourcetype", "_subsecond", "_time", "host", "index",
             "linecount", "source", "sourcetype", "splunk_server"]


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _one_object(text):
    s = text.lstrip(JSON_WS)
    try:
        obj, end = json.JSONDecoder().raw_decode(s)
    except ValueError:
        return None
    if s[end:].strip(JSON_WS) or not isinstance(obj, dict):
        return None
    return obj


def _json_text(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def expected_event(row):
    obj = _one_object(row["data"])
    if obj is None:
        return None
    raw = obj.get("_raw")
    if not isinstance(raw, str):
        return None
    if "_indextime" in obj:
        ix = obj["_indextime"]
        if type(ix) is int:
            ix_text, secs = str(ix), ix
        elif isinstance(ix, str) and ix.isascii() and ix.isdigit():
            ix_text, secs = ix, int(ix)
        else:
            return None
    else:
        ix_text, secs = "0", 0
    try:
        when = EPOCH + datetime.timedelta(seconds=secs)
    except OverflowError:
        when = None
    out = {"message_id": row["message_id"], "datetime_indextime": when, "_indextime": ix_text,
           "_raw": raw.replace("\n", "")}
    for k in TEXT_KEYS:
        out[k] = "null" if k not in obj else (None if obj[k] is None else _json_text(obj[k]))
    si = obj.get("_si", "null") if "_si" in obj else "null"
    out["_si"] = si if isinstance(si, str) else str(si)
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_backfill_matches_python(spark, data_root, data):
    d = os.path.join(data_root, data)
    expected = [e for e in (expected_event(r) for r in _rows(d, "event_messages")) if e is not None]
    got = [r.asDict() for r in events.backfill_event_messages(spark, d).collect()]
    def key(r):
        return json.dumps(r, sort_keys=True, default=str)
    assert sorted(map(key, got)) == sorted(map(key, expected))


def _lstrip(s):
    return s.lstrip()


def expected_documents(rows):
    docs, report = {}, {"matched": 0, "records": 0, "bad_rows": 0, "skipped": 0}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        line = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        fields = next(csv.reader([line])) if line else []
        if len(fields) < 12:
            report["skipped"] += 1
            continue
        if not _lstrip(fields[11]).upper().startswith("SITENAME=FIN"):
            continue
        report["matched"] += 1
        rec, bad = {}, len(fields) < 13
        if not bad:
            for i in (1, 3, 6, 7, 8, 9, 11, 12):
                if "=" not in fields[i]:
                    bad = True
                    break
                parts = fields[i].split("=")
                rec[_lstrip(parts[0])] = parts[1]
        if bad or "siteName" not in rec:
            report["bad_rows"] += 1
            continue
        report["records"] += 1
        docs.setdefault(rec["siteName"], []).append(rec)
    return docs, report


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_publisher_matches_python_csv(spark, data_root, data):
    d = os.path.join(data_root, data)
    docs, report = expected_documents(_rows(d, "raw_log_lines"))
    got = {r.siteName: (r.n_records, json.loads(r.payload)) for r in publishing.publish_site_batches(spark, d).collect()}
    assert set(got) == set(docs)
    for site, recs in docs.items():
        assert got[site][0] == len(recs)
        assert got[site][1] == {"bqTable": "bwMonLog", "bandwidthLogs": recs}
    counts = publishing.published_record_count(spark, d).first().asDict()
    assert counts == {**report, "documents": len(docs)}


def _pair(raw, name):
    import re

    m = re.search(r'(?:\A|[ ,\[])' + name + r'="([^"]*)"', raw)
    return m.group(1) if m else None


def _unique_events(d):
    seen = {}
    for r in _rows(d, "event_messages"):
        e = expected_event(r)
        if e is not None:
            e["publish_time"] = r["publish_time"]
            seen.setdefault(e["message_id"], e)
    return list(seen.values())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_event_reports_match_python(spark, data_root, data):
    d = os.path.join(data_root, data)
    uniq = _unique_events(d)

    # service calls: kind pair exactly svc_call, one per message id
    calls = []
    for e in uniq:
        if _pair(e["_raw"], "kind") != "svc_call":
            continue
        toks = e["_raw"].split()
        ok = (_pair(e["_raw"], "ok") or "").lower()
        el = _pair(e["_raw"], "elapsed_ms")
        calls.append((e["message_id"], e["host"], toks[2] if len(toks) > 2 else None, _pair(e["_raw"], "service"),
                      {"true": True, "false": False}.get(ok), int(el) if el and el.lstrip("-").isdigit()
                      and el.count("-") <= (1 if el.startswith("-") else 0) else None))
    got = events.service_call_fields(spark, d).dropDuplicates(["message_id"]).select(
        "message_id", "host", "level", "service", "ok", "elapsed_ms").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(calls, key=repr)

    # hourly host error rates
    hourly = {}
    for e in uniq:
        t = e["datetime_indextime"]
        key = (e["host"], t.replace(minute=0, second=0) if t else None)
        toks = e["_raw"].split()
        lvl = toks[2] if len(toks) > 2 else None
        m, er, w = hourly.get(key, (0, 0, 0))
        hourly[key] = (m + 1, er + (lvl == "ERROR"), w + (lvl == "WARN"))
    got = {(r.host, r.hour): (r.messages, r.errors, r.warnings)
           for r in events.host_error_rate_hourly(spark, d).collect()}
    assert got == hourly

    # raw volume per index, source type and day
    vol = {}
    for e in uniq:
        t = e["datetime_indextime"]
        key = (e["index"], e["sourcetype"], t.date() if t else None)
        m, b, ml = vol.get(key, (0, 0, 0))
        lc = e["linecount"]
        vol[key] = (m + 1, b + len(e["_raw"].encode("utf-8")), ml + (lc is not None and lc not in ("1", "null")))
    got = {(r["index"], r.sourcetype, r.day): (r.messages, r.raw_bytes, r.multiline)
           for r in events.index_daily_volume(spark, d).collect()}
    assert got == vol

    # case-insensitive search
    for term in ["RETRYING", "käyttäjä", "Timeout"]:
        exp = {e["message_id"] for e in uniq if term.lower() in e["_raw"].lower()}
        assert {r.message_id for r in events.search_event_text(spark, d, term).collect()} == exp

    # late messages: publish time more than ten minutes after _time
    late = set()
    for e in uniq:
        try:
            ev = datetime.datetime.strptime(e["_time"] or "", "%Y-%m-%d %H:%M:%S.%f UTC")
        except ValueError:
            continue
        if len(e["_time"]) != 27:
            continue
        pub = e["publish_time"].replace(tzinfo=None) if e["publish_time"].tzinfo is None else \
            e["publish_time"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        lag = pub - ev
        lag_ms = int((lag.days * 86400 + lag.seconds) * 1000 + lag.microseconds // 1000) if lag >= \
            datetime.timedelta(0) else -int(((-lag).days * 86400 + (-lag).seconds) * 1000 + (-lag).microseconds // 1000)
        if lag_ms > 600000:
            late.add((e["message_id"], lag_ms))
    got = {(r.message_id, r.lag_ms) for r in events.late_message_report(spark, d).collect()}
    assert got == late


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ingest_lag_quantiles_within_rank_error(spark, data_root, data):
    d = os.path.join(data_root, data)
    lags = {}
    for e in _unique_events(d):
        if e["datetime_indextime"] is None:
            continue
        pub = e["publish_time"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        lag = (pub - EPOCH) // datetime.timedelta(seconds=1) - int((e["datetime_indextime"] - EPOCH).total_seconds())
        lags.setdefault(e["index"], []).append(lag)
    got = {r["index"]: r for r in events.ingest_lag_quantiles(spark, d).collect()}
    assert set(got) == set(lags)
    for idx, vals in lags.items():
        vals.sort()
        n = len(vals)
        r = got[idx]
        assert r.messages == n and r.max_lag_s == vals[-1]
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_key_profile_matches_python(spark, data_root, data):
    d = os.path.join(data_root, data)
    read = ["_bkt", "_cd", "_indextime", "_kv", "_raw", "_serial", "_si", "_sourcetype", "_subsecond", "_time",
            "host", "index", "linecount", "source", "sourcetype", "splunk_server"]
    objs = [o for o in (_one_object(r["data"]) for r in _rows(d, "event_messages")) if o is not None]
    keys = set(read) | {k for o in objs for k in o}
    expected = {}
    for k in keys:
        vals = [o[k] for o in objs if k in o]
        kinds = ["null" if v is None else "string" if isinstance(v, str) else "array" if isinstance(v, list)
                 else "other" for v in vals]
        expected[k] = (len(vals), len(objs) - len(vals), kinds.count("null"), kinds.count("string"),
                       kinds.count("array"), kinds.count("other"), k in read)
    got = {r.key: (r.present, r.absent, r.nulls, r.strings, r.arrays, r.others, r.read_by_job)
           for r in events.event_key_profile(spark, d).collect()}
    assert got == expected


def expected_reason(row):
    obj = _one_object(row["data"])
    if obj is None:
        return "not_json_object"
    if not isinstance(obj.get("_raw"), str):
        return "missing_raw"
    if "_indextime" in obj:
        ix = obj["_indextime"]
        if not (type(ix) is int or (isinstance(ix, str) and ix.isascii() and ix.isdigit())):
            return "bad_indextime"
    return None


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quarantine_dedupe_and_call_stats_match_python(spark, data_root, data):
    d = os.path.join(data_root, data)
    rows = _rows(d, "event_messages")
    exp_q = sorted((r["message_id"], r["data"], expected_reason(r)) for r in rows if expected_reason(r))
    got_q = sorted((r.message_id, r.data, r.reason) for r in events.quarantine_event_messages(spark, d).collect())
    assert got_q == exp_q

    uniq = _unique_events(d)
    got_ids = [r.message_id for r in events.dedupe_event_messages(spark, d).collect()]
    assert sorted(got_ids) == sorted(e["message_id"] for e in uniq)

    calls = {}
    for e in uniq:
        if _pair(e["_raw"], "kind") != "svc_call":
            continue
        el = _pair(e["_raw"], "elapsed_ms")
        el = int(el) if el is not None and re.fullmatch(r"-?[0-9]+", el) else None
        ok = {"true": True, "false": False}.get((_pair(e["_raw"], "ok") or "").lower())
        calls.setdefault(_pair(e["_raw"], "service"), []).append((e["message_id"], e["host"], ok, el))
    got = {r.service: r for r in events.service_latency_stats(spark, d).collect()}
    assert set(got) == set(calls)
    for svc, cs in calls.items():
        els = [c[3] for c in cs if c[3] is not None]
        g = got[svc]
        assert g.calls == len(cs) and g.failures == sum(c[2] is False for c in cs)
        assert g.max_elapsed_ms == (max(els) if els else None)
        assert (g.avg_elapsed_ms is None and not els) or abs(g.avg_elapsed_ms - sum(els) / len(els)) < 1e-9

    flat = sorted(((c[3], m, s, c[1]) for s, cs in calls.items() for c in cs if c[3] is not None for m in [c[0]]),
                  key=lambda x: (-x[0], x[1].encode()))
    top = [(r.rank, r.message_id, r.service, r.host, r.elapsed_ms) for r in
           events.slowest_service_calls(spark, d).orderBy("rank").collect()]
    assert top == [(i + 1, m, s, h, el) for i, (el, m, s, h) in enumerate(flat[:20])]
