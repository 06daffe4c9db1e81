"""More reports against plain Python over the dirty sample tables."""

import csv
import datetime
import json
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from loglift.plans import accounting, events, graph, network, publishing, raw, staff

EPOCH = datetime.datetime(1970, 1, 1)
INT = re.compile(r"-?[0-9]+")


def _rows(d, t):
    return pq.read_table(os.path.join(d, f"{t}.parquet")).to_pylist()


def _num(s):
    return int(s) if s is not None and INT.fullmatch(s) and abs(int(s)) < 2 ** 63 else None


def _ts(s):
    return EPOCH + datetime.timedelta(seconds=s) if s is not None and abs(s) <= 253402300799 else None


def _fields(v):
    return (v[:-1] if v.endswith("\r") else v).split(",")


def _bandwidth(d):
    out = []
    for r in _rows(d, "tagged_log_lines"):
        f = _fields(r["value"])
        if f[0] == "bwMonLog" and len(f) >= 16:
            out.append({"file": r["file_name"], "line": r["line_no"], "app": f[2], "tenant": f[3], "site": f[12],
                        "ckt": f[13], "sent": _num(f[7]), "recvd": _num(f[8]), "dur": _num(f[11]), "t": _num(f[4])})
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return os.path.join(data_root, request.param)


def test_circuit_daily_peak(spark, d):
    rates = {}
    for b in _bandwidth(d):
        if _ts(b["t"]) is None or b["dur"] is None or b["dur"] <= 0:
            continue
        key = (b["site"], b["ckt"].strip(" "), b["t"])
        rates[key] = rates.get(key, 0.0) + ((b["sent"] or 0) + (b["recvd"] or 0)) * 8 / b["dur"]
    days = {}
    for (site, ckt, t), rate in rates.items():
        k = (site, ckt, _ts(t).date())
        best = days.get(k)
        n = (best[2] + 1) if best else 1
        if best is None or rate > best[0] + 1e-9 or (abs(rate - best[0]) <= 1e-9 and t < best[1]):
            days[k] = (rate, t, n)
        else:
            days[k] = (best[0], best[1], n)
    got = {(r.siteName, r.accCktName, r.day): r for r in network.circuit_daily_peak(spark, d).collect()}
    assert set(got) == set(days)
    for k, (rate, t, n) in days.items():
        assert math.isclose(got[k].peak_bps, rate, rel_tol=1e-9) and got[k].intervals == n
        assert got[k].peak_time == _ts(t)


def test_bandwidth_anomalies(spark, d):
    hourly = {}
    for b in _bandwidth(d):
        if _ts(b["t"]) is None:
            continue
        k = (b["site"], b["t"] - b["t"] % 3600)
        hourly[k] = hourly.get(k, 0) + (b["sent"] or 0) + (b["recvd"] or 0)
    per_site = {}
    for (site, h), o in hourly.items():
        per_site.setdefault(site, []).append((h, o))
    expected = set()
    for site, hs in per_site.items():
        vals = np.array([o for _, o in hs], dtype=float)
        if len(vals) < 24 or vals.std() == 0:
            continue
        mean, sd = vals.mean(), vals.std()
        expected |= {(site, _ts(h)) for h, o in hs if o > mean + 3 * sd}
    got = {(r.siteName, r.window_start) for r in network.bandwidth_anomalies(spark, d).collect()}
    assert got == expected


def _rank_ok(vals, v, q):
    vals = sorted(vals)
    n = len(vals)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_site_octet_quantiles(spark, d):
    per = {}
    for b in _bandwidth(d):
        if b["sent"] is not None:
            per.setdefault(b["site"], []).append(b["sent"])
    got = {r.siteName: r for r in accounting.approx_site_octet_quantiles(spark, d).collect()}
    assert set(got) == set(per)
    for s, vals in per.items():
        assert got[s].records == len(vals)
        assert _rank_ok(vals, got[s].p50, 0.5) and _rank_ok(vals, got[s].p99, 0.99)


def test_stratified_sample_bounds_and_repeatability(spark, d):
    lines = _rows(d, "tagged_log_lines")
    per_tag = {}
    for r in lines:
        per_tag.setdefault(_fields(r["value"])[0], []).append((r["file_name"], r["line_no"]))
    s1 = accounting.stratified_line_sample(spark, d).collect()
    s2 = accounting.stratified_line_sample(spark, d).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    keys = {(r["file_name"], r["line_no"]): r["value"] for r in lines}
    got = {}
    for r in s1:
        assert keys[(r.file_name, r.line_no)] == r.value
        got[r.tag] = got.get(r.tag, 0) + 1
    assert len({(r.file_name, r.line_no) for r in s1}) == len(s1)
    for tag, members in per_tag.items():
        n = len(members)
        assert abs(got.get(tag, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_distinct_hosts(spark, d):
    from test_bruteforce import expected_event

    exact = {}
    for r in _rows(d, "event_messages"):
        e = expected_event(r)
        if e is None or e["host"] is None:
            if e is not None:
                exact.setdefault((e["index"], e["datetime_indextime"].date() if e["datetime_indextime"] else None), set())
            continue
        k = (e["index"], e["datetime_indextime"].date() if e["datetime_indextime"] else None)
        exact.setdefault(k, set()).add(e["host"])
    got = {(r["index"], r.day): r.approx_hosts for r in events.approx_distinct_hosts(spark, d).collect()}
    assert set(got) == set(exact)
    for k, hosts in exact.items():
        n = len(hosts)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.15 * n


def test_raw_bandwidth_records(spark, d):
    expected = {}
    for r in _rows(d, "raw_log_lines"):
        f = _fields(r["value"])
        tok = f[0].split(" ")
        if len(tok) < 5 or tok[4] != "bwMonLog":
            continue
        kv = {}
        for x in f[1:]:
            if "=" in x:
                parts = x.split("=")
                kv[parts[0].lstrip()] = parts[1]
        if "siteName" not in kv and "localSiteName" not in kv:
            continue
        expected[(r["file_name"], r["line_no"])] = (
            kv.get("applianceName"), kv.get("siteName", kv.get("localSiteName")),
            kv.get("accCktName", kv.get("localAccCktName")), kv.get("ruleName"),
            _ts(_num(kv.get("generateTime"))), _num(kv.get("sentOctets")), _num(kv.get("recvdOctets")))
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in raw.raw_bandwidth_records(spark, d).collect()}
    assert got == expected


def _staff_records(d):
    out = []
    for r in _rows(d, "staff_csv_lines"):
        line = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        if r["line_no"] == 1 or not line.strip():
            continue
        vals = (next(csv.reader([line])) + [None] * 10)[:10]
        out.append([None if v in ("", "NA", "n/a") else v for v in vals])
    return out


def test_staff_quality_and_headcount(spark, d):
    recs = _staff_records(d)
    header = ["emp_id", "full_name", "dept_id", "dept_name", "salary", "hire_date", "manager_id", "is_active",
              "office", "notes"]

    def valid(col, v):
        if col in ("emp_id", "dept_id", "manager_id"):
            return bool(INT.fullmatch(v))
        if col == "salary":
            return bool(re.fullmatch(r"[0-9]+(\.[0-9]+)?", v))
        if col == "hire_date":
            try:
                return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)) and bool(
                    datetime.date.fromisoformat(v))
            except ValueError:
                return False
        if col == "is_active":
            return v.lower() in ("true", "false")
        return True
    exp = {}
    for i, col in enumerate(header):
        vals = [r[i] for r in recs]
        nn = [v for v in vals if v is not None]
        exp[col] = (len(vals), len(vals) - len(nn), sum(not valid(col, v) for v in nn), len(set(nn)))
    got = {r.column_name: (r.rows, r.nulls, r.invalid, r.distinct_values)
           for r in staff.staff_csv_quality(spark, d).collect()}
    assert got == exp

    typed = {(int(r[0]) if r[0] else None, r[1], int(r[2]) if r[2] else None, r[3], float(r[4]) if r[4] else None,
              r[5], int(r[6]) if r[6] else None, (r[7].lower() == "true") if r[7] else None, r[8], r[9])
             for r in recs}
    depts = {}
    for t in typed:
        depts.setdefault((t[2], t[3]), []).append(t)
    got = {(r.dept_id, r.dept_name): r for r in staff.dept_headcount(spark, d).collect()}
    assert set(got) == set(depts)
    for k, rows in depts.items():
        sal = [t[4] for t in rows if t[4] is not None]
        g = got[k]
        assert g.employees == len({t[0] for t in rows if t[0] is not None})
        assert g.active == len({t[0] for t in rows if t[0] is not None and t[7]})
        assert math.isclose(g.salary_total, sum(sal), rel_tol=1e-12, abs_tol=1e-9)
        assert (g.avg_salary is None and not sal) or math.isclose(g.avg_salary, sum(sal) / len(sal), rel_tol=1e-12)
        assert g.missing_salary == sum(t[4] is None for t in rows)


def test_chunks_concatenate_to_site_documents(spark, d):
    whole = {r.siteName: json.loads(r.payload)["bandwidthLogs"] for r in publishing.publish_site_batches(spark, d).collect()}
    chunks = {}
    for r in publishing.chunked_site_documents(spark, d, 7).collect():
        chunks.setdefault(r.siteName, []).append((r.chunk, r.n_records, json.loads(r.payload)["bandwidthLogs"]))
    assert set(chunks) == set(whole)
    for site, parts in chunks.items():
        parts.sort()
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert all(p[1] == len(p[2]) <= 7 for p in parts)
        assert [x for p in parts for x in p[2]] == whole[site]


def test_site_graph_on_sample_data(spark, d):
    edges = []
    for r in _rows(d, "tagged_log_lines"):
        f = _fields(r["value"])
        if f[0] == "local" and len(f) >= 17 and f[12] != f[14]:
            edges.append((f[12], f[14]))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra.encode(), rb.encode()).decode()] = min(ra.encode(), rb.encode()).decode()
    comp = {v: find(v) for v in list(parent)}
    sizes = {}
    for v, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.site_name: (r.component, r.component_size) for r in graph.site_connectivity_components(spark, d).collect()}
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}

    names = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1
    out = m.sum(axis=0)
    trans = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (trans @ r + r[out == 0].sum() / n)
    got = {x.site_name: x for x in graph.site_hub_rank(spark, d).collect()}
    for v in names:
        assert abs(got[v].rank - r[idx[v]]) < 1e-8
        assert got[v].out_rows == int(out[idx[v]]) and got[v].in_rows == int(m[idx[v]].sum())
