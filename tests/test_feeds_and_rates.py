"""Feed comparison, message patterns, billing rates and staff headers against plain Python."""

import collections
import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from loglift.plans import events, network, raw, staff
from loglift.sources.files import create_from_records, read_table


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_value_at_rank_equals_a_plain_sort(spark, percent):
    rng = random.Random(percent)
    rows = [("busy", rng.choice([0.0, 1.5, -2.0, rng.uniform(-5, 5), rng.lognormvariate(5, 3)])) for _ in range(4000)]
    rows += [(rng.choice(["a", "b", None]), rng.choice([3.0, rng.random()])) for _ in range(300)] + [("one", 7.0)]
    groups = collections.defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    expected = {(k, len(v), max(v), sorted(v)[-(-percent * len(v) // 100) - 1]) for k, v in groups.items()}
    found = network.value_at_rank(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", percent)
    assert {tuple(r) for r in found.collect()} == expected


def test_billing_rates_agree_with_daily_peaks(spark, sf001):
    rates = network.circuit_rates(read_table(spark, sf001, network.TAGGED)).collect()
    months = collections.defaultdict(list)
    for r in rates:
        months[r.siteName, r.accCktName, r.t.date().replace(day=1)].append(r.rate)
    found = network.circuit_billing_rate(spark, sf001).collect()
    assert {tuple(r) for r in found} == {(*k, len(v), sorted(v)[-(-95 * len(v) // 100) - 1], max(v)) for k, v in months.items()}
    peaks = network.circuit_daily_peak(spark, sf001).groupBy("siteName", "accCktName", F.trunc("day", "month")).agg(F.max("peak_bps")).collect()
    assert len(found) > 50 and {(r.siteName, r.accCktName, r.month, r.max_bps) for r in found} == {tuple(r) for r in peaks}


def test_feeds_add_up(spark, sf001):
    found = raw.reconcile_log_feeds(spark, sf001).collect()
    records = raw.raw_bandwidth_records(spark, sf001).where("rule_name IS NULL AND generate_time IS NOT NULL").collect()
    tagged = network.bandwidth_records(read_table(spark, sf001, network.TAGGED)).where("t IS NOT NULL").collect()
    expected = collections.defaultdict(lambda: [0, 0, 0, 0])
    for at, rows in ((0, [(r.site_name, r.generate_time, r.sent_octets, r.recvd_octets) for r in records]), (1, [(r.siteName, r.t, r.sent, r.recvd) for r in tagged])):
        for site, t, sent, recvd in rows:
            expected[site, t.date()][at] += 1
            expected[site, t.date()][2 + at] += (sent or 0) + (recvd or 0)
    status = {(True, True): "both", (True, False): "raw_only", (False, True): "tagged_only"}
    assert {tuple(r) for r in found} == {(*k, *v, status[v[0] > 0, v[1] > 0]) for k, v in expected.items()}


def test_patterns_mask_quotes_then_digits(spark, sf001):
    texts = spark.createDataFrame([('a="1 2" b="x" 33 "open 4',), ('""0""',), ("no 12.5ms",)], "t string")
    assert [r[0] for r in texts.select(events.message_pattern(F.col("t"))).collect()] == ['a="*" b="*" # "open #', '"*"#"*"', "no #.#ms"]
    messages = {r.message_id: r for r in events.backfill_event_messages(spark, sf001).collect()}
    expected = collections.defaultdict(list)
    for r in messages.values():
        expected[re.sub("[0-9]+", "#", re.sub('"[^"]*"', '"*"', r["_raw"]))].append(r)

    def times(rows):
        return [r.datetime_indextime for r in rows if r["_indextime"] != "0" and r.datetime_indextime is not None]

    found = {r.pattern: tuple(r)[1:] for r in events.log_message_patterns(spark, sf001).collect()}
    assert found == {p: (len(rows), len({r.host for r in rows} - {None}), min(times(rows), default=None), max(times(rows), default=None))
                     for p, rows in expected.items()}


def test_staff_files_load_by_their_own_headers(spark):
    # Made-up people.
    files = {
        "a": ["emp_id,full_name,dept_id,salary", "1,Ann,7,10.5", '2,"Bo, Jr",7,NA'],
        "b": ["﻿full_name,emp_id, salary ,shoe_size,dept_id\r", "Cy,3,11,44,8\r"],
        "c": [None, "4,Di,9"],
    }
    rows = [(name, i + 1, v) for name, values in files.items() for i, v in enumerate(values) if v is not None]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    found = staff.csv_records(lines, ("emp_id", "full_name", "dept_id", "salary"))
    assert {tuple(r)[2:] for r in found.collect()} == {("1", "Ann", "7", "10.5"), ("2", "Bo, Jr", "7", None), ("3", "Cy", "8", "11"), ("4", "Di", "9", None)}


def test_numbers_beyond_64_bits_are_no_integers(spark):
    lines = spark.createDataFrame([("f", 1, "emp_id,dept_id"), ("f", 2, f"{10**20},1"), ("f", 3, "5,2")], "file_name string, line_no long, value string")
    typed = staff.typed_staff(lines)
    assert typed.schema["emp_id"].dataType.simpleString() == "double" and typed.schema["dept_id"].dataType.simpleString() == "bigint"
    assert {r.emp_id for r in typed.collect()} == {1e20, 5.0}


def test_records_with_decimal_columns(spark):
    from decimal import Decimal

    made = create_from_records(spark, [{"price": Decimal("1.25"), "id": 1, "day": dt.date(2026, 3, 1)}], "id INT, price DECIMAL(10,2), day DATE")
    assert tuple(made.first()) == (1, Decimal("1.25"), dt.date(2026, 3, 1))
