"""Reports over flattened log events.

All reports start from the accepted rows of the event flattening.  Those that
count messages keep one row per ``message_id``, since a broker redelivery
repeats a message with identical content; they first filter, and reduce the raw
text to the values they need, so the text itself is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.functions.text import STRICT_INTEGER_PATTERN, epoch_seconds_to_ntz, ntz_to_epoch_seconds
from loglift.layouts import EVENT_KEYS
from loglift.operators.events import accepted_events, one_per_message, rejected_messages
from loglift.sources.files import read_table

MESSAGES = "event_messages"


def _messages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def backfill_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted message as an event-table row, copies included."""
    return accepted_events(_messages(spark, data_dir))


def dedupe_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages, one row per message id."""
    return one_per_message(backfill_event_messages(spark, data_dir))


def quarantine_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with the first failing reason."""
    return rejected_messages(_messages(spark, data_dir))


# --- service calls embedded in the raw text -----------------------------------------

def pair_value(raw, name: str):
    """Value of the first ``name="value"`` pair, where the name starts the text or
    follows a space, comma or ``[``, and the value holds no double quote."""
    pattern = r'(?:\A|[ ,\[])' + name + r'="([^"]*)"'
    return F.when(raw.rlike(pattern), F.regexp_extract(raw, pattern, 1))


def third_token(raw):
    """Third white-space-separated token of a text, NULL when there are fewer."""
    pattern = r"(?U)\A\s*\S+\s+\S+\s+(\S+)"
    return F.when(raw.rlike(pattern), F.regexp_extract(raw, pattern, 1))


def service_call_fields_of(events: DataFrame) -> DataFrame:
    raw = F.col("_raw")
    ok = F.lower(pair_value(raw, "ok"))
    elapsed = pair_value(raw, "elapsed_ms")
    return events.where(pair_value(raw, "kind") == F.lit("svc_call")).select(
        "message_id", "host",
        third_token(raw).alias("level"),
        pair_value(raw, "service").alias("service"),
        F.when(ok == "true", F.lit(True)).when(ok == "false", F.lit(False)).alias("ok"),
        F.when(elapsed.rlike(STRICT_INTEGER_PATTERN), elapsed.try_cast("long")).alias("elapsed_ms"),
        pair_value(raw, "req").alias("req"),
        pair_value(raw, "zone").alias("zone"),
        "datetime_indextime",
    )


def service_call_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed service-call fields from every accepted event, copies included."""
    return service_call_fields_of(backfill_event_messages(spark, data_dir))


def _unique_calls(spark, data_dir) -> DataFrame:
    return one_per_message(service_call_fields(spark, data_dir))


def service_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, failures and latency per service, each message counted once."""
    c = _unique_calls(spark, data_dir)
    return c.groupBy("service").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        (F.count_if(F.col("ok") == F.lit(False)) / F.count(F.lit(1))).alias("failure_rate"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def slowest_service_calls(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` slowest calls; a top-k sort keeps only ``k`` rows per task."""
    c = _unique_calls(spark, data_dir).where(F.col("elapsed_ms").isNotNull())
    top = c.orderBy(F.col("elapsed_ms").desc(), F.col("message_id").asc()).limit(k)
    w = Window.orderBy(F.col("elapsed_ms").desc(), F.col("message_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "message_id", "service", "host", "elapsed_ms")


def approx_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per service (mergeable quantile summaries)."""
    c = _unique_calls(spark, data_dir).where(F.col("elapsed_ms").isNotNull() & F.col("service").isNotNull())
    q = c.groupBy("service").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "service", "calls",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])],
    )


# --- hosts, indexes and timing ---------------------------------------------------------

def _epoch_hour(ts_col):
    s = ntz_to_epoch_seconds(ts_col)
    return epoch_seconds_to_ntz(s - F.pmod(s, F.lit(3600)))


def host_error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, errors and warnings per host and UTC hour."""
    e = one_per_message(backfill_event_messages(spark, data_dir).select(
        "message_id", "host", _epoch_hour(F.col("datetime_indextime")).alias("hour"), third_token(F.col("_raw")).alias("level")))
    agg = e.groupBy("host", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level") == "WARN").alias("warnings"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("messages"))


def index_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, raw bytes and multi-line messages per index, source type and day."""
    lc = F.col("linecount")
    e = one_per_message(backfill_event_messages(spark, data_dir).select(
        "message_id", "index", "sourcetype", F.col("datetime_indextime").cast("date").alias("day"),
        F.octet_length("_raw").alias("n_bytes"), (lc.isNotNull() & ~lc.isin("1", "null")).alias("has_lines")))
    return e.groupBy("index", "sourcetype", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n_bytes").cast("long").alias("raw_bytes"),
        F.count_if("has_lines").alias("multiline"),
    )


def event_time_utc(time_text):
    """``yyyy-MM-dd HH:mm:ss.SSS UTC`` text as an instant, whatever the session zone."""
    iso = F.concat(F.substring(time_text, 1, 23), F.lit("Z"))
    return F.when(
        time_text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} UTC\z"),
        F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss.SSSX")),
    )


def late_message_report(spark: SparkSession, data_dir: str, max_lag_ms: int = 600_000) -> DataFrame:
    """Messages published more than ``max_lag_ms`` after their event time."""
    msgs = _messages(spark, data_dir)
    e = one_per_message(accepted_events(msgs, keep=("publish_time",)))
    e = e.withColumn("event_time", event_time_utc(F.col("_time"))).where(F.col("event_time").isNotNull())
    lag = F.expr("(unix_micros(publish_time) - unix_micros(event_time)) div 1000")
    return e.select("message_id", "host", "event_time", "publish_time", lag.alias("lag_ms")).where(
        F.col("lag_ms") > max_lag_ms)


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts per index and day.

    Rows are reduced to distinct hosts before the shuffle, so the exact count costs
    no more than a sketch would.
    """
    hosts = backfill_event_messages(spark, data_dir).select(
        "index", F.col("datetime_indextime").cast("date").alias("day"), "host").distinct()
    return hosts.groupBy("index", "day").agg(F.count("host").cast("double").alias("approx_hosts"))


def search_event_text(spark: SparkSession, data_dir: str, term: str = "RETRYING") -> DataFrame:
    """Events whose raw text contains ``term``, ignoring case."""
    if not term:
        raise ValueError("search term must be non-empty")
    found = backfill_event_messages(spark, data_dir).where(F.lower(F.col("_raw")).contains(F.lower(F.lit(term))))
    return one_per_message(found.select("message_id", "host", "datetime_indextime", "_raw"))


# --- key profile ---------------------------------------------------------------------

def event_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level key: presence and JSON type of its last occurrence."""
    from loglift.operators.profile import json_key_profile

    return json_key_profile(_messages(spark, data_dir), "data", EVENT_KEYS)


# --- learned volume model --------------------------------------------------------------

def event_volume_anomaly_model(spark: SparkSession, data_dir: str, z_threshold: float = 3.0,
                               min_days: int = 3) -> DataFrame:
    """Per host and hour of day, the normal hourly message volume, and the
    observed hours that deviate strongly from it.

    For each observed (host, hour) the baseline is the same hour of day on
    the host's other days (leave-one-out, days without messages count as
    zero), so a spike does not hide itself by inflating its own baseline.
    The deviation is scaled by the larger of the baseline's standard
    deviation and the square root of its mean (the noise of a count).  Hosts
    seen on fewer than ``min_days`` days get no flag, those seen on one day
    no baseline either.
    """
    e = backfill_event_messages(spark, data_dir).where(F.col("datetime_indextime").isNotNull())
    e = one_per_message(e.select("message_id", "host", _epoch_hour(F.col("datetime_indextime")).alias("hour")))
    hourly = e.groupBy("host", "hour").agg(
        F.count(F.lit(1)).alias("messages"))
    hourly = hourly.withColumn("hour_of_day", F.hour("hour")).withColumn("day", F.col("hour").cast("date"))
    host = Window.partitionBy("host")
    slot = Window.partitionBy("host", "hour_of_day")
    x = F.col("messages").cast("double")
    m = hourly.select(
        "host", "hour", "hour_of_day", "messages",
        F.size(F.collect_set("day").over(host)).alias("days"),
        F.sum(x).over(slot).alias("_s"),
        F.sum(x * x).over(slot).alias("_q"),
    )
    others = F.when(F.col("days") > 1, F.col("days") - 1)
    expected = (F.col("_s") - x) / others
    var = F.when(others.isNotNull(), F.greatest((F.col("_q") - x * x) / others - expected * expected, F.lit(0.0)))
    scale = F.greatest(F.sqrt(var), F.sqrt(F.greatest(expected, F.lit(1.0))))
    z = (x - expected) / scale
    return m.select(
        "host", "hour", "hour_of_day", "messages", expected.alias("expected"), F.sqrt(var).alias("stddev"),
        z.alias("z"), F.coalesce((F.col("days") >= min_days) & (F.abs(z) > z_threshold), F.lit(False)).alias("anomaly"),
    )


# --- broker monitoring ------------------------------------------------------------------

def _utc_hour(ts_col):
    """Start of the UTC hour of an instant, as wall clock, whatever the session zone."""
    micros = F.unix_micros(ts_col)
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    return epoch_seconds_to_ntz(secs - F.pmod(secs, F.lit(3600)))


def broker_redelivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of publishing: deliveries, distinct message ids and redelivered copies.

    A message id delivered more than once counts in the hour of each delivery;
    ``redeliveries`` is deliveries minus distinct ids within the hour.  Counts
    are partial aggregates per (hour, id) first, so a message delivered many
    times is reduced before the shuffle.
    """
    m = _messages(spark, data_dir).select(_utc_hour(F.col("publish_time")).alias("hour"), "message_id")
    per_id = m.groupBy("hour", "message_id").agg(F.count(F.lit(1)).alias("_n"))
    g = per_id.groupBy("hour").agg(F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("messages"))
    return g.select("hour", "deliveries", "messages",
                    (F.col("deliveries") - F.col("messages")).alias("redeliveries"),
                    ((F.col("deliveries") - F.col("messages")) / F.col("deliveries")).alias("redelivery_rate"))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of the broker lag per index.

    Lag: publish time minus index time in whole seconds, one value per
    accepted message id (copies counted once).  Quantile summaries merge
    across tasks, so a busy index is summarised in parallel.
    """
    e = one_per_message(accepted_events(_messages(spark, data_dir), keep=("publish_time",)))
    lag = F.floor(F.unix_micros("publish_time") / F.lit(1_000_000)).cast("long") - ntz_to_epoch_seconds(
        "datetime_indextime")
    e = e.select("index", lag.alias("lag_s")).where(F.col("lag_s").isNotNull())
    q = e.groupBy("index").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("lag_s").alias("max_lag_s"),
    )
    return q.select("index", "messages", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"),
                    F.col("_q")[2].alias("p99_lag_s"), "max_lag_s")


def message_pattern(raw):
    """A log text with each pair of double quotes and what it holds as ``"*"``, then each run of digits as ``#``."""
    return F.regexp_replace(F.regexp_replace(raw, '"[^"]*"', '"*"'), "[0-9]+", "#")


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, hosts and first and last time of every message pattern, each message id counted once.

    Copies of a message are equal, so any of them stands for it.  An absent index time is no time.
    """
    events = backfill_event_messages(spark, data_dir).select(
        "message_id", message_pattern(F.col("_raw")).alias("pattern"), "host",
        F.when(F.col("_indextime") != "0", F.col("datetime_indextime")).alias("at"))
    # Hosts are reduced first, so a pattern that most messages have is summed in many tasks.
    by_host = events.dropDuplicates(["message_id"]).groupBy("pattern", "host").agg(
        F.count(F.lit(1)).alias("messages"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    return by_host.groupBy("pattern").agg(F.sum("messages").alias("messages"), F.count("host").alias("hosts"),
                                          F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
