"""Views of raw syslog bandwidth lines: rejects, key/value fields and typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.functions.text import epoch_text_to_ntz, nz, strict_long
from loglift.operators.raw import classify_raw, key_value_rows, kv_entries, last_value, rejected_raw_lines
from loglift.plans.network import TAGGED, bandwidth_records
from loglift.sources.files import read_table

RAW = "raw_log_lines"


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the positional load cannot process, with the reason."""
    return rejected_raw_lines(read_table(spark, data_dir, RAW))


def raw_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``key=value`` field of every raw line."""
    return key_value_rows(read_table(spark, data_dir, RAW))


def raw_bandwidth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bandwidth lines as typed records, fields found by key name (last repeat wins)."""
    return raw_records(read_table(spark, data_dir, RAW))


def raw_records(lines: DataFrame) -> DataFrame:
    c = classify_raw(lines).where(F.col("kept"))
    c = c.withColumn("_kv", kv_entries(F.col("fields")))
    kv = F.col("_kv")
    site = F.coalesce(last_value(kv, "siteName"), last_value(kv, "localSiteName"))
    has_site = last_value(kv, "siteName").isNotNull() | last_value(kv, "localSiteName").isNotNull()
    return c.where(has_site).select(
        "file_name", "line_no",
        last_value(kv, "applianceName").alias("appliance_name"),
        site.alias("site_name"),
        F.coalesce(last_value(kv, "accCktName"), last_value(kv, "localAccCktName")).alias("acc_ckt_name"),
        last_value(kv, "ruleName").alias("rule_name"),
        epoch_text_to_ntz(last_value(kv, "generateTime")).alias("generate_time"),
        strict_long(last_value(kv, "sentOctets")).alias("sent_octets"),
        strict_long(last_value(kv, "recvdOctets")).alias("recvd_octets"),
    )


def reconcile_log_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and octets of the raw and the tagged feed by site and day, to find traffic that reached only one.

    Each feed is reduced to sites and days before the two meet, so the comparison stays small.
    Octet sums beyond 64 bits are NULL.
    """
    raw = raw_records(read_table(spark, data_dir, RAW)).where("rule_name IS NULL AND generate_time IS NOT NULL").select(
        F.col("site_name").alias("siteName"), F.col("generate_time").alias("t"), F.col("sent_octets").alias("sent"), F.col("recvd_octets").alias("recvd"))
    tagged = bandwidth_records(read_table(spark, data_dir, TAGGED)).where("t IS NOT NULL").select("siteName", "t", "sent", "recvd")

    def reduced(feed: DataFrame, name: str) -> DataFrame:
        return feed.groupBy("siteName", F.col("t").cast("date").alias("day")).agg(
            F.count(F.lit(1)).alias(f"{name}_records"), F.try_sum(F.try_add(nz("sent"), nz("recvd"))).alias(f"{name}_octets"))

    both = reduced(raw, "raw").join(reduced(tagged, "tagged"), ["siteName", "day"], "full")
    there = {name: F.col(f"{name}_records").isNotNull() for name in ("raw", "tagged")}
    return both.select(
        "siteName", "day", *(nz(f"{name}_records").alias(f"{name}_records") for name in there),
        *(F.when(seen, F.col(f"{name}_octets")).otherwise(0).alias(f"{name}_octets") for name, seen in there.items()),
        F.when(there["raw"] & there["tagged"], "both").when(there["raw"], "raw_only").otherwise("tagged_only").alias("status"))
