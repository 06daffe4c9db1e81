"""Reports over the log of HTTP delivery attempts.

A logged attempt may appear twice with identical content, so every report
first keeps one row per ``attempt_id``.  Per-site "latest attempt" values
are struct maxima inside the aggregation, so a busy site is reduced
map-side like any other instead of being sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.layouts import ALERT_REJECTED, ALERT_UNREACHABLE
from loglift.sources.files import read_table

DELIVERIES = "delivery_log"


def classified_attempts(log: DataFrame) -> DataFrame:
    attempts = log.dropDuplicates(["attempt_id"])
    outcome = (
        F.when(F.col("http_status") == 201, F.lit("delivered"))
        .when(F.col("http_status").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("unreachable"))
    )
    return attempts.withColumn("outcome", outcome).withColumn("alert", F.col("outcome") != "delivered")


def classify_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attempt as delivered (201), rejected (other status) or unreachable (error)."""
    c = classified_attempts(read_table(spark, data_dir, DELIVERIES))
    return c.select("attempt_id", "site_name", "attempted_at", "http_status", "outcome", "alert")


def delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per attempt not delivered, with the notification text."""
    c = classified_attempts(read_table(spark, data_dir, DELIVERIES)).where(F.col("alert"))
    rejected = F.col("outcome") == "rejected"
    return c.select(
        "attempt_id", "site_name", "attempted_at", "endpoint",
        F.when(rejected, F.lit(ALERT_REJECTED)).otherwise(F.lit(ALERT_UNREACHABLE)).alias("alert"),
        F.when(rejected, F.col("http_status").cast("string")).otherwise(F.col("error")).alias("detail"),
    )


def _latest(*fields):
    """Struct maximum by (attempted_at, attempt_id), carrying ``fields``."""
    return F.max(F.struct(F.col("attempted_at"), F.col("attempt_id"), *[F.col(f) for f in fields]))


def delivery_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts by outcome, records delivered and the latest outcome per site."""
    c = classified_attempts(read_table(spark, data_dir, DELIVERIES))
    o = F.col("outcome")
    g = c.groupBy("site_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(o == "delivered").alias("delivered"),
        F.count_if(o == "rejected").alias("rejected"),
        F.count_if(o == "unreachable").alias("unreachable"),
        F.coalesce(F.sum(F.when(o == "delivered", F.col("n_records"))), F.lit(0)).cast("long")
        .alias("records_delivered"),
        _latest("outcome").alias("_last"),
    )
    return g.select("site_name", "attempts", "delivered", "rejected", "unreachable", "records_delivered",
                    F.col("_last.attempted_at").alias("last_attempt_at"),
                    F.col("_last.outcome").alias("last_outcome"))


def sites_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose latest attempt failed, with the failing streak since the last delivery."""
    c = classified_attempts(read_table(spark, data_dir, DELIVERIES))
    per_site = c.groupBy("site_name").agg(
        _latest("outcome", "n_records").alias("_last"),
        F.max(F.when(F.col("outcome") == "delivered",
                     F.struct(F.col("attempted_at"), F.col("attempt_id")))).alias("_ok"),
    ).where(F.col("_last.outcome") != "delivered")
    after = c.join(per_site.select("site_name", "_ok"), "site_name").where(
        F.col("_ok").isNull() | (F.struct(F.col("attempted_at"), F.col("attempt_id")) > F.col("_ok")))
    streak = after.groupBy("site_name").agg(
        F.min("attempted_at").alias("failing_since"), F.count(F.lit(1)).alias("failed_attempts"))
    return per_site.join(streak, "site_name").select(
        "site_name",
        F.col("_last.attempted_at").alias("last_attempt_at"),
        F.col("_last.outcome").alias("last_outcome"),
        F.col("_last.n_records").alias("pending_records"),
        "failing_since", "failed_attempts",
    )
