"""The site publisher: raw bandwidth lines to per-site JSON documents, HTTP
delivery, and the run report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.operators.documents import BAD, GOOD, SKIPPED, chunked_documents, publisher_rows, site_documents
from loglift.sinks.http import Transport, alerts_for, post_documents
from loglift.sinks.tables import checkpointed
from loglift.sources.files import LINE_SCHEMA, read_if_present, read_table

RAW = "raw_log_lines"


def _good(lines: DataFrame) -> DataFrame:
    """Good publisher records, written once to the checkpoint folder.

    Document building reads them twice (block sizes and the records), and
    the records are a small share of all lines, so storing them once is
    cheaper than parsing every line twice.
    """
    return checkpointed(publisher_rows(lines).where(F.col("status") == GOOD))


def publish_site_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per Finnish site, records in file order."""
    return site_documents(_good(read_table(spark, data_dir, RAW)))


def chunked_site_documents(spark: SparkSession, data_dir: str, max_records: int = 500) -> DataFrame:
    """Per-site documents of at most ``max_records`` records each."""
    return chunked_documents(_good(read_table(spark, data_dir, RAW)), max_records)


def publish_report_of(lines: DataFrame) -> DataFrame:
    rows = publisher_rows(lines)
    s = F.col("status")
    return rows.agg(
        F.count_if(s.isin(GOOD, BAD)).alias("matched"),
        F.countDistinct(F.when(s == GOOD, F.col("site"))).alias("documents"),
        F.count_if(s == GOOD).alias("records"),
        F.count_if(s == BAD).alias("bad_rows"),
        F.count_if(s == SKIPPED).alias("skipped"),
    )


def published_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, good and bad records, documents and skipped lines of a publisher run."""
    return publish_report_of(read_table(spark, data_dir, RAW))


@dataclass
class PublishResult:
    outcomes: DataFrame
    alerts: DataFrame
    quarantine: DataFrame
    matched: int
    delivered_records: int
    all_delivered: bool


def run_publisher(lines: DataFrame, endpoint: str, outcomes_path: str, transport: Transport | None = None,
                  max_records: int | None = None, on_bad_rows: str = "quarantine",
                  timeout: float = 30.0) -> PublishResult:
    """Validate, group, POST and record: the whole publisher job.

    Bad rows are found before any request is sent; with ``on_bad_rows='fail'``
    the job stops there.  Outcomes are written once to ``outcomes_path``
    (a single action, so repeated reads do not resend) and read back.
    The caller keeps its input unless ``all_delivered`` is true.
    """
    spark = lines.sparkSession
    rows = publisher_rows(lines).persist()
    try:
        quarantine = rows.where(F.col("status") == BAD).select("file_name", "line_no", "reason")
        counts = rows.agg(
            F.count_if(F.col("status").isin(GOOD, BAD)).alias("matched"),
            F.count_if(F.col("status") == BAD).alias("bad"),
        ).first()
        if counts["bad"] and on_bad_rows == "fail":
            raise ValueError(f"{counts['bad']} bad rows; nothing was sent")
        good = rows.where(F.col("status") == GOOD)
        docs = chunked_documents(good, max_records) if max_records else site_documents(good)
        post_documents(docs, endpoint, transport, timeout).write.mode("errorifexists").parquet(outcomes_path)
    finally:
        rows.unpersist()
    outcomes = spark.read.parquet(outcomes_path)
    summary = outcomes.agg(
        F.sum(F.when(F.col("outcome") == "delivered", F.col("n_records")).otherwise(0)).alias("delivered"),
        F.count_if(F.col("outcome") != "delivered").alias("failed"),
    ).first()
    return PublishResult(
        outcomes=outcomes,
        alerts=alerts_for(outcomes),
        quarantine=quarantine,
        matched=int(counts["matched"]),
        delivered_records=int(summary["delivered"] or 0),
        all_delivered=int(summary["failed"] or 0) == 0,
    )


def read_raw_lines_if_present(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from a Parquet line table; a missing path is an empty input."""
    return read_if_present(spark, lambda p: spark.read.parquet(p), path, LINE_SCHEMA)

