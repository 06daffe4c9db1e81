"""Reliable delivery of site documents.

* **Outbox**: documents are stored before the first request and stay until an endpoint
  accepts them.  Each run sends what is pending, stores every outcome and raises an
  alert for each document that stays behind.
* **Ledger**: a log of posts with the lines that each one carried.  It tells which
  records no accepted post has carried yet, so exactly those are sent again,
  in new documents.

Both keep their state in tables, so a run that stops half-way is continued by the next
one.  A document whose outcome was lost is sent again, with the same idempotency key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.operators.documents import BAD, GOOD, chunked_documents, publisher_rows, site_documents
from loglift.sinks.http import OUTCOME_SCHEMA, Transport, alert_text, notify, post_documents
from loglift.sinks.tables import append_table, ensure_table, stage, staged, unique_name

_TABLES = {
    "outbox": "document STRING, siteName STRING, chunk INT, n_records BIGINT, payload STRING",
    "outcomes": f"document STRING, attempt STRING, {OUTCOME_SCHEMA}, alert STRING",
    "quarantine": "file_name STRING, line_no BIGINT, reason STRING",
    "notifications": "alert STRING, http_status INT, error STRING",
}
LEDGER_DDL = ("post_id BIGINT, file_name STRING, site_name STRING, line_nos ARRAY<BIGINT>, posted_at TIMESTAMP, "
              "http_status INT, error STRING")


def ensure_outbox(spark: SparkSession, database: str) -> None:
    for name, ddl in _TABLES.items():
        ensure_table(spark, f"{database}.{name}", ddl)


def queue_site_documents(lines: DataFrame, database: str, max_records: int | None = None) -> None:
    """Stores the site documents of raw lines in the outbox, after their bad rows in the quarantine.  Nothing is sent.

    With ``max_records`` large sites get several documents of at most so many records.
    """
    ensure_outbox(lines.sparkSession, database)
    with staged(publisher_rows(lines).where(F.col("status").isin(GOOD, BAD)), "matched") as rows:
        append_table(rows.where(F.col("status") == BAD), f"{database}.quarantine")
        good = rows.where(F.col("status") == GOOD)
        documents = chunked_documents(good, max_records) if max_records else site_documents(good).withColumn("chunk", F.lit(0))
        name = F.sha2(F.concat_ws("\n", "siteName", "chunk", "payload"), 256)
        append_table(documents.withColumn("document", name), f"{database}.outbox")


def pending_documents(spark: SparkSession, database: str) -> DataFrame:
    """Stored documents that no endpoint has accepted yet; one queued twice is one document."""
    accepted = spark.table(f"{database}.outcomes").where("outcome = 'delivered'").select("document")
    return spark.table(f"{database}.outbox").join(accepted, "document", "left_anti").dropDuplicates(["document"])


def send_pending(spark: SparkSession, database: str, endpoint: str, alert_endpoint: str, transport: Transport | None = None,
                 receivers: DataFrame | None = None) -> DataFrame:
    """Sends every pending document and returns this run's outcomes.

    An outcome is stored before anything depends on it.  Refused and unreachable documents stay
    pending, and an alert is sent for each.  ``receivers`` (``document, url``) names other
    endpoints for some documents.
    """
    attempt, table = unique_name("attempt"), f"{database}.outcomes"
    pending, url = pending_documents(spark, database), F.lit(endpoint)
    if receivers is not None:
        pending, url = pending.join(receivers.select("document", "url"), "document", "left"), F.coalesce("url", url)
    sent = post_documents(pending, url, transport, keep=("document",))
    append_table(sent.withColumn("alert", alert_text()).withColumn("attempt", F.lit(attempt)), table)
    outcomes = spark.table(table).where(F.col("attempt") == attempt)
    undelivered = outcomes.where("alert IS NOT NULL").select("siteName", "chunk", "alert", "error")
    append_table(notify(undelivered, alert_endpoint, transport), f"{database}.notifications")
    return outcomes


# --- ledger ------------------------------------------------------------------------------

def undelivered_records(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Good publisher records that no accepted post carried, with ``never_sent``: no post carried them at all.

    ``ledger`` has ``post_id, file_name, line_nos, http_status``; a post logged twice counts once.
    """
    posts = ledger.select("post_id", "file_name", "line_nos", (F.col("http_status") == 201).alias("accepted"))
    carried = (posts.dropDuplicates(["post_id"]).select("file_name", F.explode("line_nos").alias("line_no"), "accepted")
               .groupBy("file_name", "line_no").agg(F.coalesce(F.bool_or("accepted"), F.lit(False)).alias("accepted")))
    good = publisher_rows(lines).where(F.col("status") == GOOD)
    return good.join(carried, ["file_name", "line_no"], "left").where("accepted IS NULL OR NOT accepted").select(
        "file_name", "line_no", "site", "record", F.col("accepted").isNull().alias("never_sent"))


def resend_undelivered(lines: DataFrame, ledger_table: str, endpoint: str | Column, transport: Transport | None = None) -> DataFrame:
    """Sends one document for each site with undelivered records and adds the posts to the ledger.

    Returns the documents with their outcome: ``siteName, n_records, never_sent, payload, outcome``.  A
    document with records of several files is logged as one post for each of them.  Once
    everything is accepted, the next run sends nothing.
    """
    spark = lines.sparkSession
    ensure_table(spark, ledger_table, LEDGER_DDL)
    # What is sent must be what is logged, so the records are fixed before the first request.
    records = stage(undelivered_records(lines, spark.table(ledger_table)), "undelivered")
    documents = stage(site_documents(records), "documents")
    outcomes = stage(post_documents(documents, endpoint, transport), "outcomes")
    posts = records.groupBy("file_name", F.col("site").alias("siteName")).agg(F.array_sort(F.collect_list("line_no")).alias("line_nos"))
    attempt = unique_name("attempt")
    append_table(posts.join(outcomes, "siteName").select(
        F.xxhash64(F.lit(attempt), "file_name", "siteName").alias("post_id"), "file_name", F.col("siteName").alias("site_name"), "line_nos",
        F.current_timestamp().alias("posted_at"), "http_status", F.when(F.col("http_status").isNull(), F.col("error")).alias("error")), ledger_table)
    never = records.groupBy(F.col("site").alias("siteName")).agg(F.count_if("never_sent").alias("never_sent"))
    return documents.join(never, "siteName").join(outcomes.select("siteName", "outcome"), "siteName").select(
        "siteName", "n_records", "never_sent", "payload", "outcome")
