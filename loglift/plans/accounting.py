"""Accounting over tagged log files: rejects, per-file outcomes, audit
reconciliation, sampling and distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.functions.text import split_fields, strip_trailing_cr, ymd_prefix_date
from loglift.layouts import AUDIT, BANDWIDTH, LOCAL, RULE
from loglift.operators.tagged import DROPPED, REJECTED, branch, classify, data_rows, rejected_lines
from loglift.plans.network import TAGGED, bandwidth_records
from loglift.sources.files import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, TAGGED)


def quarantine_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a known tag that the routing load rejects, with the reason."""
    return rejected_lines(_lines(spark, data_dir))


def tagged_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines routed to each table, dropped and rejected."""
    c = classify(_lines(spark, data_dir))
    o = F.col("outcome")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(o == BANDWIDTH.table).alias("bwmonlog"),
        F.count_if(o == RULE.table).alias("rule"),
        F.count_if(o == LOCAL.table).alias("local"),
        F.count_if(o == AUDIT.table).alias("audit"),
        F.count_if(o == DROPPED).alias("dropped"),
        F.count_if(o == REJECTED).alias("rejected"),
    )


def archive_name(file_name_col):
    """The archive name an audit line uses for a file: last path segment plus ``.gz``."""
    return F.concat(F.regexp_extract(file_name_col, r"[^/]*\z", 0), F.lit(".gz"))


def _file_loads(lines: DataFrame) -> DataFrame:
    """Every input file with its archive name and number of data lines written."""
    files = lines.select("file_name").distinct()
    loaded = data_rows(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"))
    return files.join(loaded, "file_name", "left").select(
        F.col("file_name").alias("archived_file"),
        archive_name(F.col("file_name")).alias("_archive"),
        F.coalesce("loaded", F.lit(0).cast("long")).alias("loaded"),
    )


def reconcile_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted audit line against the data lines loaded from the file it names."""
    lines = _lines(spark, data_dir)
    audits = branch(lines, AUDIT)
    files = _file_loads(lines)
    j = audits.join(files, audits.Archive_File_Name == files._archive, "left")
    status = (
        F.when(F.col("archived_file").isNull(), "unknown_file")
        .when(F.col("loaded") == F.col("No_of_Records_Loaded"), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "file_name", "line_no", "Run_ID", "Archive_File_Name", "archived_file",
        F.col("No_of_Records_Loaded").alias("claimed"), "loaded", status.alias("status"),
    )


def files_without_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with loaded data lines that no accepted audit line names."""
    lines = _lines(spark, data_dir)
    loaded = data_rows(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"))
    named = branch(lines, AUDIT).select(F.col("Archive_File_Name").alias("_archive")).distinct()
    keyed = loaded.withColumn("_archive", archive_name(F.col("file_name")))
    return keyed.join(named, "_archive", "left_anti").select("file_name", "loaded")


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows, distinct runs, claimed records and files per log type and day."""
    a = branch(_lines(spark, data_dir), AUDIT)
    return a.groupBy("Log_Type", ymd_prefix_date("Data_Load_TS").alias("day")).agg(
        F.count(F.lit(1)).alias("audit_rows"),
        F.countDistinct("Run_ID").alias("runs"),
        F.try_sum("No_of_Records_Loaded").alias("records_claimed"),
        F.countDistinct("Archive_File_Name").alias("files"),
    )


def stratified_line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                           seed: int = 17) -> DataFrame:
    """Each line kept independently with probability ``fraction``, per tag.

    The choice is a hash of (seed, file, line number), so it is repeatable and
    does not depend on partitioning; since every line is drawn independently
    each tag is sampled at the same rate without any per-tag coordination.
    """
    lines = _lines(spark, data_dir)
    tag = F.get(split_fields(strip_trailing_cr("value")), 0)
    u = F.xxhash64(F.lit(seed), "file_name", "line_no").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return lines.where(u < fraction).select("file_name", "line_no", tag.alias("tag"), "value")


def heavy_hitter_sites(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Sites producing at least ``share`` of all bandwidth records.

    Per-site counts are summed map-side before one small shuffle, so this
    stays exact at any volume; the total is a one-row aggregate joined back.
    """
    b = bandwidth_records(_lines(spark, data_dir)).select("siteName")
    per_site = b.groupBy("siteName").agg(F.count(F.lit(1)).alias("_site_rows"))
    total = per_site.agg(F.sum("_site_rows").alias("_all_rows")).withColumn("_one", F.lit(1))
    j = per_site.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return j.where(F.col("_site_rows") >= F.col("_all_rows") * share).select(
        "siteName", F.col("_site_rows").cast("double").alias("est_records"),
        (F.col("_site_rows") / F.col("_all_rows")).alias("share"))


def approx_site_octet_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of sent octets per site."""
    b = bandwidth_records(_lines(spark, data_dir)).where(F.col("sent").isNotNull())
    q = b.groupBy("siteName").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("sent", [0.5, 0.99], accuracy).alias("_q"),
    )
    return q.select("siteName", "records", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p99"))

