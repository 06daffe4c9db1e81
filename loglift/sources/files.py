"""File sources: line-numbered text, CSV text, and tolerant reads.

``read_text_lines`` turns a folder of collector files into the
``(file_name, line_no, value)`` shape every log job consumes.  Line numbers
are computed without gathering a file into one task: each file split is
numbered locally, and only the per-split line counts (one row per split) are
combined to find each split's offset in its file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

LINE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"


# Tables whose rows are parsed text (CPU-bound per row).
TEXT_TABLES = ("tagged_log_lines", "raw_log_lines", "event_messages", "staff_csv_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``.

    Parsing log text is CPU-bound, so a text table whose scan yields fewer
    splits than the cluster has cores (a small file written as one row
    group) is spread round-robin over the cores.  Large inputs already scan
    as many splits and are left as they are, as are the small typed tables.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_for_cpu(df) if name in TEXT_TABLES else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_text_lines(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Every line of every text file under ``path``, numbered from 1 per file.

    Lines end at LF only; a CR before the LF is kept in ``value`` (the log
    rules strip one trailing CR themselves).  ``file_name`` is the file path
    relative to ``base_path`` (default: ``path``).
    """
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    return number_lines(raw, base_path or path)


def number_lines(raw: DataFrame, base_path: str) -> DataFrame:
    """Line numbers from scan order: ``_path``, ``_block`` and ``_seq``.

    Within one file split the scan yields lines in order with consecutive
    ``_seq`` values, so a line's number is its split's offset plus its
    distance from the split's first ``_seq``.  The offsets come from a tiny
    per-split aggregate, so a huge file does not land in one task.
    """
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = line_splits(raw).select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
    )
    return number_by_offsets(raw, offsets, base_path)


def line_splits(raw: DataFrame) -> DataFrame:
    """One row per file split: ``_path``, ``_block``, its first ``_seq`` and its number of lines."""
    return raw.groupBy("_path", "_block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))


def number_by_offsets(raw: DataFrame, offsets: DataFrame, base_path: str) -> DataFrame:
    """:func:`number_lines` with the splits given, and for each its ``_offset``: the lines before it in its file."""
    return raw.join(offsets, ["_path", "_block"]).select(
        relative_name(base_path).alias("file_name"),
        (F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1).alias("line_no"),
        F.col("value"),
    )


def relative_name(base_path: str) -> Column:
    """The file name under ``base_path`` from a scan's ``_path``.

    Scan paths are URL-encoded URIs; they are decoded (a literal '+' must stay
    '+') and lose a local-file scheme, so names compare with ``base_path``.
    """
    decoded = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(decoded, r"\Afile:(//)?", "")
    base = re.sub(r"\Afile:(//)?", "", base_path.rstrip("/")) + "/"
    return F.when(F.startswith(rel, F.lit(base)), F.substring(rel, len(base) + 1, 1 << 30)).otherwise(rel)


def read_if_present(spark: SparkSession, reader, path: str, empty_schema: str) -> DataFrame:
    """Run ``reader(path)``; a missing path gives an empty DataFrame instead of an error."""
    try:
        return reader(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], empty_schema)
        raise


def read_csv_inferred(spark: SparkSession, path: str, schema: str | None = None,
                      null_value: str | None = None) -> DataFrame:
    """Header CSV files with types inferred over the data (or a given DDL schema).

    Quoted fields may hold commas and doubled quotes.  Inferred ``int``
    columns are widened to ``bigint``.
    """
    r = spark.read.option("header", "true").option("quote", '"').option("escape", '"')
    if null_value is not None:
        r = r.option("nullValue", null_value)
    if schema:
        return r.schema(schema).csv(path)
    df = r.option("inferSchema", "true").csv(path)
    return df.select(*[F.col(f"`{c}`").cast("bigint").alias(c) if t == "int" else F.col(f"`{c}`")
                       for c, t in df.dtypes])


def read_csv_positional(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Headerless, quote-aware CSV lines as ``fields: array<string>`` of the first
    ``n_fields`` positions (all text; blank lines skipped)."""
    schema = ", ".join(f"c{i} STRING" for i in range(n_fields))
    df = spark.read.schema(schema).option("quote", '"').option("escape", '"').csv(path)
    return df.select(F.array(*[F.col(f"c{i}") for i in range(n_fields)]).alias("fields"))


def create_from_records(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """A DataFrame from literal records (dicts keyed by column name)."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)
