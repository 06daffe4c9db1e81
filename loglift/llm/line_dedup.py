"""Removal of boilerplate lines: lines that many distinct sites carry.

How far a line spreads is told by HyperLogLog sketches of its sites, which merge
from partial aggregates and stay small however often the line occurs.  Lines whose
estimate is near the threshold are counted exactly before the decision.

A document without any other line is a copy of a widespread document, not a document
with boilerplate in it: it stays whole, to be judged by near-duplicate detection
instead of being emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SITES = 5
WHITE = " \t\n\x0b\f\r"
#: Estimates within this share of the threshold are checked by an exact count; a sketch of
#: 2^12 registers is off by more than a quarter with a chance far below one in a billion.
NEAR = 0.25
LG_REGISTERS = 12


def _lines(documents: DataFrame) -> DataFrame:
    """One row for each site and line with a visible character, however often the site has the line.

    Lines are compared without the white space around them; a null site is a site of its own.
    """
    line = F.explode(F.split("text", "\n")).alias("line")
    return (documents.select(F.xxhash64("source").alias("site"), line)
            .select("site", F.btrim("line", F.lit(WHITE)).alias("line")).where("line != ''")
            .select("site", F.xxhash64("line").alias("line")).distinct())


def boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that at least ``min_sites`` distinct sites carry, with that number or its estimate."""
    lines = _lines(documents)
    # Most lines are seen on one site only; two numbers per line tell, so they never get a sketch.
    shared = lines.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b"))
    shared = shared.where(F.lit(min_sites <= 1) | (F.col("a") != F.col("b"))).select("line")
    spread = (lines.join(shared, "line").groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LG_REGISTERS)).alias("sketch"))
              .select("line", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR)))
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line").groupBy("line").agg(F.count(F.lit(1)).alias("exact"))
    return (spread.join(exact, "line", "left").select("line", F.coalesce("exact", "sites").alias("sites"))
            .where(F.col("sites") >= min_sites))


def remove_boilerplate(documents: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """The documents with boilerplate lines taken out of ``text``, and ``removed_lines``.

    A document stays whole if it has no other line with a visible character.  Null texts
    stay null, every row stays, and other columns are kept.
    """
    plain = documents.drop("removed_lines")
    row_hash = F.xxhash64("doc_id", "text").alias("row_hash")
    lines = plain.select(row_hash, F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    lines = lines.select("row_hash", "pos", F.xxhash64(F.btrim("raw", F.lit(WHITE))).alias("line"))
    found = lines.join(boilerplate.select("line"), "line").groupBy("row_hash").agg(F.collect_set("pos").alias("places"))
    joined = plain.select(F.struct("*").alias("row"), row_hash).join(found, "row_hash", "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("places", i)), "\n")
    joined = joined.select("row", "places", F.when(F.col("places").isNotNull(), kept).alias("kept"))
    cut = F.btrim("kept", F.lit(WHITE)) != ""
    return joined.select(
        *(F.when(cut, F.col("kept")).otherwise(F.col("row.text")).alias("text") if c == "text" else F.col(f"row.`{c}`")
          for c in plain.columns), F.when(cut, F.size("places")).otherwise(0).alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources carry."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(documents, boilerplate_lines(documents)).select("doc_id", "removed_lines", "text")
