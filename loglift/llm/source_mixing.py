"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words.  Whole epochs of the source come first; what
is left of the budget goes to the documents with the least exponential keys, where
a key is divided by the quality of its document, so better ones come earlier.  This
is weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Sums up to a document are taken in two levels.  Keys fall into blocks, about as many
as the square root of the source's documents; sums over whole blocks show the one
block in which the budget ends, and only that block is ordered document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglift.sinks.tables import checkpointed

#: Weights of the sources in order of their names, repeating; null comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most often that a source is read.
SHARE, MAX_EPOCHS = 1.5, 2


def n_words(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; a null text has none."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, "[ \\t-\\r]+"))).cast("long")


def quality(text: Column) -> Column:
    """The share of letters among the characters of a text, from 0.05 to 1."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds each source's ``target``: its weight's part of ``share`` times all words.

    ``sizes`` has one row per source with its ``source_size``.  No target exceeds ``max_epochs`` times
    its source; the excess goes to the others by weight until none does.  With sources in order of how
    soon they fill up, each is full if its part of what the earlier ones left would exceed its limit.
    """
    everyone, before = W.partitionBy(), W.orderBy("fills_at", "place").rowsBetween(W.unboundedPreceding, -1)
    placed = sizes.withColumn("place", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limit = max_epochs * F.col("source_size")
    level = ((share * F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (placed.withColumn("weight", weight).withColumn("fills_at", limit / F.col("weight")).withColumn("level", level)
            .withColumn("full", F.col("level") >= F.col("fills_at"))
            .withColumn("shared", F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.struct("fills_at", "place"))).over(everyone))
            .withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(F.col("shared") * F.col("weight")))
            .drop("place", "weight", "fills_at", "level", "full", "shared"))


def mix_sources(documents: DataFrame, seed: int = 5, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often each document is taken: ``doc_id, size, source, source_size, target, row_hash, copies``.

    Keys come from a hash of id and text, so reruns agree.  Equal rows have equal keys; which of them is
    taken makes no difference.  Documents without words count for nothing and are taken by their keys like others.
    """
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    slim = checkpointed(documents.select(
        "doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row_hash"),
        (-F.log(unit) / quality(F.col("text"))).alias("key")))

    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count(F.lit(1)))).alias("n_blocks"))
    sources = source_targets(sizes, weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "of_source"))
    docs = slim.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    docs = docs.withColumn("block", F.floor(F.col("n_blocks") * (1 - F.exp(-F.col("key") * 0.8))))

    ahead = W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = docs.groupBy("source", "block", "rest").agg(F.sum("size").alias("words"))
    blocks = blocks.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    last = (blocks.where((F.col("ahead") < F.col("rest")) & (F.col("ahead") + F.col("words") >= F.col("rest")))
            .select(F.col("source").alias("of_source"), F.col("block").alias("last_block"), "ahead"))
    docs = docs.join(last, F.col("source").eqNullSafe(F.col("of_source")), "left")

    inside = docs.where("block = last_block")
    so_far = W.partitionBy("source", "block").orderBy("key", "doc_id", "row_hash").rowsBetween(W.unboundedPreceding, -1)
    reached = F.col("ahead") + F.coalesce(F.sum("size").over(so_far), F.lit(0))
    # The document in which the budget ends is taken if that comes nearer to the target than leaving it.
    inside = inside.withColumn("extra", (reached + F.col("size") / 2 <= F.col("rest")).cast("int"))
    outside = docs.where("last_block IS NULL OR block != last_block").withColumn(
        "extra", F.coalesce(F.col("block") < F.col("last_block"), F.lit(False)).cast("int"))
    return inside.unionByName(outside).select(
        "doc_id", "size", "source", "source_size", "target", "row_hash", (F.col("epochs") + F.col("extra")).cast("int").alias("copies"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    copies = mix_sources(documents).groupBy("row_hash").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0")
    found = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_hash")).join(copies, "row_hash")
    # Equal rows share their copies: the first ones take what doesn't divide evenly.
    nth = F.row_number().over(W.partitionBy("row_hash").orderBy("row_hash"))
    times = F.floor(F.col("copies") / F.col("rows")) + (F.col("nth") <= F.col("copies") % F.col("rows")).cast("int")
    return found.withColumn("nth", nth).select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
