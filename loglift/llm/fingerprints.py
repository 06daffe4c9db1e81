"""SimHash fingerprints of documents, and search for close ones.

The terms of a text are its pairs of neighbouring words.  Each term's hash votes on
64 bits, for a set bit with the length of the term and against an unset one; long
terms are rarer and say more.  Texts that share most of their terms get fingerprints
that differ in few bits.

Fingerprints within a Hamming radius are found through permuted block tables: cut in
``radius + n`` blocks, two such fingerprints agree in at least ``n`` of them, so they
meet in the table of some choice of ``n`` blocks.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglift.sinks.tables import checkpointed

BITS = 64
RADIUS = 3
_PAIR_OF_BITS = 0x0000000100000001  # one bit of each half of a hash


def terms(text: Column) -> Column:
    """The pairs of neighbouring words of a text; its last word stands alone."""
    words = F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda w: w != "")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))


def vote_sums(hashed: Column, weight: Column) -> list[Column]:
    """Aggregates of the weights of set bits, two bits to a long, and of all weights."""
    sums = [F.sum(F.shiftrightunsigned(hashed, i).bitwiseAND(F.lit(_PAIR_OF_BITS)) * weight).alias(f"votes{i}") for i in range(BITS // 2)]
    return [*sums, F.sum(weight).alias("all_votes")]


def bits_of_votes() -> Column:
    """The fingerprint from the columns of ``vote_sums``; without any term it is 0."""
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"votes{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"votes{i}", 32)
        for votes, place in ((low, i), (high, i + 32)):
            one = (1 << place) - (1 << 64 if place == 63 else 0)
            bits = bits.bitwiseOR(F.when(2 * votes > F.col("all_votes"), F.lit(one)).otherwise(F.lit(0)).cast("long"))
    return bits


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def fingerprint_texts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text column by ``bits``, its fingerprint.

    All other columns together must identify a row.  Null and empty texts have the fingerprint 0.
    """
    keys = [c for c in texts.columns if c != text]
    pairs = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("term"))
    voting = pairs.select(*keys, F.xxhash64("term.a", "term.b").alias("hashed"), F.coalesce(
        F.length("term.a") + F.coalesce(F.length("term.b"), F.lit(0)), F.lit(0)).cast("long").alias("weight"))
    return voting.groupBy(*keys).agg(*vote_sums(F.col("hashed"), F.col("weight"))).select(*keys, bits_of_votes().alias("bits"))


def _block_tables(values: DataFrame, radius: int, agreeing: int) -> DataFrame:
    """``table, key`` for each row of ``values``, once for every choice of ``agreeing`` blocks of its ``bits``."""
    n_blocks = radius + agreeing
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    masks = []
    for blocks in combinations(range(n_blocks), agreeing):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in blocks)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return values.select("*", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))).alias("table", "key"))


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, agreeing: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct values of ``bits`` that differ in at most ``radius`` bits.

    ``agreeing`` blocks make up a table's key.  More of them mean more tables with longer keys, as
    larger collections need.  Equal fingerprints are one value here, however many rows have them.
    """
    tables = _block_tables(fingerprints.select("bits").where("bits IS NOT NULL").distinct(), radius, agreeing)
    a, b = tables.withColumnRenamed("bits", "a"), tables.withColumnRenamed("bits", "b")
    return a.join(b, ["table", "key"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b").distinct()


def first_near(fingerprints: DataFrame, radius: int = RADIUS, agreeing: int = 3) -> DataFrame:
    """``bits, first_near_id``: for each distinct fingerprint the least ``doc_id`` of those within ``radius`` bits, itself included.

    Pairs are reduced to the least id where they are found and never stored, so the result and what is
    shuffled for it grow with the fingerprints, also where many are close to each other.
    """
    firsts = fingerprints.where("bits IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    tables = _block_tables(firsts, radius, agreeing)
    other = tables.select("table", "key", F.col("bits").alias("other"), F.col("first_id").alias("other_id"))
    near = tables.join(other, ["table", "key"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= radius)
    return near.groupBy("bits").agg(F.min("other_id").alias("first_near_id"))


def with_next(documents: DataFrame, blocks_per_partition: int = 4, sampled: int = 16) -> DataFrame:
    """``block, place, copied, doc_id, text, next_text`` in descending order of id; the first follows the last.

    Blocks are ranges of ids between sampled ones.  The highest row of each block is repeated at the end
    of the block above, so every row finds its next one in its own block, without a global sort.  Equal
    ids are ordered by their texts' hashes; null ids come last.
    """
    spark = documents.sparkSession
    wanted = blocks_per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id").where("doc_id IS NOT NULL")
    sample = sorted({r[0] for r in ids.orderBy(F.xxhash64("doc_id")).limit(wanted * sampled).collect()})
    highest = ids.agg(F.max("doc_id")).first()[0]
    bounds = sorted({*sample[sampled - 1:: sampled], highest}) if sample else [0]
    step = max(1, round(len(bounds) ** 0.5))
    groups = [bounds[i: i + step] for i in range(0, len(bounds), step)]
    ceilings = F.lit([g[-1] for g in groups[:-1]] or [bounds[-1]])

    group = F.size(F.filter(ceilings, lambda b: b < F.col("doc_id")))
    inside = F.size(F.filter(F.element_at(F.array(*(F.lit(g) for g in groups)), F.col("group") + 1), lambda b: b < F.col("doc_id")))
    placed = documents.select("doc_id", "text", F.when(F.col("doc_id").isNull(), 0).otherwise(group).alias("group"))
    placed = placed.withColumn("block", F.when(F.col("doc_id").isNull(), 0).otherwise(F.col("group") * step + inside)).drop("group")
    is_bound = F.coalesce(F.element_at(F.lit(bounds), F.col("block") + 1) == F.col("doc_id"), F.col("doc_id").isNull() & F.lit(not sample))
    placed = placed.withColumn("copied", F.explode(F.when(is_bound, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    placed = placed.withColumn("block", F.when(F.col("copied"), (F.col("block") + 1) % len(bounds)).otherwise(F.col("block")))
    order = W.partitionBy("block").orderBy("copied", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return placed.select("block", F.row_number().over(order).alias("place"), "copied", "doc_id", "text", F.lead("text").over(order).alias("next_text"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, which end like the next document begins.

    ``first_near_id`` is the least id among documents with a fingerprint within ``RADIUS`` bits.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - int(length(text) / 3))"), F.substring("next_text", F.lit(1), third))
    both = with_next(documents).withColumn("edited", F.when(~F.col("copied"), edited))
    row = ["block", "place", "copied", "doc_id", F.length("text").cast("long").alias("n_chars")]
    versions = both.select(*row, F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("is_edited", "text"))
    prints = fingerprint_texts(versions).groupBy("block", "place", "copied", "doc_id", "n_chars", "edited_sha256").agg(
        F.max(F.when(F.col("is_edited") == 0, F.col("bits"))).alias("bits"), F.max(F.when(F.col("is_edited") == 1, F.col("bits"))).alias("edited_bits"))
    prints = checkpointed(prints.withColumn("next_bits", F.lead("bits").over(W.partitionBy("block").orderBy("place"))).where(~F.col("copied")))

    return prints.join(first_near(prints), "bits").select(
        "doc_id", "n_chars", "edited_sha256", F.lpad(F.hex("bits"), 16, "0").alias("fingerprint"),
        F.lpad(F.hex("edited_bits"), 16, "0").alias("edited_fingerprint"),
        likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"), likeness(F.col("bits"), F.col("next_bits")).alias("near_next"), "first_near_id")
