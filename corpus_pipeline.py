"""Prepares a text corpus for training: toxic documents go, boilerplate lines are taken
out, one document of each near-duplicate group stays, sources are mixed to their
weights, and the mix is encoded as pieces.

Each stage is a function of ``(spark, docs, data_dir)``.  ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor repeats at most the
stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm import jaccard_join, line_dedup, sentencepiece, source_mixing, toxicity
from loglift.sinks.tables import shared_dir, unique_name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cleaned = line_dedup.remove_boilerplate(docs, line_dedup.boilerplate_lines(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jaccard_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    table = sentencepiece.PieceTable.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece.encode_texts(docs, table).select(
        "doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "restored", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), f"{shared_dir(spark)}/{unique_name('corpus')}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
