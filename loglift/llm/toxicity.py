"""Toxicity scores from confirmed toxic examples and unlabelled text.

Unlabelled text holds an unknown share of toxic documents, so it can't serve as
the negative class as it is.  The classifier minimises the non-negative
positive-unlabelled risk (Kiryo et al., 2017): with the class prior p, the risk of
the unseen negatives is that of all unlabelled text less p times that of the
positives, and it is kept from falling below zero.

Features are the distinct words of a text and their first few bytes, hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.words import SpanHasher, TextSlice, find_words, repeated, text_slices

N_FEATURES = 1 << 20
#: Lengths in bytes of the word beginnings that count as features, so that inflected forms share some.
BEGINNINGS = (4, 5)
#: Most positive and unlabelled documents that one fit uses; they are chosen by a hash of their ids.
MAX_POSITIVE, MAX_UNLABELLED = 3000, 9000
#: A feature gets a weight if at least so many positive examples have it, and their share, less its
#: standard error, is so many times that among unlabelled ones.
LEAST_SUPPORT, LEAST_LIFT = 4, 3.0
THRESHOLD = 0.7


def _features(part: TextSlice, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every word and word beginning, with the text it is in."""
    words = find_words(part)
    owner = np.repeat(np.arange(len(part)), np.diff(words.offsets))
    whole = hasher(part.data, words.starts, words.ends)
    begins = [hasher(part.data, words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n) for n in BEGINNINGS]
    ids = np.concatenate([whole, *begins]) % np.uint64(N_FEATURES)
    return ids.astype(np.int32), np.tile(owner, 1 + len(BEGINNINGS))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        for part in text_slices(batch.column("text")):
            ids, owner = _features(part, hasher)
            keys = np.unique(owner.astype(np.int64) * N_FEATURES + ids)
            offsets = np.searchsorted(keys, np.arange(len(part) + 1) * N_FEATURES)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array((keys % N_FEATURES).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("positive").slice(part.first, len(part)), lists], ["positive", "features"])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, part: TextSlice, hasher: SpanHasher) -> np.ndarray:
        ids, owner = _features(part, hasher)
        told = np.flatnonzero(self.weights[ids])
        ids, owner = ids[told], owner[told]
        _, again = repeated(ids.astype(np.uint64), owner)
        sums = np.bincount(owner[~again], self.weights[ids[~again]], minlength=len(part)) + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit_positive_unlabelled(features: list[np.ndarray], positive: np.ndarray, prior: float,
                            steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Logistic weights of least non-negative positive-unlabelled risk, by Adam over all examples.

    Without positive examples nothing can be told apart: every score is then near 0.
    """
    weights = np.zeros(N_FEATURES)
    if not positive.any() or positive.all():
        return ToxicityModel(weights, -30.0)
    lengths = np.array([len(f) for f in features])
    flat, owner = np.concatenate(features), np.repeat(np.arange(len(features)), lengths)
    n_pos, n_unl = int(positive.sum()), int((~positive).sum())
    support = np.bincount(flat[positive[owner]], minlength=N_FEATURES)
    elsewhere = np.bincount(flat[~positive[owner]], minlength=N_FEATURES)
    kept = (support >= LEAST_SUPPORT) & ((support - np.sqrt(support)) / n_pos >= LEAST_LIFT * (elsewhere + 1) / (n_unl + 1))
    owner, flat = owner[kept[flat]], flat[kept[flat]]
    used, column = np.unique(flat, return_inverse=True)
    theta = np.zeros(len(used) + 1)  # the last one is the bias
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(owner, theta[column], minlength=len(features)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        negative_risk = as_negative[~positive].mean() - prior * as_negative[positive].mean()
        of_negative = np.where(positive, -prior * p / n_pos, p / n_unl)
        if negative_risk < 0:
            slope = -of_negative  # step back from fitting the unlabelled text too closely
        else:
            slope = of_negative + np.where(positive, prior * (p - 1) / n_pos, 0)
        grad = np.append(np.bincount(column, slope[owner], minlength=len(used)), slope.sum())
        grad[:-1] += decay * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights[used] = np.where(np.abs(theta[:-1]) < 0.02, 0, theta[:-1])
    return ToxicityModel(weights, float(theta[-1]))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id, never takes part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE,
          max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fits the classifier to the learning part of the documents.

    Positives are documents that ``labels`` marks toxic; unlabelled ones are drawn
    from all documents.  The class prior is the toxic share among the labelled ones
    and one more that isn't toxic, so it stays below 1.
    Labels without an id or a verdict are left out.
    """
    told = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    prior = told.agg(F.count_if(F.col("toxic") == 1) / (F.count(F.lit(1)) + 1)).first()[0]
    order = F.xxhash64(F.lit(17), "doc_id")
    positive = told.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(max_positive)
    unlabelled = documents.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id").orderBy(order).limit(max_unlabelled)
    # At most max_positive + max_unlabelled ids, so the broadcast is bounded.
    chosen = positive.withColumn("positive", F.lit(True)).union(unlabelled.distinct().withColumn("positive", F.lit(False)))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")
    rows = sample.mapInArrow(_feature_batches, "positive boolean, features array<int>").toArrow()
    features = [np.asarray(x.values) for x in rows["features"]]
    return fit_positive_unlabelled(features, np.array(rows["positive"].to_pylist(), dtype=bool), prior)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with a ``toxicity`` between 0 and 1 from their whole texts.

    Null and empty texts have the score of a text without any telling word.
    """
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for column in texts:
            yield pa.array(np.concatenate([model.scores(part, hasher) for part in text_slices(column)] or [np.zeros(0)]), pa.float64())

    scores.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return documents.withColumn("toxicity", F.arrow_udf(scores, "double")("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
