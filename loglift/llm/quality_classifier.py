"""Quality scores of texts: logistic regression on hashed word n-grams, trained with
follow-the-regularised-leader updates (FTRL-proximal, McMahan et al., 2013).

A text's features are its words and word pairs, once as written and once as shapes,
in which letters of one case and repeated signs shrink to one character
(``Hello!!!`` has the shape ``Aa!``), so words never seen in training tell something
too.  A feature's value is its number of occurrences a word, so long and short texts
compare, and a score is one sparse dot product over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.words import SpanHasher, TextSlice, Words, find_words, mix, text_slices

FEATURE_BITS = 18
#: Most labelled documents that train the weights, chosen by a hash of their ids.
MAX_LABELLED = 8000
#: Texts scored at or above this are kept.
THRESHOLD = 0.3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"): ord("z") + 1] = ord("a")
_SHAPE[ord("A"): ord("Z") + 1] = ord("A")
_SHAPE[ord("0"): ord("9") + 1] = ord("0")
_SHAPE[0x80:] = ord("a")  # all bytes of other scripts count as small letters


def _shape_hashes(part: TextSlice, words: Words, hasher: SpanHasher) -> np.ndarray:
    shape = _SHAPE[part.data]
    kept = np.ones(len(shape), dtype=bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[words.starts] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    return hasher(shape[kept], place[words.starts], place[words.ends])


def word_features(part: TextSlice, hasher: SpanHasher) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature ids by kind (words, word pairs, shapes, shape pairs), one for each word of
    the slice, and the first word of each text.  A text's last word pairs with its end.
    Words that follow themselves all have the same shape pair."""
    words, kinds = find_words(part), []
    last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    written, shapes = hasher(part.data, words.starts, words.ends), _shape_hashes(part, words, hasher)
    twice = np.flatnonzero(written[1:] == written[:-1])
    for hashes in (written, shapes):
        following = np.append(hashes[1:], np.uint64(0))[: len(hashes)]
        if hashes is shapes:
            following[twice] = np.uint64(1) - hashes[twice] * np.uint64(3)  # one pair for any word said twice
        following[last] = 0
        for kind in (hashes, hashes * np.uint64(3) + following):
            kinds.append((mix(kind + np.uint64(len(kinds))) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    return kinds, words.offsets


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, part: TextSlice, hasher: SpanHasher) -> np.ndarray:
        kinds, offsets = word_features(part, hasher)
        told = np.zeros(offsets[-1] + 1)
        for ids in kinds:
            told[1:] += self.weights[ids]
        sums = np.diff(np.cumsum(told)[offsets]) / np.maximum(np.diff(offsets), 1)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def fit_ftrl(ids: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, epochs: int = 5, batch: int = 16,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 2e-3, l2: float = 1e-3) -> QualityModel:
    """Weights after FTRL-proximal steps over small batches, in an order that a fixed seed gives.

    Without examples every score is 0.5; with one class alone, scores lean to that class.
    """
    size = (1 << FEATURE_BITS) + 1  # the last one is the bias
    z, n = np.zeros(size), np.zeros(size)

    def current(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    random = np.random.default_rng(5)
    for _ in range(epochs):
        order = random.permutation(len(ids))
        for start in range(0, len(order), batch):
            chosen = order[start: start + batch]
            owner = np.repeat(np.arange(len(chosen)), [len(ids[i]) + 1 for i in chosen])
            value = np.concatenate([np.append(values[i], 1.0) for i in chosen])
            used, column = np.unique(np.concatenate([np.append(ids[i], size - 1) for i in chosen]), return_inverse=True)
            weights = current(used)
            p = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[column] * value), -30, 30)))
            slope = np.bincount(column, (p - good[chosen])[owner] * value)
            sigma = (np.sqrt(n[used] + slope**2) - np.sqrt(n[used])) / alpha
            z[used] += slope - sigma * weights
            n[used] += slope**2
    weights = current(np.arange(size))
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def _example_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher(fold_case=False)
    for batch in batches:
        for part in text_slices(batch.column("text")):
            kinds, offsets = word_features(part, hasher)
            ids, values = [], []
            for at, to in zip(offsets[:-1], offsets[1:]):
                found, counts = np.unique(np.concatenate([k[at:to] for k in kinds]), return_counts=True)
                ids.append(found)
                values.append((counts / max(to - at, 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").slice(part.first, len(part)), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float32()))], ["quality", "ids", "counts"])


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, never takes part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fits the classifier to labelled documents of the learning part.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good).  Labels without an id or a
    verdict are left out; of several for one id, the lowest verdict counts.
    """
    told = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = (told.groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64(F.lit(29), "doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled rows of two numbers, so the broadcast is bounded.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_example_batches, "quality int, ids array<int>, counts array<float>").toArrow())
    ids, values = ([np.asarray(x.values) for x in rows[name]] for name in ("ids", "counts"))
    return fit_ftrl(ids, values, (rows["quality"].to_numpy() == 1).astype(float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Likelihood from 0 to 1 that a text is good, from all of it.

    Null and empty texts score as texts without any telling word.
    """
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher(fold_case=False)
        for column in texts:
            yield pa.array(np.concatenate([model.scores(part, hasher) for part in text_slices(column)] or [np.zeros(0)]), pa.float64())

    scores.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = documents.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
