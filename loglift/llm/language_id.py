"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams.

Document frequencies are counted over all learning documents; the weights are
trained on a bounded sample of them with the follow-the-regularised-leader rule
(FTRL-proximal) and elastic-net penalties, and a temperature that makes the scores
honest probabilities is fitted on a part of the sample kept aside.  Term
frequencies are shares of a text's n-grams, so a score is one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglift.llm.words import TextSlice, text_slices

N_FEATURES = 1 << 15
ORDERS = (1, 2, 3)
#: Most documents of each language that train the weights, chosen by a hash of their ids.  Up to
#: 1000, Spark cuts the ranking off in every task, so no task ranks a whole language.
MAX_PER_LANGUAGE = 1000
UNKNOWN = "und"


def _ngrams(part: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hashed character n-grams of the slice and the first one of each text.

    The case of A-Z is ignored.  N-grams don't cross from one text to the next.
    """
    chars = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
    codes = np.where((chars >= 65) & (chars <= 90), chars + 32, chars).astype(np.uint32) + np.uint32(1)
    value = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(ORDERS) + 1):
        if len(codes) < n:
            break
        value = value[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        if n not in ORDERS:
            continue
        counts = np.maximum(np.diff(begins) - n + 1, 0)
        first = np.concatenate([[0], np.cumsum(counts)])
        inside = np.ones(len(value), dtype=bool)
        for edge in range(1, n):  # the last n - 1 places of each text have no full n-gram
            at = begins[1:] - edge
            inside[at[(at >= begins[:-1]) & (at < len(value))]] = False
        hashed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        yield (hashed[inside] >> np.uint32(17)).astype(np.int32), first


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per feature that the partition holds: the number of its documents with it."""
    found, documents = np.zeros(N_FEATURES + 1, dtype=np.int64), 0
    for batch in batches:
        for part in text_slices(batch.column("text")):
            seen = np.zeros((len(part), N_FEATURES), dtype=bool) if len(part) <= 64 else None
            grams = list(_ngrams(part))
            for i in range(len(part)):
                here = seen[i] if seen is not None else np.zeros(N_FEATURES, dtype=bool)
                for ids, first in grams:
                    here[ids[first[i]: first[i + 1]]] = True
                found[:-1] += here
            documents += len(part)
    found[-1] = documents
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(found[at])], ["feature", "documents"])


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            grams, ids, shares = list(_ngrams(part)), [], []
            for i in range(len(part)):
                all_ids = np.concatenate([g[first[i]: first[i + 1]] for g, first in grams] or [np.zeros(0, np.int32)])
                found, counts = np.unique(all_ids, return_counts=True)
                ids.append(found)
                shares.append(counts / max(len(all_ids), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(part.first, len(part)), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float64()))], ["lang", "ids", "shares"])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray       # of features and, last, the bias, by language; idf and temperature included

    def predict(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, as a position in ``languages``, and its probability."""
        sums, total = np.zeros((len(part), len(self.languages))), np.zeros(len(part))
        for ids, first in _ngrams(part):
            total += np.diff(first)
            for k in range(len(self.languages)):
                sums[:, k] += np.diff(np.concatenate([[0], np.cumsum(self.weights[ids, k])])[first])
        logits = sums / np.maximum(total, 1)[:, None] + self.weights[-1]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits.argmax(axis=1), p.max(axis=1) / p.sum(axis=1)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, n_classes: int, epochs: int = 3,
             batch: int = 32, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights by FTRL-proximal steps over small batches; the last row is the bias."""
    z, n = np.zeros((N_FEATURES + 1, n_classes)), np.zeros((N_FEATURES + 1, n_classes))

    def current(at):
        weights = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0, weights)

    random = np.random.default_rng(7)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start: start + batch]
            flat = np.concatenate([np.append(rows[i][0], N_FEATURES) for i in chosen])
            values = np.concatenate([np.append(rows[i][1], 1.0) for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) + 1 for i in chosen])
            used, column = np.unique(flat, return_inverse=True)
            weights = current(used)
            logits = np.stack([np.bincount(owner, weights[column, k] * values, minlength=len(chosen)) for k in range(n_classes)], axis=1)
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(chosen)), target[chosen]] -= 1
            grad = np.stack([np.bincount(column, p[owner, k] * values, minlength=len(used)) for k in range(n_classes)], axis=1)
            sigma = (np.sqrt(n[used] + grad**2) - np.sqrt(n[used])) / alpha
            z[used] += grad - sigma * weights
            n[used] += grad**2
    return current(np.arange(N_FEATURES + 1))


def fit_temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The divisor of the logits that makes the kept-aside labels likeliest."""
    def loss(t):
        scaled = logits / t
        top = scaled.max(axis=1)
        return (np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(len(target)), target]).mean()

    return min(np.geomspace(0.05, 20, 80), key=loss) if len(target) else 1.0


def learnable(doc_id: Column) -> Column:
    """Two thirds of the documents, by a checksum of their id, take part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def train(documents: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Fits the classifier to the learning documents that have a text and a language.

    Without any, the model knows no language and predicts ``und``.
    """
    known = documents.where(learnable(F.col("doc_id")) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = known.select("text").mapInArrow(_document_frequencies, "feature int, documents long")
    counts = counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()  # one row per feature at most
    frequency = np.zeros(N_FEATURES + 1)
    frequency[counts["feature"].to_numpy()] = counts["documents"].to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    by_hash = W.partitionBy("lang").orderBy(F.xxhash64(F.lit(23), "doc_id"))
    chosen = (known.select("doc_id", "lang").withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= max_per_language).select("doc_id").distinct())
    # At most max_per_language ids of each language, so the broadcast is bounded.
    rows = (known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
            .mapInArrow(_sample_batches, "lang string, ids array<int>, shares array<double>").toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((N_FEATURES + 1, 0)))
    target = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    vectors = [(i := np.asarray(a.values), np.asarray(b.values) * idf[i] * 10) for a, b in zip(rows["ids"], rows["shares"])]
    aside = np.arange(len(vectors)) % 5 == 0
    weights = fit_ftrl([v for v, x in zip(vectors, aside) if not x], target[~aside], len(languages))
    logits = np.array([v @ weights[i] + weights[-1] for (i, v), x in zip(vectors, aside) if x]).reshape(-1, len(languages))
    weights[:-1] *= idf[:, None] * 10
    return LanguageModel(languages, weights / fit_temperature(logits, target[aside]))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred`` and its probability ``lang_score``, from their whole texts.

    A null text and one without any letter are ``und`` with a score of 0.
    """
    names = pa.array([*model.languages, UNKNOWN])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            found = [model.predict(part) if model.languages else (np.zeros(len(part), int), np.zeros(len(part)))
                     for part in text_slices(batch.column("text"))]
            best, sure = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
            letters = np.asarray(batch.column("has_letter").to_numpy(zero_copy_only=False), dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["has_letter"]).columns, names.take(pa.array(np.where(letters, best, len(model.languages)))),
                 pa.array(np.where(letters, sure, 0.0))],
                [*batch.drop_columns(["has_letter"]).schema.names, "lang_pred", "lang_score"])

    plain = documents.drop("lang_pred", "lang_score", "has_letter")
    schema = type(plain.schema)([*plain.schema.fields]).add("lang_pred", "string").add("lang_score", "double")
    return plain.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(batches, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(documents.select("doc_id", "text", "lang"))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (~learnable(F.col("doc_id")) & F.col("doc_id").isNotNull()).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
