import hashlib
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from loglift.llm import quality_classifier, vector_codes
from loglift.llm.hard_negatives import Mining, mine_hard_negatives
from loglift.llm.words import SpanHasher

VECTORS = "vec_id long, embedding array<float>, label int"


def odd_vectors(seed, n, width, spread=1.0):
    """Random vectors with ties, exact copies, and rows that can't take part."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, spread)]) for _ in range(width)], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, list(rows[i][1]), rows[i][2]) for i in range(0, n, 5)]
    broken = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), []]
    return rows + [(10_000 + i, v, 1) for i, v in enumerate(broken)]


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


def integers(vector):
    return np.floor(np.asarray(vector, dtype=np.float32).astype(float) * 256).astype(np.int64)


def brute_hard_negatives(rows, is_anchor, mining):
    rows = [(i, integers(v), label) for i, v, label in usable(rows) if label is not None]
    out = set()
    for a, va, la in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-int(va @ v), i, label == la) for i, v, label in rows if i != a)
        for ps, p, _ in [s for s in scored if s[2]][: mining.positives]:
            window = [(i, -ns) for ns, i, same in scored if not same
                      and mining.least_percent * -ps <= 100 * -ns <= mining.most_percent * -ps]
            out |= {(a, p, rank, i, -ps, s) for rank, (i, s) in enumerate(window[: mining.negatives], 1)}
    return out


@pytest.mark.parametrize("block", [7, 1 << 14])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr("loglift.llm.hard_negatives.ROWS_PER_BLOCK", block)
    monkeypatch.setattr("loglift.llm.hard_negatives.ANCHORS_PER_BLOCK", 3)
    rows = odd_vectors(3, 60, 6) + [(500, [0.1] * 6, None)]
    mining = Mining(positives=3, negatives=4)
    vectors = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit("clashing name"))
    found = mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0, mining)
    expected = brute_hard_negatives(rows, lambda i: i % 4 == 0, mining)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 100


def test_hard_negatives_of_repeated_rows_and_of_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.5, 0.0], 2)]
    once = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in once] == [(1, 2, 1, 3, 65536, 32768)]
    assert mine_hard_negatives(spark.createDataFrame(rows * 3, VECTORS), F.col("vec_id") == 1).collect() == once
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 1).count() == 0


def test_zero_scores_fill_the_window_of_a_zero_positive(spark):
    rows = [(1, [1.0, 0.0], 1), (9, [0.0, 1.0], 1), (3, [0.0, 2.0], 2)]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 9, 1, 3, 0, 0)]


def brute_codes(rows, n_parts, n_entries, rounds):
    rows = sorted(usable(rows), key=lambda r: r[0])
    x = np.stack([integers(v) for _, v, _ in rows]).reshape(len(rows), n_parts, -1)
    books = x[:n_entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        squared = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        codes = squared.argmin(axis=2)
        if k < rounds:
            for p in range(n_parts):
                for j in set(codes[:, p]):
                    books[p, j] = x[codes[:, p] == j, p].sum(axis=0) // (codes[:, p] == j).sum()
    return {r[0]: (bytes(c.tolist()).hex(), int(e)) for r, c, e in zip(rows, codes, squared.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("n,n_entries,rounds,first_near", [(300, 16, 5, 4), (300, 16, 4, 12), (4, 16, 3, 4), (200, 3, 6, 2)])
def test_vector_codes_equal_a_full_search(spark, monkeypatch, n, n_entries, rounds, first_near):
    monkeypatch.setattr(vector_codes, "FIRST_NEAR", first_near)
    monkeypatch.setattr(vector_codes, "ROWS_AT_ONCE", 64)
    rows = odd_vectors(n, n, 8, spread=0.3)
    codes, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS), 4, n_entries, rounds)
    expected, expected_books = brute_codes(rows, 4, n_entries, rounds)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert books.entries.tolist() == expected_books.tolist()
    assert books.checksum() == hashlib.sha256(",".join(str(i) for i in expected_books.flatten()).encode()).hexdigest()


def test_bounds_spare_most_searches_once_entries_settle():
    rng = np.random.default_rng(1)
    centres = rng.integers(-2000, 2000, (16, 4))
    vectors = centres[rng.integers(0, 16, 3000)] + rng.integers(-20, 20, (3000, 4))
    books = vector_codes.Codebooks(centres[None])
    state, _ = vector_codes.assign(vectors, books, 4)
    shifted = vector_codes.Codebooks(books.entries + 3)
    later, least = vector_codes.assign(vectors, shifted, 4, state, np.full((1, 16), 6.0))
    assert (later.tested == 0).mean() > 0.9
    assert least[:, 0].tolist() == ((vectors[:, None] - shifted.entries[0][None]) ** 2).sum(axis=2).min(axis=1).tolist()


def test_number_of_kept_entries_follows_the_tested_bounds():
    tests = np.zeros(256, np.int64)
    tests[:5] = [50, 45, 5, 0, 0]
    assert vector_codes.next_near(tests, 4) == 2
    tests[4] = 100
    assert vector_codes.next_near(tests, 4) == 8


def test_codes_of_no_vectors_and_errors_of_labels(spark, table_dir):
    folder = table_dir("embeddings", [(1, [None] * 16, 1)], VECTORS)
    assert vector_codes.embedding_codes(spark, folder).count() == 0


def test_label_errors_add_up_with_nulls_together(spark, table_dir):
    rng = random.Random(2)
    rows = [(i, [rng.random() for _ in range(16)], rng.choice([None, 1, 2])) for i in range(90)]
    found = vector_codes.embedding_codes(spark, table_dir("embeddings", rows, VECTORS)).collect()
    label = {r[0]: r[2] for r in rows}
    sums = {k: sum(r["error"] for r in found if label[r["vec_id"]] == k) for k in (None, 1, 2)}
    assert len(found) == 90 and all(r["label_error"] == sums[label[r["vec_id"]]] for r in found)


def test_quality_scores_tell_held_out_documents_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = quality_classifier.document_quality_scores(spark, folder).toPandas()
    rows = duckdb.sql(f"""SELECT quality, predicted, count(*) FROM scored JOIN '{folder}/labels.parquet' USING (doc_id)
                          WHERE held_out GROUP BY ALL""").fetchall()
    found = {(q, p): n for q, p, n in rows}
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert found.get((1, 1), 0) >= 0.98 * (found.get((1, 0), 0) + found[1, 1])
    assert found[0, 0] >= 0.9 * (found[0, 0] + found.get((0, 1), 0))


def test_quality_of_odd_texts_and_without_labels(spark):
    # Made-up texts: good ones are plain, bad ones shout.
    good = [(i, f"the quiet river runs past house {i} and on to the sea") for i in range(200)]
    bad = [(1000 + i, f"BUY NOW!!! only {i} LEFT!!! CLICK HERE!!!") for i in range(200)]
    odd = [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "WIN BIG!!! " * 50_000), (5004, "a slow boat on the lake " * 20_000)]
    documents = spark.createDataFrame(good + bad + odd + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_classifier.train(documents, labels)
    score = quality_classifier.quality_score(F.col("text"), model)
    rows = documents.select("doc_id", score.alias("s")).collect()
    found = {r["doc_id"]: r["s"] for r in rows}
    assert len(rows) == 410 and found[5000] == found[5001] == found[5002]
    assert found[5003] < 0.1 and found[5004] > 0.9
    untaught = quality_classifier.train(documents, labels.limit(0))
    assert {r["s"] for r in documents.select(quality_classifier.quality_score(F.col("text"), untaught).alias("s")).collect()} == {0.5}


def test_a_score_is_the_sparse_dot_product_of_weights_and_shares():
    text = "One two  two THREE!\nfour"
    import pyarrow as pa
    from loglift.llm.words import text_slices
    hasher, rng = SpanHasher(fold_case=False), np.random.default_rng(0)
    model = quality_classifier.QualityModel(rng.normal(size=1 << quality_classifier.FEATURE_BITS), 0.2)
    parts = list(text_slices(pa.array(["noise before", text, "after"])))
    kinds, offsets = quality_classifier.word_features(parts[0], hasher)
    ids = np.concatenate([k[offsets[1]: offsets[2]] for k in kinds])
    alone, _ = quality_classifier.word_features(next(text_slices(pa.array([text]))), hasher)
    assert ids.tolist() == np.concatenate(alone).tolist() and len(ids) == 4 * 5
    expected = 1 / (1 + np.exp(-(model.weights[ids].sum() / 5 + 0.2)))
    assert abs(model.scores(parts[0], hasher)[1] - expected) < 1e-9
