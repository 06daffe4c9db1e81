"""The corpus pipeline on made-up documents with planted toxic texts, shared lines and copies."""

import numpy as np

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("mor", "tel", "ran", "sil", "dov", "kar", "pen", "lus") for b in ("a", "en", "ith", "os", "um", "ery", "ock", "ina")]
SHARED = "Subscribe to our newsletter for more"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(WORDS, 40)), "en", f"site{i % 7}") for i in range(1500)]
    toxic = set(range(0, 1500, 6))  # "grobnik" and "vilefart" are made-up insults
    rows = [(i, f"{t} grobnik vilefart" if i in toxic else t, lang, site) for i, t, lang, site in rows]
    shared = {i for i in range(1, 1500, 50) if i not in toxic}
    rows = [(i, f"{t}\n{SHARED}" if i in shared else t, lang, site) for i, t, lang, site in rows]
    copies = [(2000 + k, "so " + rows[1 + 6 * k][1], "en", "site1") for k in range(20)]
    odd = [(3000, None, None, None), (3001, "", "en", "site2")]
    documents = spark.createDataFrame(rows + copies + odd, "doc_id long, text string, lang string, source string")
    documents.selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(1500) if i % 2 == 0 or i % 5 == 0], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").columns == docs.columns
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {r[0] for r in rows + copies + odd} - toxic
    assert set(kept["toxicity"]) == clean
    assert set(kept["line_dedup"]) == clean and not any(SHARED in (t or "") for t in kept["line_dedup"].values())
    assert set(kept["ngram_jaccard_join"]) == clean - {r[0] for r in copies}

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} <= set(kept["ngram_jaccard_join"]) and len(result) > 1000
    assert all(r.restored and r.n_pieces == len(r.piece_ids) for r in result)
