import re

import pytest
from pyspark.sql import functions as F

from loglift.llm import fingerprints, jaccard_join, line_dedup, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, nth string, row_hash string"


def made_up_documents():
    """Texts made up for the test: copies, near copies, short, empty and odd ones."""
    base = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(base[:-3])), (4, " ".join(["x", *base[:-3]])), (5, None), (6, ""),
            (7, " \t\n"), (8, "one two"), (9, "One  two"), (10, "one two three"), (11, "a b c d e f g h"), (12, "a b c d e f g"), (13, " ".join(base[30:])),
            (14, " ".join(f"v{i}" for i in range(20000))), (14, " ".join(f"v{i}" for i in range(20000))), (None, "one two"), (None, None)]
    family = [f"f{i}" for i in range(100)]
    rows += [(100 + k, " ".join([*family[:k], f"edit{k}", *family[k + 1:]])) for k in range(40)]
    return [(i, t, f"s{n % 7}" if n % 5 else None, "kept", "as is") for n, (i, t) in enumerate(rows)]


def expected_groups(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], len(sets[i]), names[group[i]]) for i in range(len(rows))), key=str)


def test_groups_match_brute_force(spark):
    rows = made_up_documents()
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == expected_groups(rows)


def test_short_texts_link_only_when_similar(spark, monkeypatch):
    # Families made up for the test: the six of a family differ in their last word and are not similar.
    rows = [(10 * f + k, f"a{f} b{f} c{f} d{f} e{f} f{f} g{f} last{k}", "s", "x", "y") for f in range(5) for k in range(6)]
    rows += [(900 + k, " ".join(f"h{i}" for i in range(7 + k)), "s", "x", "y") for k in range(5)]
    chosen, best = [], jaccard_join._best_boundary
    monkeypatch.setattr(jaccard_join, "_best_boundary", lambda *found: chosen.append(best(*found)) or chosen[-1])
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == expected_groups(rows)
    assert chosen[0] >= 4


def passage_texts(n, own=90, shared=110):
    """Texts made up for the test: unrelated but for a passage that all quote."""
    passage = " ".join(f"p{i}" for i in range(shared))
    return [" ".join(f"t{k}x{i}" for i in range(own)) + " " + passage for k in range(n)]


def test_families_of_many_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)
    monkeypatch.setattr(jaccard_join, "FEW_BLOCKS", 2)
    texts = passage_texts(60)
    texts += [t.replace(f"t{k}x3 ", "edited ") for k, t in enumerate(texts[:20])]
    base = [f"f{i}" for i in range(200)]
    texts += [" ".join([*base[:2 * k], f"edit{k}", *base[2 * k + 1:]]) for k in range(60)]
    # Each of a chain is similar to the next one only; its middle is far from most.
    chain = [f"c{i}" for i in range(900)]
    texts += [" ".join(chain[12 * k: 12 * k + 160]) for k in range(50)]
    # Shortened copies: some are similar to the whole text, some only to each other.
    texts += [" ".join(base[:120 + k]) for k in range(50)]
    rows = [(i, t, "s", "x", "y") for i, t in enumerate(texts)]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == expected_groups(rows)


def test_texts_that_share_a_passage_are_not_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 20)
    monkeypatch.setattr(jaccard_join, "FEW_BLOCKS", 2)
    families, met, still_meeting = [], [], jaccard_join._still_meeting
    family_links = jaccard_join._family_links
    monkeypatch.setattr(jaccard_join, "_family_links", lambda members, full: families.append(members.count()) or family_links(members, full))
    monkeypatch.setattr(jaccard_join, "_still_meeting", lambda *found: met.append(still_meeting(*found)) or met[-1])
    rows = [(i, t, "s", "x", "y") for i, t in enumerate(passage_texts(400))]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert got.where("component_id != doc_id").count() == 0
    assert families[0] > 300 and met[0].count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 8, 10, 14, 5, 6, 7} <= set(ids) and ids.count(14) == 1 and not {2, 3, 9} & set(ids)
    assert {r.nth for r in kept.collect()} == {"kept"}


@pytest.mark.parametrize("job", [
    jaccard_join.near_duplicate_groups, jaccard_join.without_near_duplicates, source_mixing.mix_sources, source_mixing.mixed_documents,
    fingerprints.with_next, lambda d: line_dedup.remove_boilerplate(d, line_dedup.boilerplate_lines(d))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sources_reach_their_targets(spark):
    rows = [(i, " ".join(["word"] * (1 + i % 9)), f"s{i % 4}", "x", "y") for i in range(2000)] + made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in mixed if r.doc_id is not None) == sorted((r[0], len(WORD.findall(r[1] or ""))) for r in rows if r[0] is not None)
    total = sum(r.size for r in mixed)
    by_source = {r.source: r.target for r in mixed}
    assert abs(sum(by_source.values()) - 1.5 * total) < 1e-6 * total
    for source, target in by_source.items():
        own = [r for r in mixed if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
        assert max(r.copies for r in own) <= 2
    assert sorted(map(str, mixed)) == sorted(map(str, source_mixing.mix_sources(docs.repartition(5)).collect()))
    again = source_mixing.mixed_documents(docs)
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in mixed)


def test_better_documents_come_earlier(spark):
    docs = spark.createDataFrame([(i, ("word " if i % 2 else "1 2 3 4 ") + f"{i}", "s1" if i < 4000 else "s2", "", "") for i in range(4100)], SCHEMA)
    taken = source_mixing.mix_sources(docs, share=0.5, weights=(1, 1)).where("source = 's1' AND copies > 0")
    counts = dict(taken.groupBy((F.col("doc_id") % 2).alias("good")).count().collect())
    assert counts[1] > 1.5 * counts[0]


def test_widespread_lines_go_and_copies_stay_whole(spark):
    own = "an own line that is long enough to outweigh the rest of it"
    rows = [(i, f"{own} {i}\n All rights reserved \nlocal {i % 3}", f"s{i % 6}", "a", "b") for i in range(30)]
    rows += [(100 + i, "a copied text\nof two lines", f"s{i}", "a", "b") for i in range(6)] + [(200, None, None, "a", "b"), (201, "", "s1", "a", "b"), (0, rows[0][1], "s0", "a", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = line_dedup.remove_boilerplate(docs, line_dedup.boilerplate_lines(docs))
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.count() == len(rows) and cleaned.columns == [*docs.columns, "removed_lines"]
    assert texts[3] == f"{own} 3\nlocal 0" and texts[0] == f"{own} 0\nlocal 0"
    assert texts[101] == "a copied text\nof two lines" and texts[200] is None and texts[201] == ""


def test_boilerplate_goes_whatever_its_share(spark):
    licence = "a long licence text that many sites carry " * 5  # made up for the test
    docs = spark.createDataFrame([(i, f"own {i}\n{licence}\n\n{licence}", f"s{i}", "a", "b") for i in range(6)] + [(9, f"\n{licence}\n ", "s9", "a", "b")], SCHEMA)
    cleaned = line_dedup.remove_boilerplate(docs, line_dedup.boilerplate_lines(docs)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in cleaned} == {i: (f"own {i}\n", 2) for i in range(6)} | {9: (f"\n{licence}\n ", 0)}


def test_all_fingerprints_within_the_radius_are_found(spark):
    import random

    random.seed(3)
    values = [random.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in random.sample(range(64), k % 6)) for k, v in enumerate(values * 3)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in signed + signed[:5] + [None]], "bits long"))
    assert expected and {tuple(r) for r in found.collect()} == expected
    named = [(7 * k % 101, v) for k, v in enumerate(signed + signed[:5])] + [(None, signed[0]), (3, None)]
    first = {v: min(i for i, w in named if i is not None and w is not None and ((v ^ w) & (2**64 - 1)).bit_count() <= 3) for v in signed}
    assert dict(map(tuple, fingerprints.first_near(spark.createDataFrame(named, "doc_id long, bits long")).collect())) == first


def test_next_documents_and_likeness(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    order = sorted((r for r in rows if r[0] is not None and r[0] != 14), key=lambda r: -r[0])
    following = {a[0]: b[1] for a, b in zip(order, order[1:]) if a[0] - b[0] < 2}
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(docs).where("NOT copied").collect()}
    assert following and all(got[k] == v for k, v in following.items())
    prints = {r.doc_id: r.bits for r in fingerprints.fingerprint_texts(docs.where("doc_id IN (1, 2, 3, 6, 11)").select("doc_id", "text")).collect()}
    assert prints[1] == prints[2] and prints[6] == 0
    def like(a, b):
        return 64 - ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count()
    assert like(1, 3) > like(1, 11)


def test_cleaned_texts_are_returned(spark, tmp_path):
    rows = [(i, f"own {i}\nAll rights reserved", f"s{i}", "a", "b") for i in range(6)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = line_dedup.documents_without_boilerplate(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(i, 1, f"own {i}") for i in range(6)]
