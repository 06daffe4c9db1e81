"""Near-duplicate documents by an exact n-gram Jaccard join.

Two documents link when the Jaccard similarity of their word shingle sets reaches
``SIMILARITY``; the result names the connected group of each document.  The join is
size-aware, after "Overlap Set Similarity Joins with Theoretical Guarantees"
(Deng, Tao and Li, 2018):

* Small sets enumerate their subsets of the size that sets of two given sizes must
  share to be similar.  A common subset makes a set of the smaller size similar to all
  others that have it, so they all link to that one, without a check.  Two sets of the
  larger size may share too little, and do not link.
* Large sets meet in inverted lists, and their similarity is computed.

The boundary is where enumerating would cost more than scanning.

What keeps the lists short: equal sets are one set.  Each set enters the lists with a
quarter of its shingles and some more, the first by hash.  Most sets share too few of
those with any other to have a partner, and are done.  The others are listed under
their rarest shingles only.  Long lists come from families of copies, or of texts that
quote the same passage; their pairs are never written out.  A family is cut in blocks, and
pairs of blocks are compared as matrices, which return at most one link per set.  In
families of many blocks each is compared with the first one only.  That links most
copies.  All are listed once more, now under the shingles that are rarest in their
family, where texts that only share a passage no longer meet.  Of those that do, the sets
of the largest linked group are not compared with each other.  So the work grows with a family, and with its square only for sets that are alike
in rare shingles too and yet not linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglift.llm.words import SpanHasher, find_words, mix, shingles, text_slices
from loglift.operators.components import connected_components
from loglift.sinks.tables import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.75       # the formulas below are for three quarters
#: Sets above this size never enumerate subsets.
MOST_SMALL = 12
#: Lists up to this length are written out as pairs.
SHORT_LIST = 16
#: Sets and shingles of a block, on average.
BLOCK_SETS, BLOCK_SHINGLES = 768, 1 << 18
#: Families up to so many blocks compare all pairs of them; sending each set so often costs less than listing it again.
FEW_BLOCKS = 8


def _needed(n):
    """How many shingles a set of ``n`` shares with any similar one, at least."""
    return (3 * n + 3) // 4


def _meetings(n):
    """Shingles listed beyond the quarter that a partner may lack: similar sets have so many listed ones in common."""
    return min(_needed(n), max(48, n // 12))


def _sets(part, hasher: SpanHasher) -> Iterator[np.ndarray]:
    words = find_words(part)
    hashed, first = shingles(hasher(part.data, words.starts, words.ends), words.offsets, SHINGLE_WORDS)
    signed = hashed.view(np.int64)
    for i in range(len(part)):
        values = np.sort(signed[first[i]: first[i + 1]])
        yield values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _set_hash(values: np.ndarray) -> int:
    return int(mix(np.array([mix(values.view(np.uint64)).sum(dtype=np.uint64) + np.uint64(len(values))])).view(np.int64)[0])


def _summary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sets = [(len(s), _set_hash(s)) for s in _sets(part, hasher)]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["text"]).slice(part.first, len(part)).columns, pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([h for _, h in sets], pa.int64())], ["doc_id", "row_hash", "n_shingles", "set"])


def _listing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sets = [s for s in _sets(part, hasher) if len(s)]
            listed = [s[: len(s) - _needed(len(s)) + _meetings(len(s))] for s in sets]
            names = np.repeat(np.array([_set_hash(s) for s in sets], dtype=np.int64), [len(x) for x in listed])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *listed])), pa.array(names)], ["shingle", "set"])


def _full_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sets = list(_sets(part, hasher))
            yield pa.RecordBatch.from_arrays([pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             ["set", "shingles"])


def _partner_sizes(n: int, boundary: int) -> Iterator[tuple[int, int, int]]:
    """Smaller and larger size of each pair of small sets that ``n`` can be in, and the overlap it needs."""
    for m in range(_needed(n), min(boundary, 4 * n // 3) + 1):
        yield min(n, m), max(n, m), -(-3 * (n + m) // 7)


def _subset_batches(boundary: int):
    """Keys of all subsets that a similar small set could share; ``hub`` repeats sets of the key's smaller size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, hubs = [], [], []
            for name, n, shared in zip(*(batch.column(c).to_pylist() for c in ("set", "n_shingles", "shared"))):
                for small, large, overlap in _partner_sizes(n, boundary):
                    for subset in combinations(sorted(shared), overlap):
                        keys.append(_set_hash(np.array([small, large, *subset], dtype=np.int64)))
                        names.append(name)
                        hubs.append(name if n == small else None)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(names, pa.int64()), pa.array(hubs, pa.int64())],
                                             ["subset", "set", "hub"])
    return run


def _lists_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and sizes of the sets of a table, and the shingles of all."""
    lists = table.column("shingles").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return table.column("set").to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64), lists.flatten().to_numpy()


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links each set of a pair of blocks to the first one it is connected with, by similar sets among them."""
    names, sizes, values = _lists_of(table)
    values, column, count = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.cumsum(count > 1) - 1
    owner = np.repeat(np.arange(len(names)), sizes)
    shared = count[column] > 1
    owner, column = owner[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(names), len(names)), dtype=np.float32)
    for start in range(0, int(rank[-1]) + 1 if len(rank) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(names), 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    similar = 100 * overlap >= 75 * (sizes[:, None] + sizes[None, :] - overlap)
    label = np.full(len(names), -1)
    for i in range(len(names)):
        if label[i] >= 0:
            continue
        label[i], front = i, np.array([i])
        while len(front):
            front = np.flatnonzero(similar[front].any(axis=0) & (label < 0))
            label[front] = i
    linked = label != np.arange(len(names))
    return pa.table({"src": names[linked], "dst": names[label[linked]]})


def _rarest_in_family(table: pa.Table) -> pa.Table:
    """``src, shingle``: of each set outside the first block, or of all if there is no other, as many shingles as one of
    must meet any similar set.  Those rare in the first block come first, so all blocks of a family agree on the order."""
    block = table.column("block")
    names, sizes, values = _lists_of(table.filter(pc.equal(block, pc.max(block))))
    known, times = np.unique(_lists_of(table.filter(pc.equal(block, 0)))[2], return_counts=True)
    common = np.zeros(len(values), dtype=np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        common = np.where(known[at] == values, times[at], 0)
    owner = np.repeat(np.arange(len(names)), sizes)
    order = np.lexsort((values, common, owner))
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = place < np.repeat(sizes - _needed(sizes) + 1, sizes)
    family = np.uint64(table.column("family")[0].as_py() % (1 << 64))
    return pa.table({"src": names[owner[first]], "shingle": mix(values[order][first].view(np.uint64) ^ mix(np.array([family]))).view(np.int64)})


def _compare_family_blocks(table: pa.Table) -> pa.Table:
    """Links within a pair of blocks; in families of many blocks also the rarest shingles of the second one's sets."""
    links = _compare_blocks(table)
    links = links.append_column("shingle", pa.nulls(len(links), pa.int64()))
    if not table.column("many")[0].as_py():
        return links
    rare = _rarest_in_family(table)
    return pa.concat_tables([links, pa.table({"src": rare["src"], "dst": pa.nulls(len(rare), pa.int64()), "shingle": rare["shingle"]})])


def _best_boundary(survivors: DataFrame, lists: DataFrame) -> int:
    """The set size up to which enumerating subsets costs less than scanning lists, from counts per size."""
    small = lists.where(F.col("n_shingles") <= MOST_SMALL).groupBy("n_shingles").agg(F.sum("length").alias("scanned"))
    scanned = {r["n_shingles"]: r["scanned"] for r in small.collect()}
    counts = {r["n_shingles"]: r["count"] for r in survivors.where(F.col("n_shingles") <= MOST_SMALL).groupBy("n_shingles").count().collect()}

    def cost(boundary: int) -> int:
        enumerated = sum(c * sum(comb(n, k) for *_, k in _partner_sizes(n, boundary)) for n, c in counts.items() if n <= boundary)
        return enumerated + sum(s for n, s in scanned.items() if n > boundary)

    return min(range(MOST_SMALL + 1), key=cost)


def _similar(a: Column, b: Column) -> Column:
    overlap = F.size(F.array_intersect(a, b))
    return 100 * overlap >= 75 * (F.size(a) + F.size(b) - overlap)


def _n_blocks() -> Column:
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set"), n_blocks).cast("int")


def _family_links(members: DataFrame, full: DataFrame) -> DataFrame:
    """Links that connect all similar sets of each family; ``members`` has ``set, n_shingles, family``."""
    blocks = members.join(members.groupBy("family").agg(_n_blocks().alias("n_blocks")), "family").withColumn("block", _block(F.col("n_blocks")))
    blocks = blocks.withColumn("many", F.col("n_blocks") > FEW_BLOCKS)
    met = F.when(F.col("many") & (F.col("block") > 0), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    rows = blocks.withColumn("other", F.explode(met)).join(full, "set")
    rows = rows.select("family", "many", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set", "shingles")
    found = checkpointed(rows.groupBy("family", "i", "j").applyInArrow(_compare_family_blocks, "src long, dst long, shingle long"))
    links, listed = found.where("shingle IS NULL").select("src", "dst"), found.where("shingle IS NOT NULL").select(F.col("src").alias("set"), "shingle")
    if listed.isEmpty():
        return links
    meeting = checkpointed(_still_meeting(links, listed))
    return links.union(_links_between_groups(members, full, meeting))


def _still_meeting(links: DataFrame, listed: DataFrame) -> DataFrame:
    """``set, group, dst``: sets that share a listed shingle with one that ``links`` do not connect them to, and the least of those that share it."""
    groups = connected_components(links.join(listed.select(F.col("set").alias("src")).distinct(), "src", "left_semi")).toDF("set", "group")
    listed = listed.join(groups, "set", "left").select("set", "shingle", F.coalesce("group", "set").alias("group"))
    mixed = listed.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b"), F.min("set").alias("dst")).where("a != b")
    return listed.join(mixed.select("shingle", "dst"), "shingle").select("set", "group", "dst").distinct()


def _links_between_groups(members: DataFrame, full: DataFrame, meeting: DataFrame) -> DataFrame:
    """Links between sets of different groups, from comparing blocks of those that meet."""
    families = connected_components(meeting.select(F.col("set").alias("src"), "dst")).toDF("set", "family")
    rows = families.join(meeting.select("set", "group").distinct(), "set").join(members.select("set", "n_shingles"), "set")

    # The blocks of the largest group come after the others' and meet only those.
    largest = rows.groupBy("family", "group").count().groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    rows = rows.join(largest, "family").withColumn("linked", F.col("group") == F.col("largest"))
    sizes = rows.groupBy("family", "linked").agg(_n_blocks().alias("n"))
    sizes = sizes.groupBy("family").agg(F.sum(F.when(~F.col("linked"), F.col("n"))).cast("int").alias("n_open"),
                                        F.sum(F.when(F.col("linked"), F.col("n"))).cast("int").alias("n_linked"))
    rows = rows.join(sizes, "family").withColumn("block", F.when(F.col("linked"), F.col("n_open") + _block(F.col("n_linked"))).otherwise(_block(F.col("n_open"))))
    last = F.when(F.col("linked"), F.col("n_open")).otherwise(F.col("n_open") + F.col("n_linked")) - 1
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), last))).join(full, "set")
    return (rows.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set", "shingles")
            .groupBy("family", "i", "j").applyInArrow(_compare_blocks, "src long, dst long"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, component, row_hash`` for every row of ``documents``.

    ``component_id`` is the least ``doc_id`` that links lead to.  Texts without words
    have no shingles and link with nothing, also not with each other; shorter texts than
    a shingle have one, all their words.  Null ids name a component only if it has no other; ``component`` is
    a number that is never null, except without words.  ``row_hash`` is that of id and text.
    """
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    hashed = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), "text")
    docs = checkpointed(hashed.mapInArrow(_summary_batches, f"doc_id {kind}, row_hash long, n_shingles long, set long"))
    sizes = docs.where("n_shingles > 0").groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_id"))

    # Listed shingles that two different sets have, with the number of documents that list them.
    same = W.partitionBy("shingle")
    listed = texts.mapInArrow(_listing_batches, "shingle long, set long")
    listed = (listed.select("shingle", "set", F.min("set").over(same).alias("a"), F.max("set").over(same).alias("b"), F.count(F.lit(1)).over(same).alias("times"))
              .where("a != b").groupBy("set").agg(F.array_sort(F.collect_set(F.struct("times", "shingle"))).alias("shared")))

    # A partner may be smaller and list fewer; beyond one less than the meetings due, the rarest shingles must meet.
    smallest = F.floor((3 * F.col("n_shingles") + 3) / 4)
    meetings = F.least(F.floor((3 * smallest + 3) / 4), F.greatest(F.lit(48), F.floor(smallest / 12)))
    survivors = checkpointed(listed.join(sizes, "set").withColumn("n_rare", (F.size("shared") - meetings + 1).cast("int"))
                             .where("n_rare > 0").select("set", "n_shingles", "shared.shingle", "n_rare").withColumnRenamed("shingle", "shared"))
    lists = checkpointed(survivors.select("set", "n_shingles", F.explode(F.slice("shared", 1, F.col("n_rare"))).alias("shingle"))
                         .withColumn("length", F.count(F.lit(1)).over(same)).where("length > 1"))

    boundary = _best_boundary(survivors, lists)
    subsets = survivors.where(F.col("n_shingles") <= boundary).select("set", "n_shingles", "shared")
    subsets = subsets.mapInArrow(_subset_batches(boundary), "subset long, set long, hub long")
    links = [subsets.groupBy("subset").agg(F.collect_set("set").alias("sets"), F.min("hub").alias("dst")).where("dst IS NOT NULL")
             .select(F.explode("sets").alias("src"), "dst")]

    large = F.lit(True) if boundary == 0 else F.greatest("n_shingles", "other_size") > boundary
    short = lists.where(F.col("length") <= SHORT_LIST)
    other = short.select("shingle", F.col("set").alias("other"), F.col("n_shingles").alias("other_size"))
    pairs = short.join(other, "shingle").where((F.col("set") < F.col("other")) & large & (
        F.least("n_shingles", "other_size") * 4 >= F.greatest("n_shingles", "other_size") * 3)).select("set", "other").distinct()
    long_lists = lists.where((F.col("length") > SHORT_LIST) & (F.col("n_shingles") > 0))
    families = connected_components(long_lists.select(F.col("set").alias("src"), F.min("set").over(same).alias("dst")))
    pairs, families = checkpointed(pairs), checkpointed(families.toDF("set", "family"))

    wanted = pairs.select(F.explode(F.array("set", "other")).alias("set")).union(families.select("set")).distinct()
    wanted = wanted.join(sizes, "set").select("set", "first_id")
    again = texts.join(wanted.select(F.col("first_id").alias("id")).distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    full = again.mapInArrow(_full_batches, "set long, shingles array<long>").join(wanted.select("set"), "set", "left_semi")
    full = checkpointed(full.groupBy("set").agg(F.first("shingles").alias("shingles")))

    a, b = full.toDF("set", "a"), full.toDF("other", "b")
    links.append(pairs.join(a, "set").join(b, "other").where(_similar(F.col("a"), F.col("b"))).select("set", "other"))
    links.append(_family_links(families.join(sizes.select("set", "n_shingles"), "set"), full))

    edges = links[0].union(links[1]).union(links[2])
    groups = connected_components(edges).toDF("set", "group")
    named = sizes.join(groups, "set", "left").select("set", F.coalesce("group", "set").alias("group"), "first_id")
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "group").select("set", "component_id", F.col("group").alias("component"))
    return docs.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "component", "row_hash")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row of each group, that with the least id; all rows without words stay."""
    groups = near_duplicate_groups(documents)
    first = groups.where("component IS NOT NULL").groupBy("component").agg(
        F.min_by("row_hash", F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("row_hash"))
    kept = first.select("row_hash", F.lit(True).alias("once")).union(
        groups.where("component IS NULL").select("row_hash", F.lit(False)).distinct())
    found = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_hash")).join(kept, "row_hash")
    equal = W.partitionBy("row_hash").orderBy("row_hash")
    return found.withColumn("nth", F.row_number().over(equal)).where("nth = 1 OR NOT once").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
