"""Hard negatives for contrastive training: rows of another label that score almost as
high for an anchor as its own positives do.

The pairs of anchors and rows are scored in tiles, one block of anchors against one
block of rows.  A tile passes on only the pairs that can still count: its best
positives in a first round and, once each anchor's positives are known, the best
negatives of each positive's window.  These pairs are then shuffled by anchor and
sorted by (anchor, descending score, id), and one pass over each sorted partition
opens a window at every positive and fills it with the negatives that follow.  No
task holds an anchor's pairs, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglift.llm.vectors import integer_matrix, is_usable
from loglift.sinks.tables import shared_dir, unique_name

#: Rows and anchors that one tile compares.
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 1 << 14, 1 << 10
_PAIRS = "anchor_id long, score long, is_negative boolean, other_id long"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to take, and the share of the positive's score, in
    percent, that a negative's must have."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90

    def window(self, positive_score: int) -> tuple[int, int]:
        """Least and greatest score of the negatives of a positive."""
        return -(-self.least_percent * positive_score // 100), self.most_percent * positive_score // 100


@dataclass
class _Block:
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    scores: list[list[int]]   # of each anchor's positives, where they are known


def _block(rows: pa.Array) -> _Block:
    """Rows in order of id; of several with one id the first counts."""
    ids = rows.field("vec_id").to_numpy(zero_copy_only=False)
    kept = np.append(True, ids[1:] != ids[:-1]) if len(ids) else np.zeros(0, dtype=bool)
    known = [f.name for f in rows.type]
    scores = rows.field("scores").to_pylist() if "scores" in known else []
    return _Block(ids[kept], rows.field("label").to_numpy(zero_copy_only=False)[kept],
                  integer_matrix(rows.field("embedding"))[kept], [s for s, k in zip(scores, kept) if k])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 1 << 53:  # exact in doubles
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` places of ``at`` with the highest scores; among equal ones the first."""
    if len(at) > most:
        here = scores[at]
        at = at[here >= np.partition(here, len(here) - most)[len(here) - most]]
    return at[np.argsort(-scores[at], kind="stable")[:most]]


def _packed(rows: DataFrame, n_blocks: int, name: str) -> DataFrame:
    """One row per block, with its rows sorted by id; equal rows count once."""
    return (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias(name))
            .agg(F.array_sort(F.collect_set(F.struct(*rows.columns))).alias(f"{name}_rows")))


def _tiles(rows: DataFrame, anchors: DataFrame, n_blocks: int, choose: Callable[[_Block, int, np.ndarray, _Block], np.ndarray],
           is_negative: bool) -> DataFrame:
    """The pairs that ``choose`` takes from each anchor's scores in each tile."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                anchor, other = (_block(batch.column(c)[i].values) for c in ("anchors_rows", "block_rows"))
                scores = _products(anchor.values, other.values)
                taken = [choose(anchor, k, scores[k], other) for k in range(len(anchor.ids))]
                owner = np.repeat(np.arange(len(taken)), [len(t) for t in taken])
                at = np.concatenate([*taken, np.zeros(0, dtype=np.int64)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.ids[owner]), pa.array(scores[owner, at]), pa.array(np.full(len(at), is_negative)), pa.array(other.ids[at])],
                    ["anchor_id", "score", "is_negative", "other_id"])

    everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return rows.join(everywhere, "block").select("anchors_rows", "block_rows").mapInArrow(pairs, _PAIRS)


def _fill_windows(mining: Mining) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over pairs sorted by anchor and descending score; only open windows are held."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, score, is_negative, other in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not is_negative:
                    windows.append([other, score, *mining.window(score), 0])
                    continue
                for window in windows:
                    positive, positive_score, least, most, taken = window
                    if taken < mining.negatives and least <= score <= most:
                        window[-1] = taken + 1
                        found.append((anchor, positive, taken + 1, other, positive_score, score))
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return fill


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """Negatives of each positive of each anchor, ranked from 1.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  A
    score is the inner product of the vectors as whole numbers.  Higher scores come
    first, and smaller ids among equal ones.  Rows without id, label or a usable vector take no
    part; of rows that share an id, the one with the least label and vector counts.  Anchors without
    positives, and positives without negatives in their window, have no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding")))
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    anchors = usable.where(is_anchor).select(rows.columns)
    n_rows, n_anchors = usable.agg(F.count("*"), F.count_if(is_anchor)).first()
    n_blocks, n_anchor_blocks = math.ceil(n_rows / ROWS_PER_BLOCK) or 1, math.ceil(n_anchors / ANCHORS_PER_BLOCK) or 1
    blocks = _packed(rows, n_blocks, "block")

    def likest(anchor: _Block, k: int, scores: np.ndarray, other: _Block) -> np.ndarray:
        return _best(scores, np.flatnonzero((other.labels == anchor.labels[k]) & (other.ids != anchor.ids[k])), mining.positives)

    best_first = W.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    positives = (_tiles(blocks, _packed(anchors, n_anchor_blocks, "anchors"), n_blocks, likest, False)
                 .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= mining.positives).drop("place"))
    folder = f"{shared_dir(spark)}/{unique_name('anchor_positives')}"
    positives.write.parquet(folder)  # read twice below
    positives = spark.read.parquet(folder)

    def in_a_window(anchor: _Block, k: int, scores: np.ndarray, other: _Block) -> np.ndarray:
        differs, taken = other.labels != anchor.labels[k], []
        for least, most in {mining.window(s) for s in anchor.scores[k]}:
            taken.append(_best(scores, np.flatnonzero(differs & (scores >= least) & (scores <= most)), mining.negatives))
        return np.unique(np.concatenate(taken))

    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list("score")).alias("scores"))
    negatives = _tiles(blocks, _packed(anchors.join(scores, "vec_id"), n_anchor_blocks, "anchors"), n_blocks, in_a_window, True)
    return (positives.unionByName(negatives).repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "other_id")
            .mapInArrow(_fill_windows(mining), _FOUND))
