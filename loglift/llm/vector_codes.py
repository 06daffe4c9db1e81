"""Product quantisation: a vector becomes one byte a part, the index of the nearest entry
in that part's codebook.

The codebooks come from Lloyd rounds that skip most distances by adaptive bounds
(Drake and Hamerly, 2012).  Between rounds each part keeps its ``b`` closest entries
with lower bounds of their distances, in ascending order, and one outer bound for all other entries.
Moving an entry loosens its bound by as much.  An entry whose bound is above the
distance to the part's own entry can't be nearest; the others are compared again in
whole numbers, so the codes equal those of a full search.  ``b`` follows from how many
bounds the last round had to test.

A round's state lies in the shared folder, and only sums per entry reach the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loglift.llm.vectors import integer_matrix, is_usable
from loglift.sinks.tables import shared_dir, unique_name

#: Entries whose bounds a part keeps at first, at least, and at most.
FIRST_NEAR, LEAST_NEAR, MOST_NEAR = 4, 2, 16
#: Vectors that are compared at a time.
ROWS_AT_ONCE = 4096
_STATE = "vec_id long, label long, embedding array<float>, near binary, bounds binary, tested binary"
_CODES = "vec_id long, label long, code string, error long"


@dataclass
class Codebooks:
    entries: np.ndarray   # part, entry, position within the part

    def checksum(self) -> str:
        """SHA-256 of all components in order, as comma-separated decimals."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


@dataclass
class Nearness:
    """For each vector and part: the closest entries, the nearest first, lower bounds of the
    distances of the second to last of them and then of all other entries, and how many bounds were tested."""

    near: np.ndarray      # uint8: vector, part, b
    bounds: np.ndarray    # float16: vector, part, b
    tested: np.ndarray    # uint8: vector, part


def _rounded_down(distances: np.ndarray) -> np.ndarray:
    """Lower bounds in half precision, never above the given ones."""
    safe = np.clip(distances * (1 - 1e-9), -60000, 60000)
    small = safe.astype(np.float16)
    return np.where(small > safe, np.nextafter(small, np.float16(-np.inf)), small)


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row to the entries beside it."""
    return ((parts[:, None, :] - entries) ** 2).sum(axis=2)


def _search(parts: np.ndarray, entries: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``b`` nearest entries by full search, their bounds and the exact least squared distance."""
    squared = _squared(parts, entries[None])
    order = np.argsort(squared, axis=1, kind="stable")[:, : b + 1]
    ranked = np.sqrt(np.take_along_axis(squared, order, axis=1).astype(np.float64))
    bounds = np.full((len(parts), b), np.inf)
    bounds[:, : ranked.shape[1] - 1] = ranked[:, 1:]
    near = np.full((len(parts), b), order[:, :1])
    near[:, : min(b, order.shape[1])] = order[:, :b]
    return near, bounds, squared[np.arange(len(parts)), order[:, 0]]


def assign(vectors: np.ndarray, books: Codebooks, b: int, before: Nearness | None = None,
           moved: np.ndarray | None = None) -> tuple[Nearness, np.ndarray]:
    """Nearest entry of every part, lower indexes first among equally near ones, and its squared distance.

    ``before`` is the state against earlier codebooks, from which each entry moved by ``moved``.
    """
    n, (n_parts, n_entries, width) = len(vectors), books.entries.shape
    near, tested = np.zeros((n, n_parts, b), np.uint8), np.zeros((n, n_parts), np.uint8)
    bounds, least = np.zeros((n, n_parts, b), np.float16), np.zeros((n, n_parts), np.int64)
    for p in range(n_parts):
        parts, entries = vectors[:, p * width: (p + 1) * width], books.entries[p]
        unsure = np.ones(n, dtype=bool)
        if before is not None:
            old = before.near[:, p].astype(np.int64)
            lower = before.bounds[:, p].astype(np.float64)
            lower[:, :-1] -= moved[p][old[:, 1:]]
            lower[:, -1] -= moved[p].max()
            lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]  # ascending again, and still lower bounds
            own = _squared(parts, entries[old[:, :1]])[:, 0]
            reached = lower <= np.sqrt(own.astype(np.float64))[:, None] * (1 + 1e-9)
            tested[:, p] = reached.sum(axis=1)
            unsure = reached[:, -1]
            # Where the outer bound holds, the nearest entry is among the kept ones; compare them in whole numbers.
            some = np.flatnonzero(~unsure & reached[:, 0])
            squared = _squared(parts[some], entries[old[some]])
            least_here = squared.min(axis=1, initial=np.iinfo(np.int64).max)
            first = np.where(squared == least_here[:, None], old[some], n_entries).min(axis=1, initial=n_entries)
            place = (old[some] == first[:, None]).argmax(axis=1)
            rows, swapped = np.arange(len(some)), old[some]
            swapped[rows, place], swapped[rows, 0] = swapped[rows, 0], first
            lower_here = lower[some]
            # The entry that lost its first place takes the winner's bound, if its own distance isn't lower.
            lost = np.flatnonzero(place > 0)
            lower_here[lost, place[lost] - 1] = np.minimum(lower_here[lost, place[lost] - 1], np.sqrt(own[some[lost]].astype(np.float64)))
            old[some], lower[some], own[some] = swapped, lower_here, least_here
            sure = np.flatnonzero(~unsure)
            kept = min(b, old.shape[1])
            near[sure, p] = old[sure, :1]
            near[sure, p, :kept] = old[sure, :kept]
            # With fewer places than before, the outer bound also covers the entries that leave.
            outer = lower[sure, kept - 1:].min(axis=1, initial=np.inf)
            bounds[sure, p] = _rounded_down(outer)[:, None]
            bounds[sure, p, : kept - 1] = _rounded_down(lower[sure, : kept - 1])
            least[sure, p] = own[sure]
        full = np.flatnonzero(unsure)
        near[full, p], found, least[full, p] = _search(parts[full], entries, b)
        bounds[full, p] = _rounded_down(found)
    return Nearness(near, bounds, tested), least


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        yield batch.slice(at, ROWS_AT_ONCE)


def _state_of(batch: pa.RecordBatch, n_parts: int) -> Nearness:
    def array(name, kind):
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).reshape(batch.num_rows, n_parts, -1)

    return Nearness(array("near", np.uint8), array("bounds", np.float16), array("tested", np.uint8)[:, :, 0])


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _assigned(vectors: DataFrame, books: Codebooks, b: int, moved: np.ndarray | None, last: bool) -> DataFrame:
    """The next round's state or, at the last one, each vector's code and error."""
    n_parts, _, width = books.entries.shape

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in parts for piece in _pieces(whole)):
            before = None if moved is None else _state_of(batch, n_parts)
            state, least = assign(integer_matrix(batch.column("embedding"), n_parts * width), books, b, before, moved)
            if last:
                codes = pa.array([row.tobytes().hex() for row in state.near[:, :, 0]], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label"]).columns, codes, pa.array(least.sum(axis=1))],
                                                 ["vec_id", "label", "code", "error"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["vec_id", "label", "embedding"]).columns, _binary(state.near), _binary(state.bounds), _binary(state.tested)],
                    ["vec_id", "label", "embedding", "near", "bounds", "tested"])

    return vectors.mapInArrow(batches, _CODES if last else _STATE)


def _totals(state: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Component sums and part counts of every entry, and how often so many bounds were tested."""
    n_parts, n_entries, width = shape
    size = n_parts * n_entries

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, tests = np.zeros((width, size), np.int64), np.zeros(size, np.int64), np.zeros(256, np.int64)
        for batch in (piece for whole in parts for piece in _pieces(whole)):
            now = _state_of(batch, n_parts)
            slot = (now.near[:, :, 0].astype(np.int64) + np.arange(n_parts) * n_entries).ravel()
            values = integer_matrix(batch.column("embedding"), n_parts * width).reshape(-1, width)
            for j in range(width):
                np.add.at(sums[j], slot, values[:, j])
            counts += np.bincount(slot, minlength=size)
            tests += np.bincount(now.tested.ravel(), minlength=256)
        flat = np.concatenate([sums.ravel(), counts, tests])
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["place", "total"])

    # One row per component of the codebooks at most, whatever the number of vectors.
    rows = (state.select("embedding", "near", "bounds", "tested").mapInArrow(batches, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    flat = np.zeros((width + 1) * size + 256, np.int64)
    flat[rows["place"].to_numpy()] = rows["total"].to_numpy()
    return (flat[: width * size].reshape(width, n_parts, n_entries).transpose(1, 2, 0),
            flat[width * size: (width + 1) * size].reshape(n_parts, n_entries), flat[-256:])


def next_near(tests: np.ndarray, b: int) -> int:
    """How many entries to keep: enough for nine tenths of the parts by the number of bounds they
    tested, and twice as many as now if more than a tenth went beyond the outer bound."""
    if tests[b:].sum() > tests.sum() / 10:
        return min(2 * b, MOST_NEAR)
    enough = int(np.searchsorted(np.cumsum(tests), tests.sum() * 0.9))
    return min(max(enough + 1, LEAST_NEAR), MOST_NEAR)


def encode_vectors(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """``vec_id``, ``label``, hexadecimal ``code`` and squared ``error`` of every vector, and the codebooks.

    The codebooks start as the vectors with the smallest ids.  An entry becomes the mean of
    its parts, rounded down; entries without parts stay.  Vectors without an id, with absent
    or infinite components, or of another length than the first one are left out.  Lengths that
    don't divide by ``n_parts`` are filled up with zeros, and repeated rows are coded each.
    ``n_entries`` is at most 256.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<float>"))
    first = usable.orderBy("vec_id", "embedding").limit(1).select(F.size("embedding")).first()
    if first is None:
        return spark.createDataFrame([], _CODES), Codebooks(np.zeros((n_parts, 0, 0), np.int64))
    width = math.ceil(first[0] / n_parts)
    data = usable.where(F.size("embedding") == first[0])
    start = data.orderBy("vec_id", "embedding").limit(n_entries).select("embedding").toArrow()  # n_entries rows
    entries = integer_matrix(start["embedding"].combine_chunks(), n_parts * width).reshape(-1, n_parts, width).transpose(1, 0, 2)
    books, moved, b = Codebooks(entries), None, FIRST_NEAR
    folder = f"{shared_dir(spark)}/{unique_name('vector_codes')}"
    for k in range(rounds):
        _assigned(data, books, b, moved, last=False).write.parquet(f"{folder}/round_{k}")
        data = spark.read.parquet(f"{folder}/round_{k}")
        sums, counts, tests = _totals(data, books.entries.shape)
        means = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books.entries)
        moved = np.sqrt(((means - books.entries) ** 2).sum(axis=2).astype(np.float64)) * (1 + 1e-9)
        books, b = Codebooks(means), b if k == 0 else next_near(tests, b)
    _assigned(data, books, b, moved, last=True).write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of all vectors of its label."""
    codes, books = encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.checksum()).alias("codebooks_sha256"))
