"""Token ids of a corpus in Huffman-coded files.

The code is canonical, with lengths of at most ``MAX_BITS``, and built from the counts
of all ids; the files hold only its lengths.  Ids are coded in blocks of ``BLOCK_IDS``.
The bit at which each block begins is kept beside them, so blocks decode independently:
one table look-up finds the next id of every block at once.

A folder of token files holds two Parquet data sets: ``code`` (id and code length) and
``segments`` (whole documents with their lengths, the coded ids, and the checkpoints).
Documents are in ascending order of id, in each file and from file to file by name.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loglift.llm.word_cache import WordCache
from loglift.llm.words import row_slices
from loglift.sinks.tables import shared_dir, unique_name

MAX_BITS = 18
BLOCK_IDS = 512
#: Documents are grouped in segments of about so many ids.
SEGMENT_IDS = 1 << 19
END_ID = 2
#: Pieces whose ids a Python worker remembers.
MOST_PIECES = 400_000
_WHITE = str.maketrans("\t\n\x0b\x0c\r", "     ")

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Normalizer and pre-tokenizer of lower-casing byte-level tokenizers.
_STEPS = [
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [{"type": "Split", "pattern": {"Regex": _SPLIT}, "behavior": "Removed", "invert": True},
                                           {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
]
#: Plain text has ASCII, Latin and Cyrillic characters and common punctuation: composed already, and lower-cased one by one.
_NOT_PLAIN = re.compile("[^\\0-~\xa1-\u012f\u0131-\u017f\u0400-\u045f\u2010-\u2027\u20ac]")
#: ``_SPLIT`` for plain text in lower case.
_PIECES = re.compile(_SPLIT.replace(r"\p{L}", "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f\u0430-\u045f").replace(r"\p{N}", "0-9\xb2\xb3\xb9\xbc-\xbe").replace(r"\s", r" \t-\r"))


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code with at most ``most`` bits (package-merge); 0 for absent ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    weights, levels = single, []
    for _ in range(most - 1):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([single, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(single))
        weights = merged[by_weight]
    taken = 2 * len(single) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    lengths[order[:taken]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code words: by length, then by id, each the one before plus one."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(1, MAX_BITS - lengths[order])
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(spans) - spans) >> (MAX_BITS - lengths[order])
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded ids, and the bit at which each block begins."""
    size = lengths[ids]
    ends = np.cumsum(size)
    begins = ends - size
    words = np.zeros(int(ends[-1] if len(ends) else 0) // 64 + 3, dtype=np.uint64)
    if len(ids):
        room = 64 - (begins & 63) - size
        head = np.where(room >= 0, codes[ids] << np.maximum(room, 0).astype(np.uint64), codes[ids] >> np.maximum(-room, 0).astype(np.uint64))
        word = begins >> 6
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        words[word[first]] = np.add.reduceat(head, first)
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] += codes[ids[over]] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), begins[::BLOCK_IDS]


def unpack(payload: bytes, checkpoints: np.ndarray, n_ids: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of all blocks, decoded side by side."""
    symbols, sizes = table
    words = np.frombuffer(payload, dtype=">u8").astype(np.uint64)
    out = np.zeros((BLOCK_IDS, len(checkpoints)), dtype=np.int32)
    at = checkpoints.astype(np.int64)
    shift = np.uint64(64 - MAX_BITS)
    for step in range(min(BLOCK_IDS, n_ids)):
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        window = (words[word] << bit) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - bit))
        key = window >> shift
        out[step] = symbols[key]
        at = np.minimum(at + sizes[key], 64 * (len(words) - 2))  # the last block may end before the others
    return out.T.reshape(-1)[:n_ids]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id, and its length, for every way that the next ``MAX_BITS`` bits can look."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(1, MAX_BITS - lengths[order])
    symbols, sizes = np.zeros(1 << MAX_BITS, dtype=np.int32), np.ones(1 << MAX_BITS, dtype=np.int64)
    symbols[: spans.sum()], sizes[: spans.sum()] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return symbols, sizes


class TextEncoder(dict):
    """Encodes texts with a tokenizer that drops white space, given as JSON; the ids are bytes, 32 bits each.

    It maps pieces, the parts of a text within which the tokenizer merges, to their ids.  For tokenizers that
    lower-case and split as ``_STEPS`` say, plain text is cut into pieces here, and each piece is merged by the
    tokenizer's model once.  Other words go through the whole tokenizer.
    """

    def __init__(self, tokenizer: str, most: int = MOST_PIECES) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per task
        known, told = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        self._merge, self._most = known.model.tokenize, most
        self._words = WordCache(lambda words: [np.array(e.ids, dtype=np.int32).tobytes() for e in known.encode_batch_fast(words, add_special_tokens=False)])
        self._splits = [told["normalizer"], told["pre_tokenizer"]] == _STEPS and not any(t["normalized"] for t in told["added_tokens"])
        self._added = [t["content"] for t in told["added_tokens"]]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x2100) if not _NOT_PLAIN.match(chr(c))}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._most:  # the pieces met first are the more frequent ones
            for _ in range(self._most - self._most // 2):
                self.popitem()
        ids = self[piece] = array("i", [t.id for t in self._merge(piece.translate(self._letters))]).tobytes()
        return ids

    def _is_plain(self, text: str) -> bool:
        return self._splits and not _NOT_PLAIN.search(text) and not any(t in text for t in self._added)

    def _plain_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PIECES.findall(text.lower())))

    def ids(self, text: str) -> bytes:
        if self._is_plain(text):
            return self._plain_ids(text)
        words = [w for w in text.translate(_WHITE).split(" ") if w]
        others = {w for w in words if not self._is_plain(w)}
        self._words.learn(others)
        return b"".join(self._words[w] if w in others else self._plain_ids(w) for w in words)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return TextEncoder(tokenizer)


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, n``: the sums of a task's ``counts``, which can differ in length, without ids that are absent."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            more = counts.values.to_numpy()
            total = np.pad(total, (0, max(0, len(more) - len(total))))
            total[: len(more)] += more
    present = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["id", "n"])


def tokenize_sorted(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``part, before, doc_id, ids`` in ascending order of ``doc_id``, each document ending with ``END_ID``.

    ``ids`` are bytes, 32 bits for each id.  ``before`` counts the part's earlier ids.  Null texts are empty.
    Null document ids come first, equal ones in order of their texts' hashes.  One more row for each part has
    no ``ids`` but ``counts``, how often the part has each id.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, before = _encoder(tokenizer), np.int32(END_ID).tobytes(), 0
        part, frequency = TaskContext.get().partitionId(), np.zeros(0, dtype=np.int64)
        for batch in parts:
            for first, to in row_slices(batch.column("text")):
                texts = batch.column("text").slice(first, to - first).fill_null("").to_pylist()
                ids = [encoder.ids(t) + end for t in texts]
                counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                found = np.bincount(np.frombuffer(b"".join(ids), dtype=np.int32), minlength=len(frequency))
                found[: len(frequency)] += frequency
                frequency = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(before + np.cumsum(counts) - counts),
                     batch.column("doc_id").slice(first, to - first), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.list_(pa.int64()))], names)
                before += int(counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.nulls(1, id_type),
                                          pa.nulls(1, pa.binary()), pa.array([frequency], pa.list_(pa.int64()))], names)

    names, id_type = ["part", "before", "doc_id", "ids", "counts"], to_arrow_type(documents.schema["doc_id"].dataType)
    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(batches, f"part int, before long, doc_id {kind}, ids binary, counts array<long>")


def write_token_files(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Tokenizes the documents and writes them under ``path``.

    The ids are first stored plainly in the shared folder, as the code needs the counts of all of them.
    """
    spark = documents.sparkSession
    plain = f"{shared_dir(spark)}/{unique_name('token_ids')}"
    tokenize_sorted(documents, tokenizer).write.option("compression", "zstd").parquet(plain)
    stored = spark.read.parquet(plain)
    counts, ids = stored.where("counts IS NOT NULL"), stored.where("counts IS NULL").drop("counts")
    by_id = counts.select("counts").mapInArrow(_sum_counts, "id long, n long").groupBy("id").agg(F.sum("n")).toArrow()  # at most one row per vocabulary entry
    by_part = sorted(counts.select("part", "before").collect())              # one row per part
    starts, total = {}, 0
    for part, n in by_part:
        starts[part], total = total, total + n
    frequency = np.zeros(max(by_id[0].to_pylist(), default=0) + 1, dtype=np.int64)
    frequency[by_id[0].to_numpy()] = by_id[1].to_numpy()
    lengths = code_lengths(frequency)
    codes = canonical_codes(lengths)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            sizes = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // 4
            part, before = batch.column("part").to_numpy(), batch.column("before").to_numpy()
            # A batch can hold several parts, in any order; a segment ends where the next document is not the following one.
            breaks = np.flatnonzero((part[1:] != part[:-1]) | (before[1:] != before[:-1] + sizes[:-1])) + 1
            breaks = np.append(breaks, len(sizes))
            ends, first = np.cumsum(sizes), 0
            while first < len(sizes):
                to = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SEGMENT_IDS, side="right")))
                to = min(to, int(breaks[np.searchsorted(breaks, first, side="right")]))
                some = batch.slice(first, to - first)
                payload, checkpoints = pack(np.frombuffer(b"".join(some.column("ids").to_pylist()), dtype=np.int32), codes, lengths)
                start = starts[int(part[first])] + int(before[first])
                one = np.array([0, to - first], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part[first]], pa.int32()), pa.array([start], pa.int64()), pa.ListArray.from_arrays(pa.array(one), some.column("doc_id")),
                     pa.array([sizes[first:to]], pa.list_(pa.int64())), pa.array([payload], pa.binary()), pa.array([checkpoints], pa.list_(pa.int64()))],
                    ["part", "start", "doc_ids", "n_tokens", "payload", "checkpoints"])
                first = to

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"part int, start long, doc_ids array<{kind}>, n_tokens array<long>, payload binary, checkpoints array<long>"
    segments = ids.mapInArrow(batches, schema).repartitionById(max(starts, default=0) + 1, "part").sortWithinPartitions("start")
    segments.drop("part").write.parquet(f"{path}/segments")
    spark.createDataFrame(pa.table({"id": np.flatnonzero(lengths), "length": lengths[lengths > 0]})).coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
                     columns: str = "start long, ids array<int>") -> DataFrame:
    """``doc_id, start, ids`` of every document in the files; ``start`` counts the ids of all earlier ones.

    ``then`` can turn the decoded batches into others with ``doc_id`` and the given columns, in the same Python worker.
    """
    code = spark.read.parquet(f"{path}/code").toArrow()  # at most one row per vocabulary entry
    lengths = np.zeros(max(code["id"].to_pylist(), default=0) + 1, dtype=np.int64)
    lengths[code["id"].to_numpy()] = code["length"].to_numpy()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in parts:
            for row in range(len(batch)):
                sizes = batch.column("n_tokens")[row].values.to_numpy()
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                ids = unpack(batch.column("payload")[row].as_py(), batch.column("checkpoints")[row].values.to_numpy(), int(offsets[-1]), table)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(batch.column("start")[row].as_py() + offsets[:-1]),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))], ["doc_id", "start", "ids"])

    segments = spark.read.parquet(f"{path}/segments")
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return segments.mapInArrow(lambda parts: then(batches(parts)), f"doc_id {kind}, {columns}")


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch.column("ids")]
        sizes = np.diff(batch.column("ids").offsets.to_numpy()).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(sizes), pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads them back: place, length and checksum of each one's ids."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{shared_dir(spark)}/{unique_name('token_files')}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path, _checksum_batches, "start long, n_tokens long, ids_crc32 long")
