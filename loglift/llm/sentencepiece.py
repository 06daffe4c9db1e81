"""Encoding and decoding of whole texts with a SentencePiece vocabulary.

The words of a batch span a lattice: every substring of bounded length is looked up in
the piece table, and those found are the lattice's edges, kept by word.  A fold over a
word's edges, best score first, then leftmost, takes each edge that joins two pieces
standing side by side.  That is the order in which byte-pair merges happen, so the
ids equal those of the vocabulary's own encoder.  (A best-path search over the same
lattice would suit unigram vocabularies; on merge scores it finds other pieces.)
Characters without a piece become bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.word_cache import WordCache, id_lists
from loglift.llm.words import mix, row_slices

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_STEP = np.uint64(0x9E3779B97F4A7C1B)
_ENCODED = pa.struct([("piece_ids", pa.list_(pa.int32())), ("restored", pa.bool_())])


@dataclass
class PieceTable:
    """The pieces of a vocabulary that has byte fallback, by id."""

    pieces: list[str]
    scores: np.ndarray
    control: frozenset[int]   # ids that never stand for text

    @classmethod
    def from_file(cls, path: str) -> PieceTable:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids]),
                   frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i)))

    @cached_property
    def byte_ids(self) -> np.ndarray:
        found = {int(m[1], 16): i for i, p in enumerate(self.pieces) if (m := _BYTE.fullmatch(p))}
        return np.array([found[b] for b in range(256)])

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Sorted hashes of the pieces, their ids, a quick test for hashes, and the greatest length."""
        known = [(p, i) for i, p in enumerate(self.pieces) if i not in self.control and not _BYTE.fullmatch(p)]
        hashes = np.zeros(len(known), dtype=np.uint64)
        for place in range(max(len(p) for p, _ in known)):
            codes = np.array([ord(p[place]) if place < len(p) else -1 for p, _ in known])
            hashes = np.where(codes >= 0, hashes * _STEP + mix((codes + 1).astype(np.uint64)), hashes)
        order = np.argsort(hashes)
        hashes, ids = hashes[order], np.array([i for _, i in known])[order]
        quick = np.zeros(1 << 20, dtype=bool)
        quick[hashes >> np.uint64(44)] = True
        return hashes, ids, quick, max(len(p) for p, _ in known)

    def _lattice(self, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Starts, ends and ids of the substrings that are pieces, by length.  ``ends``: of each character's word."""
        hashes, ids, quick, longest = self._by_hash
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        start, h = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        for length in range(1, longest + 1):
            inside = start + length <= ends[start]
            start, h = start[inside], h[inside]
            h = h * _STEP + values[start + length - 1]
            maybe = np.flatnonzero(quick[h >> np.uint64(44)])
            at = np.minimum(np.searchsorted(hashes, h[maybe]), len(hashes) - 1)
            found = hashes[at] == h[maybe]
            yield start[maybe[found]], start[maybe[found]] + length, ids[at[found]]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, 32 bits each.  No piece may span words."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        word_of = np.repeat(np.arange(len(words)), np.diff(bounds))
        starts, ends, ids = (np.concatenate(x) for x in zip(*self._lattice(codes, bounds[1:][word_of])))

        piece = np.full(len(codes) + 1, -1)
        single = ends - starts == 1
        piece[starts[single]] = ids[single]
        starts, ends, ids = starts[~single], ends[~single], ids[~single]
        order = np.lexsort((starts, -self.scores[ids], word_of[starts]))
        starts, ends, ids = starts[order], ends[order], ids[order]

        stands = np.ones(len(codes) + 1, dtype=bool)          # a piece begins here
        after = np.arange(1, len(codes) + 2)                  # where it ends
        after[-1] = len(codes)
        first = np.searchsorted(word_of[starts], np.arange(len(words) + 1))
        turn = np.arange(len(starts)) - first[word_of[starts]]
        by_turn = np.argsort(turn, kind="stable")
        turns = np.searchsorted(turn[by_turn], np.arange(min(turn.max(initial=-1) + 1, 64) + 1))
        for a, b in zip(turns, turns[1:]):                    # one edge of each word at a time
            e = by_turn[a:b]
            i, middle = starts[e], after[starts[e]]
            joins = stands[i] & (after[middle] == ends[e]) & (middle < ends[e])
            i, middle, e = i[joins], middle[joins], e[joins]
            after[i], stands[middle], piece[i] = ends[e], False, ids[e]
        for e in np.sort(by_turn[turns[-1]:]):                # the remaining edges of very long words
            i, middle = starts[e], after[starts[e]]
            if stands[i] and middle < ends[e] and after[middle] == ends[e]:
                after[i], stands[middle], piece[i] = ends[e], False, ids[e]

        at = np.flatnonzero(stands[:-1])
        ids, codes, cuts = piece[at], codes[at], np.searchsorted(at, bounds)
        plain = (ids < 0) & (codes < 128)
        ids[plain] = self.byte_ids[codes[plain]]
        raw = ids.astype(np.int32).tobytes()
        out = [raw[a:b] for a, b in zip((4 * cuts).tolist(), (4 * cuts[1:]).tolist())]
        for w in np.unique(np.searchsorted(cuts, np.flatnonzero(ids < 0), side="right") - 1):
            here = slice(cuts[w], cuts[w + 1])
            out[w] = np.concatenate([self.byte_ids[list(chr(c).encode("utf-8", "replace"))] if i < 0 else [i]
                                     for i, c in zip(ids[here], codes[here])]).astype(np.int32).tobytes()
        return out

    @cached_property
    def _bytes(self) -> list[bytes]:
        return [b"" if i in self.control else bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace(SPACE, " ").encode()
                for i, p in enumerate(self.pieces)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(documents: DataFrame, table: PieceTable) -> DataFrame:
    """The documents with ``piece_ids`` of their whole texts, and ``restored``: whether these decode to the text.

    Null and empty texts have no pieces.  A space and the mark that stands for it in pieces
    are encoded alike, so texts with such a mark are not restored.
    """
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(table.encode_words)
        for column in columns:
            found = [pa.array([], _ENCODED)]
            for first, to in row_slices(column):
                texts = column.slice(first, to - first).to_pylist()
                words = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
                cache.learn(w for some in words for w in some)
                ids = id_lists([cache.ids(some) for some in words])
                restored = pa.array([table.decode(i.values.to_numpy()) == (t or "") for t, i in zip(texts, ids)], pa.bool_())
                found.append(pa.StructArray.from_arrays([ids, restored], fields=list(_ENCODED)))
            yield pa.concat_arrays(found)

    encoded.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    result = F.arrow_udf(encoded, "piece_ids array<int>, restored boolean")("text")
    plain = documents.drop("piece_ids", "restored")
    return plain.select(F.struct("*").alias("row"), result.alias("encoded")).select("row.*", "encoded.*")


def decode_texts(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """The rows with ``decoded``, the text of their ``piece_ids``; null ids give null."""
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([table.decode(x.values.to_numpy()) if x.is_valid else None for x in column], pa.string())

    decoded.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return encoded.withColumn("decoded", F.arrow_udf(decoded, "string")("piece_ids"))


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    table = PieceTable.from_file(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), table)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "restored", "piece_ids")
