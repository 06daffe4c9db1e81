"""Embedding vectors as whole numbers, so scores and distances are exact and agree on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
#: Components are held within these limits, so that squares of whole vectors fit in 64 bits.
LARGEST = 1 << 27


def is_usable(vector: Column) -> Column:
    """True for vectors with components that are all present and finite."""
    infinite = F.lit(float("inf"))
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(wrong, F.lit(True))


def integer_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row per vector with the components ``floor(256 * x)``; shorter vectors end in zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.asarray(vectors.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    out = np.zeros((len(vectors), width or int(lengths.max(initial=0))), dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(flat)) - first[row]] = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return out
