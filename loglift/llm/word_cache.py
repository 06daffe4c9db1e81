"""Remembered encodings of words, for tokenizers that treat each word by itself."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

MOST_WORDS = 150_000
AT_ONCE = 8192


class WordCache(dict):
    """Maps a word to the bytes of its ids, 32 bits each.  It starts afresh at ``MOST_WORDS``, so its memory is bounded."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = MOST_WORDS) -> None:
        super().__init__()
        self._encode, self._most = encode, most

    def ids(self, words: Iterable[str]) -> bytes:
        """The ids of known words, one after the other."""
        return b"".join(map(self.__getitem__, words))

    def learn(self, words: Iterable[str]) -> None:
        """Encodes those of the words that are not known yet, many at once."""
        words = set(words)
        if len(self) + len(words.difference(self)) > self._most:
            self.clear()
        new = list(words.difference(self))
        for start in range(0, len(new), AT_ONCE):
            some = new[start: start + AT_ONCE]
            self.update(zip(some, self._encode(some)))


def id_lists(texts: list[bytes]) -> pa.ListArray:
    """An Arrow list column from the bytes of each text's ids."""
    offsets = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(texts), dtype=np.int32)))
