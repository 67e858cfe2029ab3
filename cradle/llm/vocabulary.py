"""Token ids of whole texts by way of the distinct parts in them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from cradle.llm.groups import ragged

#: Parts that a tokenizer encodes in one call; its results take far more memory than the ids.
ENCODED = 10_000
#: Memory of a remembered part besides its bytes and ids: the bytes object, its number and its place in a dict.
ENTRY_BYTES = 180


def cut(raw: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts, lying one after the other, where ``new`` is true: all parts, and the parts before each row.

    A part also begins with each row, so parts hold all bytes and never cross rows.
    """
    new = new.copy()
    new[ends[:-1][ends[:-1] < ends[1:]]] = True
    starts = np.append(np.flatnonzero(new), len(raw)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(raw))])
    return parts, np.searchsorted(starts[:-1], ends)


def side_by_side(found: list) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a tokenizer's results in a row, and how many each has."""
    lists = [x.ids for x in found]
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes


class PartIds:
    """Encodes each distinct part once and looks up the rest.

    ``encode`` takes a list of parts, as bytes, and returns their ids in a row and how many each has. This gives a tokenizer's own
    result for a text whenever the tokenizer never joins what two parts hold. About ``limit`` bytes are
    remembered; a full memory is emptied before the next call.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 128 << 20):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.at: dict[bytes, int] = {}
        self.held = self.used = 0
        self.ids = np.zeros(1 << 12, np.uint32)
        self.ends = np.zeros(1 << 10, np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        for first in range(0, len(parts), ENCODED):
            some = parts[first:first + ENCODED]
            ids, sizes = self.encode(some)
            known, total = len(self.at), int(sizes.sum())
            while self.used + total > len(self.ids):
                self.ids = np.append(self.ids, np.zeros_like(self.ids))
            while known + len(some) >= len(self.ends):
                self.ends = np.append(self.ends, np.zeros_like(self.ends))
            self.ids[self.used:self.used + total] = ids
            self.ends[known + 1:known + 1 + len(some)] = self.used + np.cumsum(sizes)
            self.at.update(zip(some, range(known, known + len(some))))
            self.used += total
            self.held += sum(map(len, some)) + 4 * total + ENTRY_BYTES * len(some)

    def __call__(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts in a row, how many each part has, and the number of each part."""
        if self.held > self.limit:
            self.clear()
        coded = parts.dictionary_encode()
        words = coded.dictionary.to_pylist()
        at = np.fromiter(map(self.at.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = np.arange(len(self.at), len(self.at) + len(new))
            self._learn([words[i] for i in new.tolist()])
        at = at[coded.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        return self.ids[ragged(self.ends[at], sizes)], sizes, at
