"""Token ids of whole texts from the ids of their distinct segments.

Where no token crosses the border of two segments, a text's tokens are those of
its segments in order.  Each distinct segment is then encoded once and its ids
are looked up for every other occurrence.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from itertools import repeat
from types import SimpleNamespace

import numpy as np
import pandas as pd

from pushyield.llm.words import word_hashes

#: Distinct segments that a worker process remembers before it starts anew.
REMEMBERED = 600_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes starts[0], starts[0] + 1, ... of each run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def remembered(key: Hashable, make: Callable[[], SegmentCodes]) -> SegmentCodes:
    """What make returns, kept for later tasks of the same Python worker process; only the last key is kept."""
    memory = sys.modules.setdefault("pushyield_worker_memory", SimpleNamespace(key=None, value=None))
    if memory.key != key:
        memory.key, memory.value = key, make()
    return memory.value


class SegmentCodes:
    """Remembers the ids of segments; encode gets new ones and returns their ids end to end, and their numbers of ids."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def lookup(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments end to end, and each segment's number of ids."""
        codes, hashes = pd.factorize(word_hashes(data, start, end))
        if len(self.known) > REMEMBERED:
            self.clear()
        keys = hashes.tolist()
        place = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(place < 0)
        if len(new):
            first = np.zeros(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            ids, lengths = self.encode([raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            place[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(hashes[new].tolist(), place[new].tolist()))
        place = place[codes]
        return self.ids[ragged(self.starts[place], self.lengths[place])], self.lengths[place]
