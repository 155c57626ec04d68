"""Results for whole texts, put together from those of their chunks.

A chunk begins at a text's start and before each space that follows something other than white
space, as in "one| two| three". What a tokenizer makes of a chunk does not depend on its neighbours
if it never joins such a space to what stands before it. So each distinct chunk is worked on once,
and the results of recent chunks are kept in flat arrays, from which those of a text are gathered.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from strata.llm.word_arrays import byte_class, hash_runs, text_bytes

#: Distinct chunks that are remembered from one batch to the next.
REMEMBERED = 400_000
#: Bytes of text whose chunks are looked up at once.
_SLAB = 2 << 20
_JOINS_SPACE = ~byte_class(range(0x09, 0x0E), range(0x1C, 0x21))
#: Bytes before the last one of white space beyond ASCII. Other characters that have them stay joined too.
_BEFORE_LAST = np.zeros(256, bool)
_BEFORE_LAST[[0xC2, 0x80, 0x81, 0x9A]] = True


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs: counts[i] numbers from starts[i] on, for every i."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all lists, and their numbers in one array."""
    return np.fromiter(map(len, lists), np.int64, len(lists)), np.fromiter(chain.from_iterable(lists), np.int64)


def distinct(x: np.ndarray) -> np.ndarray:
    """The different numbers of x in ascending order; np.unique is slower on as many."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of all chunks of consecutive texts."""
    begins = np.zeros(len(data) + 1, bool)
    space = np.flatnonzero(data == 0x20)
    last, before = data[space - 1], data[space - 2]
    begins[space[~_JOINS_SPACE[last] & ((last < 0x80) | ~_BEFORE_LAST[before])]] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class ChunkCache:
    """Remembers what `compute` makes of each distinct chunk.

    It gets a list of chunks and returns a matrix with a row of numbers for each, and a list of
    values for each, given by its length and all values in order.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.compute = compute
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.numbers, self.counts, self.values = self.compute([])

    def _look_up(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The row of each chunk, given by its first and its last byte."""
        hashes, one, at = np.unique(hash_runs(data[begin[0] : end[-1]], end - begin), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, hashes)
        rows = np.full(len(hashes), -1, np.int64)
        inside = place < len(self.hashes)
        same = np.flatnonzero(inside)[self.hashes[place[inside]] == hashes[inside]]
        rows[same] = self.rows[place[same]]
        new = np.flatnonzero(rows < 0)
        if len(new):
            rows[new] = len(self.counts) + np.arange(len(new))
            numbers, counts, values = self.compute([data[a:b].tobytes().decode() for a, b in zip(begin[one[new]].tolist(), end[one[new]].tolist())])
            self.numbers, self.counts = np.concatenate([self.numbers, numbers]), np.concatenate([self.counts, counts])
            self.values = np.concatenate([self.values, values])
            self.starts = np.cumsum(self.counts) - self.counts
            self.hashes, self.rows = np.insert(self.hashes, place[new], hashes[new]), np.insert(self.rows, place[new], rows[new])
        return rows[at]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all chunks, and where each text begins among them. A null text has none."""
        if len(self.counts) > REMEMBERED:
            self._forget()
        data, offsets = text_bytes(texts)
        begin = chunk_starts(data, offsets)
        end, rows = np.append(begin[1:], len(data)), [np.zeros(0, np.int64)]
        lo = 0
        while lo < len(begin):
            hi = max(lo + 1, int(np.searchsorted(end, begin[lo] + _SLAB)))
            rows.append(self._look_up(data, begin[lo:hi], end[lo:hi]))
            lo = hi
        return np.concatenate(rows), np.searchsorted(begin, offsets)

    def sums(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the sum of its chunks' rows of numbers."""
        running = np.zeros((len(rows) + 1, self.numbers.shape[1]), np.int64)
        np.cumsum(self.numbers[rows], axis=0, out=running[1:])
        return np.diff(running[offsets], axis=0)

    def lists(self, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's values end, from 0 on, and the values of all texts."""
        if not len(rows):
            return np.zeros(len(offsets), np.int64), self.values[:0]
        counts = self.counts[rows]
        return np.concatenate([[0], np.cumsum(counts)])[offsets], self.values[ragged(self.starts[rows], counts)]
