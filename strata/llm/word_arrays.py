"""Texts as flat numpy arrays: word boundaries, word hashes and shingle hashes of a whole batch.

All word classes used here are defined on ASCII delimiters, so they can be evaluated on UTF-8
bytes. A word's hash is a 64-bit polynomial over its bytes, so equal words have equal hashes in
every task, and different words collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_class(*excluded: range) -> np.ndarray:
    """A table of 256 flags, False for the bytes in the excluded ranges."""
    table = np.ones(256, bool)
    for part in excluded:
        table[part.start : part.stop] = False
    return table


#: Everything except ASCII white space.
NON_SPACE = byte_class(range(0x20, 0x21), range(0x09, 0x0E))
#: ASCII digits, lower-case letters and every character beyond ASCII.
ALPHANUMERIC = byte_class(range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of consecutive texts; text i has the words offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """Maximal runs of word bytes in each text, with their hashes."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), hash_runs(data[inside], end - start))


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run of values; no run is empty."""
    if len(lengths) == 0:
        return np.zeros(0, np.uint64)
    begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(values)) - np.repeat(begin, lengths)
    terms = (values.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, begin))


def shingles(words: Words, size: int, short_texts: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and the first word of each, in text order.

    With short_texts, a text of fewer words, but not none, gives its whole sequence as one run.
    """
    sums = np.zeros(max(len(words.hash) - size + 1, 0), np.uint64)
    for j, factor in enumerate(powers(size)):
        sums += words.hash[j : j + len(sums)] * factor
    stop = np.repeat(words.offsets[1:], words.counts)[: len(sums)]
    first = np.flatnonzero(stop >= np.arange(len(sums)) + size)
    sums = mix(sums[first])
    short = np.flatnonzero((words.counts > 0) & (words.counts < size)) if short_texts else []
    if len(short):
        begin, count = words.offsets[short], words.counts[short]
        extra = np.zeros(len(short), np.uint64)
        for j, factor in enumerate(powers(size - 1)):
            has = count > j
            extra[has] += words.hash[begin[has] + j] * factor
        first = np.concatenate([first, begin])
        order = np.argsort(first, kind="stable")
        sums, first = np.concatenate([sums, mix(extra + count.astype(np.uint64))])[order], first[order]
    return sums, first


class HashTable:
    """Values of distinct non-negative 64-bit keys, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int):
        self.bits, self.default = max(4, int(len(keys) * 4).bit_length()), default
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, default, np.int64)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            taken, first = np.unique(slot[left], return_index=True)
            placed = left[first[self.keys[taken] == -1]]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            left = np.setdiff1d(left, placed)
            slot[left] = (slot[left] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _BASE) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], self.default)
        left = np.flatnonzero((there != keys) & (there != -1))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self.keys)
            there = self.keys[slot[left]]
            same = there == keys[left]
            out[left[same]] = self.values[slot[left[same]]]
            left = left[~same & (there != -1)]
        return out


def steps(texts: pa.Array, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges with at most `limit` bytes of text each, or one text."""
    _, offsets = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, hi
        lo = hi


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def other_columns(docs: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of docs whose names differ from `names`, which an operator writes itself."""
    taken = {name.lower() for name in names}
    return [name for name in docs.columns if name.lower() not in taken]


def with_text_columns(
    docs: DataFrame,
    text: str,
    fields: T.StructType,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
    keep: Sequence[str] | None = None,
    step_bytes: int = STEP_BYTES,
) -> DataFrame:
    """The columns `keep` (default: all) and new ones that `compute` derives from each batch.

    `compute` gets batches with a bounded amount of text in column `text`. An input column that
    bears the name of a new one is replaced.
    """
    names = other_columns(docs, fields.names)
    keep = [name for name in names if keep is None or name in keep]
    kept = docs.select(*[quoted(name) for name in keep])
    schema = T.StructType([*kept.schema.fields, *fields.fields])
    arrow = to_arrow_schema(fields)
    source = docs.select(*[quoted(name) for name in dict.fromkeys([*keep, text])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in steps(batch.column(text), step_bytes):
                part = batch.slice(lo, hi - lo)
                new = [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(compute(part), arrow)]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in keep), *new], names=schema.names)

    return source.mapInArrow(run, schema)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
