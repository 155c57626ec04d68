"""Benchmark decontamination: find passages of test items in documents by Wu-Manber search.

The alphabet is words, not characters: a pattern is a run of consecutive item words. A shift table
over blocks of two words tells how far a window can move without missing a pattern, so most
positions are never looked at. Where the shift is 0, the hash of the window's last words selects
the patterns that end alike, and a comparison of all words confirms the occurrence.

The texts of a batch are scanned together: their words form one sequence, cut into lanes whose
cursors move at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.word_arrays import (
    ALPHANUMERIC,
    Words,
    list_array,
    mix,
    powers,
    quoted,
    split_words,
    with_text_columns,
)

#: Patterns searched in one pass over the documents; more patterns mean more passes.
PATTERNS_PER_PASS = 2_000_000
_LANE = 256
_SPAN = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]))
FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_spans", _SPAN),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
])


class Patterns:
    """Search tables for patterns of one length, given as rows of word hashes."""

    def __init__(self, rows: np.ndarray, items: list[list[str]]):
        self.length = rows.shape[1]
        self.block = min(2, self.length)
        self.tail = min(4, self.length)
        bits = min(22, max(12, int(len(rows) * self.length).bit_length() + 2))
        self.down = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, self.length - self.block + 1, np.uint8 if self.length < 255 else np.int64)
        for last in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._blocks(rows.ravel(), np.arange(len(rows)) * self.length + last), self.length - 1 - last)
        tails = self._tails(rows.ravel(), np.arange(1, len(rows) + 1) * self.length - 1)
        order = np.argsort(tails, kind="stable")
        self.rows, self.tails = rows[order], tails[order]
        self.items = [items[i] for i in order]

    def _blocks(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        h = words[at]
        if self.block == 2:
            h = h + words[at - 1] * np.uint64(0x9E3779B97F4A7C15)
        return mix(h) >> self.down

    def _tails(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        h = np.zeros(len(at), np.uint64)
        for back, factor in enumerate(powers(self.tail)):
            h += words[at - back] * factor
        return mix(h)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every occurrence, and the pattern that occurs there."""
        n, m = len(words.hash), self.length
        at = np.arange(0, n, _LANE)
        stop = np.minimum(at + _LANE, n)
        at = np.maximum(at, m - 1)
        found = []
        while len(at := at[(live := at < stop)]):
            stop = stop[live]
            shift = self.shift[self._blocks(words.hash, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        begin = words.offsets[np.searchsorted(words.offsets, last, side="right") - 1]
        last = last[last - m + 1 >= begin]
        tails = self._tails(words.hash, last)
        lo, hi = np.searchsorted(self.tails, tails), np.searchsorted(self.tails, tails, side="right")
        first, pattern = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        left = np.flatnonzero(lo < hi)
        while len(left):
            here = last[left] - m + 1
            same = np.ones(len(left), bool)
            for j in range(m):
                same &= words.hash[here + j] == self.rows[lo[left], j]
            first.append(here[same])
            pattern.append(lo[left][same])
            lo[left] += 1
            left = left[lo[left] < hi[left]]
        return np.concatenate(first), np.concatenate(pattern)


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct runs of `window` consecutive words with the items they occur in.

    An item of fewer words, but not none, is one run. Items without text or id have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(1), ALPHANUMERIC)
            ids, rows = [], []
            for item, a, b in zip(batch.column(0).to_pylist(), words.offsets[:-1], words.offsets[1:]):
                size = min(window, b - a)
                for i in range(a, b - size + 1 if size else a):
                    ids.append(item)
                    rows.append(words.hash[i : i + size].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(rows, pa.binary())], names=["item", "words"])

    items = benchmark.select(F.col(quoted(item_id)).cast("string").alias("item"), F.col(quoted(text)).cast("string").alias("text")).dropna()
    return items.mapInArrow(run, "item string, words binary").groupBy("words").agg(F.collect_set("item").alias("items"))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    keep: list[str] | None = None,
    patterns_per_pass: int = PATTERNS_PER_PASS,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are runs of digits, letters a-z (A-Z are lower-cased) and characters beyond ASCII. Adds
    `n_words`, `n_hit` (words inside an occurrence), `hit_spans` (first and last word of each
    covered stretch, from 0) and `hit_items` (ids as text, sorted), replacing input columns of
    these names. A null text has no words; repeated documents are marked alike; without benchmark
    rows nothing is hit. The patterns are held in memory, at most `patterns_per_pass` at a time.
    """
    windows = item_windows(benchmark, item_id, item_text, window)
    passes = max(1, -(-windows.count() // patterns_per_pass))
    kept = docs.columns if keep is None else keep
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i).toArrow()
        tables = docs.sparkSession.sparkContext.broadcast(_by_length(part))
        last = i == passes - 1
        need = kept if last else [*kept, text]
        if i == 0:
            docs = with_text_columns(docs, text, FIELDS, _scan(text, tables, False), need)
        else:
            docs = _rescan(docs, text, tables, need)
    return docs


def _by_length(windows: pa.Table) -> list[tuple[np.ndarray, list[list[str]]]]:
    rows: dict[int, list] = {}
    for words, items in sorted(zip(windows["words"].to_pylist(), windows["items"].to_pylist())):
        rows.setdefault(len(words) // 8, []).append((words, items))
    return [(np.frombuffer(b"".join(w for w, _ in part), np.uint64).reshape(-1, size), [x for _, x in part]) for size, part in sorted(rows.items())]


def _rescan(docs: DataFrame, text: str, tables, keep: list[str]) -> DataFrame:
    """A further pass, whose hits join those found before."""
    before = docs.withColumn("_before", F.struct("hit_spans", "hit_items"))
    return with_text_columns(before, text, FIELDS, _scan(text, tables, True), [*keep, "_before"]).drop("_before")


def _scan(text: str, tables, again: bool):
    built: list[Patterns] = []

    def compute(batch: pa.RecordBatch) -> list:
        if not built:
            built.extend(Patterns(rows, items) for rows, items in tables.value)
        words = split_words(batch.column(text), ALPHANUMERIC)
        edge = np.zeros(len(words.hash) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(batch))]
        if again:
            for i, old in enumerate(batch.column("_before").to_pylist()):
                items[i].update(old["hit_items"])
                for span in old["hit_spans"]:
                    edge[words.offsets[i] + span["first"]] += 1
                    edge[words.offsets[i] + span["last"] + 1] -= 1
        for patterns in built:
            first, which = patterns.search(words)
            np.add.at(edge, first, 1)
            np.add.at(edge, first + patterns.length, -1)
            owner = np.searchsorted(words.offsets, first, side="right") - 1
            for i, k in np.unique(np.stack([owner, which], 1), axis=0):
                items[i].update(patterns.items[k])
        hit = np.cumsum(edge[:-1]) > 0
        owner = words.text_of()
        border = np.zeros(len(hit) + 1, bool)
        border[words.offsets] = True
        starts = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | border[1:-1]])[: len(hit)])
        ends = np.flatnonzero(hit & np.concatenate([~hit[1:] | border[1:-1], [True]])[: len(hit)])
        base = words.offsets[owner[starts]]
        spans = pa.StructArray.from_arrays([pa.array(starts - base, pa.int32()), pa.array(ends - base, pa.int32())], names=["first", "last"])
        return [
            words.counts,
            np.bincount(owner[hit], minlength=len(batch)),
            list_array(np.searchsorted(starts, words.offsets), spans),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        ]

    return compute


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in 10-word passages of benchmark items, and of which."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hit_items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
