"""Ranked search: the best documents for each of many items, by the words they share.

Every document has a Bloom signature of its terms, and of those that occur at least 2 and 4 times.
The signatures of a block of documents are kept in slices: one bitmap over the documents for each bit.
The documents that may hold a term are those in all slices of its bits, so adding up term weights over
these bitmaps gives no document less than its true score. Only documents whose bound reaches an item's
lowest kept score are scored exactly.

Each task keeps the best documents that it saw, and the best of all tasks are found in two steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.chunk_cache import ragged
from strata.llm.word_arrays import ALPHANUMERIC, HashTable, mix, quoted, split_words, steps

#: Words of items that one pass over the documents searches for; more words mean more passes.
WORDS_PER_PASS = 1 << 20
#: Occurrences from which a term stands in the signature again.
LEVELS = (1, 2, 4)
#: Signature bits for each distinct term of the longest document of a block, and bits set for each entry.
_BITS, _HASHES = 32, 2
_PAIRS = 1 << 16
_SALTS = 64


@dataclass
class Items:
    """Items with their distinct terms; item i has terms starts[i] to starts[i] + counts[i] of `term`."""

    ids: pa.Array
    starts: np.ndarray
    counts: np.ndarray
    term: np.ndarray
    hashes: np.ndarray


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the weight of each item term."""

    n_documents: int
    n_terms: int
    weights: np.ndarray


class Terms:
    """Distinct terms of each text with their occurrences."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, ALPHANUMERIC)
        owner = words.text_of()
        self.sizes = words.counts
        self.keys, one, self.times = np.unique(self.key(owner, words.hash), return_index=True, return_counts=True)
        self.owner, self.hash = owner[one], words.hash[one]

    @staticmethod
    def key(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def times_in(self, owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """How often each text has a term."""
        key = self.key(owner, hashes)
        at = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.times[at], 0)


def _bits(hashes: np.ndarray, level: int, size: int) -> list[np.ndarray]:
    """The slices of each term at one level."""
    return [(mix(hashes + np.uint64(1 + level * _HASHES + i)) & np.uint64(size - 1)).astype(np.int64) for i in range(_HASHES)]


class Ranking:
    """The best `k` documents of each item among those added so far."""

    def __init__(self, items: Items, statistics: Statistics, k: int):
        self.items, self.statistics, self.k = items, statistics, k
        self.item = self.doc = self.score = np.zeros(0, np.int64)
        self.floor = np.zeros(len(items.starts), np.int64)
        self.weight = statistics.weights[items.term]

    def _impact(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of a document."""
        return 1_000_000_000 * times // (1000 * times + 20 * length)

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        """Take in more documents, in blocks of similar numbers of terms."""
        terms = Terms(texts)
        stats = self.statistics
        length = 50 + 50 * terms.sizes * stats.n_documents // max(stats.n_terms, 1)
        distinct = np.bincount(terms.owner, minlength=len(ids))
        size_class = np.ceil(np.log2(np.maximum(distinct, 16))).astype(np.int64)
        for c in np.unique(size_class[distinct > 0]):
            block = np.flatnonzero((size_class == c) & (distinct > 0))
            bound = self._bounds(terms, block, length[block], _BITS << int(c))
            open_ = (bound > 0) & (bound >= self.floor[:, None])
            # The documents of the highest bounds come first: they raise the score to beat.
            likely = open_.copy()
            if len(block) > self.k:
                likely &= bound >= np.partition(bound, len(block) - self.k, axis=1)[:, [len(block) - self.k]]
            self._score(terms, likely, block, ids, length)
            self._score(terms, open_ & ~likely & (bound >= self.floor[:, None]), block, ids, length)

    def _bounds(self, terms: Terms, block: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
        """For each item and document of the block, a number that its score does not exceed."""
        column = np.full(len(terms.sizes), -1)
        column[block] = np.arange(len(block))
        inside = np.flatnonzero(column[terms.owner] >= 0)
        most = np.zeros(len(terms.sizes), np.int64)
        np.maximum.at(most, terms.owner[inside], terms.times[inside])
        total, below = 0, 0
        for level, least in enumerate(LEVELS):
            entry = inside[terms.times[inside] >= least]
            if not len(entry):
                break
            bits = np.zeros((size, -(-len(block) // 8) * 8), bool)
            for place in _bits(terms.hash[entry], level, size):
                bits[place, column[terms.owner[entry]]] = True
            slices = np.packbits(bits, axis=1)
            first, second = _bits(self.items.hashes, level, size)
            held = np.unpackbits(slices[first] & slices[second], axis=1, count=len(block))
            sums = np.add.reduceat(held[self.items.term] * self.weight[:, None].astype(np.int32), self.items.starts, axis=0)
            top = most[block] if level == len(LEVELS) - 1 else np.minimum(most[block], LEVELS[level + 1] - 1)
            impact = self._impact(top, length)
            total, below = total + sums * np.maximum(impact - below, 0), np.maximum(impact, below)
        return total

    def _score(self, terms: Terms, chosen: np.ndarray, block: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        """Score the chosen pairs of item and document exactly, and keep the best of each item."""
        item, doc = np.nonzero(chosen)
        doc = block[doc]
        scores = [np.zeros(0, np.int64)]
        for part in np.array_split(np.arange(len(item)), len(item) // _PAIRS + 1):
            counts = self.items.counts[item[part]]
            at = ragged(self.items.starts[item[part]], counts)
            owner = np.repeat(doc[part], counts)
            gain = self.weight[at] * self._impact(terms.times_in(owner, self.items.hashes[self.items.term[at]]), length[owner])
            scores.append(np.add.reduceat(gain, np.cumsum(counts) - counts) if len(part) else scores[0])
        score = np.concatenate(scores)
        found = score > 0
        if not found.any():
            return
        item, doc, score = (np.concatenate([old, new[found]]) for old, new in ((self.item, item), (self.doc, ids[doc]), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        self.floor[item[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.item, self.doc, self.score = item[rank < self.k], doc[kept], score[kept]


def _read_items(items: DataFrame) -> Items:
    """Items from rows (item, texts), brought together on one machine; those without a term are left out."""
    table = items.toArrow().combine_chunks()
    lists = table["texts"].combine_chunks()
    words = split_words(lists.flatten() if len(lists) else pa.array([], pa.string()), ALPHANUMERIC)
    row = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())[words.text_of()] if len(table) else np.zeros(0, np.int64)
    hashes, term = np.unique(words.hash, return_inverse=True)
    row, term = np.divmod(np.unique(row * (len(hashes) + 1) + term), len(hashes) + 1)
    present, starts, counts = np.unique(row, return_index=True, return_counts=True)
    return Items(table["item"].combine_chunks().take(pa.array(present)), starts, counts, term, hashes)


def _statistics(texts: DataFrame, items) -> Statistics:
    """Counts over all texts. Only terms of items are counted one by one, so the result is small."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = items.value.hashes
        table = HashTable((hashes >> np.uint64(1)).astype(np.int64), np.arange(len(hashes)), len(hashes))
        # The last three places: other terms, documents with a term, and all their terms.
        totals = np.zeros(len(hashes) + 3, np.int64)
        for batch in batches:
            for lo, hi in steps(batch.column("text")):
                terms = Terms(batch.column("text").slice(lo, hi - lo))
                totals[: len(hashes) + 1] += np.bincount(table.get((terms.hash >> np.uint64(1)).astype(np.int64)), minlength=len(hashes) + 1)
                totals[-2:] += np.count_nonzero(terms.sizes), terms.sizes.sum()
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["place", "n"])

    rows = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    n_terms = len(items.value.hashes)
    totals = np.zeros(n_terms + 3, np.int64)
    totals[rows["place"].to_numpy()] = rows["n"].to_numpy()
    documents = int(totals[-2])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in totals[:n_terms].tolist()]
    return Statistics(documents, int(totals[-1]), np.array(weights, np.int64))


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    k: int = 50,
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """The `k` best documents for each item: `item_id`, `rank` from 1, `doc_id` and `score`.

    Terms are runs of ASCII letters (A-Z are lower-cased), digits and characters beyond ASCII. With N
    documents that have a term, df of them holding this one, a term weighs
    floor(1000 ln((2N + 2) / (2 df + 1))). A document in which it occurs tf times gets
    weight * (10^9 tf div (1000 tf + 20 m)) for it, where m is 50 plus 50 times the document's terms
    over those of an average one. Equal scores rank by ascending id, and a score of 0 is no result.

    Ids of documents are integers. A row without one counts for N and df, but is not returned. Rows
    that repeat an id are documents of their own. Items that share an id are one, with the terms of
    all their texts; a null id is an id. Null texts have no terms. Items are held in memory, at most
    about `words_per_pass` words at a time.
    """
    texts = docs.select(F.col(quoted(doc_id)).cast("long").alias("doc"), F.col(quoted(text)).cast("string").alias("text"))
    wanted = items.select(F.col(quoted(item_id)).alias("item"), F.col(quoted(item_text)).cast("string").alias("text"))
    n_words = wanted.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    passes = -(-n_words // words_per_pass) or 1
    grouped = wanted.groupBy("item").agg(F.collect_set("text").alias("texts"))
    found = [_one_pass(texts, grouped.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i), k) for i in range(passes)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return best.select(F.col("item").alias(item_id), "rank", F.col("doc").alias("doc_id"), "score")


def _one_pass(texts: DataFrame, items: DataFrame, k: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(_read_items(items))
    statistics = context.broadcast(_statistics(texts, shared))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(shared.value, statistics.value, k)
        for batch in batches:
            batch = batch.filter(batch.column("doc").is_valid())
            for lo, hi in steps(batch.column("text")):
                if len(shared.value.starts):
                    ranking.add(batch.column("doc").slice(lo, hi - lo).to_numpy(), batch.column("text").slice(lo, hi - lo))
        ids = shared.value.ids.take(pa.array(ranking.item))
        yield pa.RecordBatch.from_arrays([ids, pa.array(ranking.doc), pa.array(ranking.score)], names=["item", "doc", "score"])

    schema = T.StructType([items.schema["item"], T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())])
    best = texts.mapInArrow(search, schema)
    order = [F.col("score").desc(), F.col("doc")]
    salted = best.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(_SALTS)))
    first = salted.withColumn("rank", F.row_number().over(Window.partitionBy("item", "salt").orderBy(*order))).where(F.col("rank") <= k)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k).drop("salt")


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by the words they share."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
