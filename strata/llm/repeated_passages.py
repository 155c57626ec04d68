"""Passages that several documents share, found with a sparse suffix array.

An anchor is a minimiser: a run of 20 words whose hash is the smallest of 31 neighbouring runs. Equal
text selects equal places, so any 50 words that two documents share hold an anchor of both, at the
same place. Only the suffixes that begin at anchors are kept, and of these only those whose anchor
several documents have.

Suffixes of equal anchors are sorted by the words after it, and neighbours are compared: how many
words they share to the right. All that share at least r words are a run of the sorted suffixes.
Within a run a match extends to the left as far as the words before the anchor agree, so that every
window of 50 words finds the smallest document id that has it. A document's repeated passages are
its windows that an earlier one holds.

Where an anchor occurs more often than one task can sort, its windows are looked up by their hashes
instead, each by itself. Both ways give the same passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.shared import join_groups, stored, unused_name
from strata.llm.word_arrays import Words, mix, quoted, shingles, split_words, steps, text_bytes, with_text_columns

MIN_WORDS = 50
ANCHOR_WORDS = 20
#: The most equal anchors whose windows one task compares; those of more are dealt out one by one.
BLOCK = 1 << 15
_SPANS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("first", "last", "earlier_id")]))


def _sliding(choose: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """choose.reduce over every window of `width` neighbours."""
    span, n = 1, len(x) - width + 1
    if n <= 0:
        return x[:0]
    while 2 * span <= width:
        x = choose(x[:-span], x[span:])
        span *= 2
    return choose(x[:n], x[width - span : width - span + n])


def anchors(words: Words, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of `size` words that is the smallest of a window of `width` runs."""
    hashes, first = shingles(words, size, short_texts=False)
    if len(hashes) < width:
        return hashes[:0], first[:0]
    owner = words.text_of()[first]
    lowest = _sliding(np.minimum, hashes, width)
    lowest[owner[: len(lowest)] != owner[width - 1 :]] = 0
    edge = np.zeros(width - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([edge, lowest, edge]), width) == hashes
    return hashes[chosen], first[chosen]


def _context(words: Words, at: np.ndarray, size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """24-bit hashes of the words before and after each run, nearest first; 0 beyond the text."""
    owner = np.searchsorted(words.offsets, at, side="right") - 1
    code = (words.hash >> np.uint64(40)).astype(np.uint32) | np.uint32(1)
    steps = np.arange(reach)
    out = []
    for place in (at[:, None] - 1 - steps, at[:, None] + size + steps):
        inside = (place >= words.offsets[owner][:, None]) & (place < words.offsets[owner + 1][:, None])
        near = np.where(inside, code[np.clip(place, 0, len(code) - 1)], 0).astype(">u4")
        out.append(np.ascontiguousarray(near.view(np.uint8).reshape(len(at), reach, 4)[:, :, 1:]).reshape(len(at), -1))
    return out[0], out[1]


def _fixed(rows: np.ndarray) -> pa.Array:
    size = rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * size), pa.py_buffer(rows)])


def find_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with passages of at least `min_words` words that a document of smaller id has too.

    Words are separated by ASCII white space, and A-Z are lower-cased. Returns `doc_id`,
    `text_hash` and `repeats`: the first and last word of each passage, from 0, and the smaller id.
    Ids are integers; a row without one takes part under its text's hash. Rows equal in id and text
    count as one document, and what a document repeats within itself does not count.
    """
    size, width = ANCHOR_WORDS, min_words - ANCHOR_WORDS + 1
    column = F.col(quoted(text))
    named = docs.select(F.coalesce(F.col(quoted(doc_id)).cast("long"), F.xxhash64(column)).alias("doc"), F.xxhash64(column).alias("text_hash"), column.alias("text"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            words = split_words(batch.column("text"))
            hashes, first = anchors(words, size, width)
            owner = np.searchsorted(words.offsets, first, side="right") - 1
            place = (first - words.offsets[owner]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *(batch.column(c).take(pa.array(owner)) for c in ("doc", "text_hash")), pa.array(place)], names=["key", "doc", "text_hash", "place"])

    anchored = stored(named.mapInArrow(select, "key long, doc long, text_hash long, place int"), "anchors")
    shared = anchored.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest < latest")
    shared = stored(shared.select("key", (F.col("n") > BLOCK).alias("large")), "shared-anchors")
    # Both ways read the same join, so that Spark shuffles the texts once.
    located = named.join(_places(anchored, shared), ["doc", "text_hash"])
    found = _in_small_groups(located, size, min_words)
    if not shared.where("large").isEmpty():
        found = found.union(_in_large_groups(located, size, min_words))
    grouped = found.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "last", "earlier_id")).alias("found"))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [_united(spans) for spans in batch.column("found").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text_hash"), pa.array(merged, _ARROW_SPANS)], names=["doc_id", "text_hash", "repeats"])

    return grouped.mapInArrow(unite, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text_hash", T.LongType()), T.StructField("repeats", _SPANS)]))


def _places(anchored: DataFrame, shared: DataFrame) -> DataFrame:
    """Where each document has anchors that others have too: those of small groups and those of large ones."""
    chosen = join_groups(anchored, shared, "key", "doc").where("large is not null")
    return chosen.groupBy("doc", "text_hash").agg(
        F.collect_set(F.when(~F.col("large"), F.col("place"))).alias("in_small"), F.collect_set(F.when(F.col("large"), F.col("place"))).alias("in_large"),
    )


def _anchor_words(batches: Iterator[pa.RecordBatch], places: str) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """Rows that have places in that column, with their words, the anchors' first words, and the row of each."""
    for batch in _small(batch.filter(pc.greater(pc.list_value_length(batch.column(places)), 0)) for batch in batches):
        words, found = split_words(batch.column("text")), batch.column(places)
        owner = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
        yield batch, words, words.offsets[owner] + found.flatten().to_numpy(), owner


def _in_small_groups(located: DataFrame, size: int, min_words: int) -> DataFrame:
    """Repeated passages around anchors of which one task can hold all that are equal."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, at, owner in _anchor_words(batches, "in_small"):
            hashes, first = shingles(words, size, short_texts=False)
            key = hashes[np.searchsorted(first, at)].view(np.int64)
            place = (at - words.offsets[owner]).astype(np.int32)
            for part in np.array_split(np.arange(len(at)), len(at) // 20_000 + 1):
                left, right = _context(words, at[part], size, min_words - size)
                ids = (batch.column(c).take(pa.array(owner[part])) for c in ("doc", "text_hash"))
                yield pa.RecordBatch.from_arrays([pa.array(key[part]), *ids, pa.array(place[part]), _fixed(left), _fixed(right)], names=["key", "doc", "text_hash", "place", "before", "after"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            yield _matches(table, size, min_words)

    rows = located.mapInArrow(extend, "key long, doc long, text_hash long, place int, before binary, after binary")
    return rows.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(compare, _FOUND)


def _in_large_groups(located: DataFrame, size: int, min_words: int) -> DataFrame:
    """Repeated passages around anchors of any number; each window finds its holder by itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, at, _ in _anchor_words(batches, "in_large"):
            hashes, first = shingles(words, min_words, short_texts=False)
            # A window is wanted if an anchor begins at one of its first words.
            anchors_before = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(words.hash)))])
            wanted = anchors_before[first + min_words - size + 1] > anchors_before[first]
            hashes, first = hashes[wanted], first[wanted]
            owner = np.searchsorted(words.offsets, first, side="right") - 1
            ids = (batch.column(c).take(pa.array(owner)) for c in ("doc", "text_hash"))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *ids, pa.array(first - words.offsets[owner])], names=["window", "doc", "text_hash", "first"])

    windows = located.mapInArrow(cut, "window long, doc long, text_hash long, first long")
    holders = windows.groupBy("window").agg(F.min("doc").alias("earlier_id"), F.max("doc").alias("latest")).where("earlier_id < latest").drop("latest")
    return join_groups(windows, holders, "window", "doc").where("earlier_id < doc").select("doc", "text_hash", "first", (F.col("first") + min_words - 1).alias("last"), "earlier_id")


_FOUND = "doc long, text_hash long, first long, last long, earlier_id long"
_ARROW_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("earlier_id", pa.int64())]))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in steps(batch.column("text")):
            yield batch.slice(lo, hi - lo)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows again, cut only between groups of equal key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column("key").to_numpy()
        begin = int(np.searchsorted(key, key[-1]))
        if held and (begin or held[-1].column("key")[-1].as_py() != key[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, begin)])
            held = []
        elif begin:
            yield pa.Table.from_batches([batch.slice(0, begin)])
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def _sorted_suffixes(key: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of suffixes by anchor and following words, and how many words each shares with the one before it.

    Suffixes of different anchors share -1 words.
    """
    n, reach, _ = after.shape
    spelled = np.concatenate([key.astype(">i8").view(np.uint8).reshape(n, 8), after.reshape(n, -1)], axis=1)
    order = np.argsort(np.ascontiguousarray(spelled).view(f"S{spelled.shape[1]}").ravel(), kind="stable")
    after, key = after[order], key[order]
    same = np.pad((after[1:] == after[:-1]).all(2), ((0, 0), (0, 1)))
    common = np.where(key[1:] == key[:-1], same.argmin(1), -1)
    return order, np.concatenate([[-1], common])


def _matches(table: pa.Table, size: int, min_words: int) -> pa.RecordBatch:
    """For each anchor, the passage around it that earlier documents have too; rows are sorted by key and doc."""
    key, doc, place = (table[c].to_numpy() for c in ("key", "doc", "place"))
    n, reach = len(key), min_words - size
    before, after = (np.frombuffer(b"".join(table[name].to_pylist()), np.uint8).reshape(n, reach, 3) for name in ("before", "after"))
    codes = before.astype(np.uint64)
    codes = codes[:, :, 0] << np.uint64(16) | codes[:, :, 1] << np.uint64(8) | codes[:, :, 2]
    # Column j has the hash of the j nearest words on the left.
    left = np.pad(np.cumsum(mix(codes + (np.arange(reach, dtype=np.uint64) << np.uint64(24))), axis=1, dtype=np.uint64), ((0, 0), (1, 0)))
    n_left, n_right = ((side.any(2)).sum(1) for side in (before, after))
    order, common = _sorted_suffixes(key, after)
    first, last, earlier = np.full(n, np.iinfo(np.int64).max), np.full(n, -1), doc.copy()
    run = np.empty(n, np.uint64)
    for j in range(reach + 1):
        run[order] = np.cumsum(common < reach - j)
        row = np.flatnonzero((n_left >= j) & (n_right >= reach - j))
        window = mix(left[row, j] + mix(run[row]))
        _, holder, of = np.unique(window, return_index=True, return_inverse=True)
        holder = doc[row[holder]][of]
        again = holder < doc[row]
        row, begin = row[again], place[row[again]].astype(np.int64) - j
        first[row], last[row] = np.minimum(first[row], begin), np.maximum(last[row], begin + min_words - 1)
        earlier[row] = np.minimum(earlier[row], holder[again])
    found = np.flatnonzero(last >= 0)
    ids = (pa.array(table[c].to_numpy()[found]) for c in ("doc", "text_hash"))
    return pa.RecordBatch.from_arrays([*ids, *(pa.array(x[found]) for x in (first, last, earlier))], names=["doc", "text_hash", "first", "last", "earlier_id"])


def _united(spans: list[dict]) -> list[dict]:
    """Overlapping or touching spans as one, with the smallest of their earlier ids."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["first"], s["last"])):
        if out and span["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
            out[-1]["earlier_id"] = min(out[-1]["earlier_id"], span["earlier_id"])
        else:
            out.append(dict(span))
    return out


def cut_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without the passages that a document of smaller id has too.

    Each passage goes with the white space after it. Documents without such passages stay as they
    are, and all columns are kept; a document that is nothing but repeats keeps an empty text.
    """
    repeats = find_repeated_passages(docs, doc_id=doc_id, text=text, min_words=min_words)
    column = F.col(quoted(text))
    row, hashed, spans, cut = (unused_name(docs, name) for name in ("row", "text_hash", "spans", "cut"))
    keyed = docs.withColumns({row: F.coalesce(F.col(quoted(doc_id)).cast("long"), F.xxhash64(column)), hashed: F.xxhash64(column)})
    joined = keyed.join(repeats.toDF(row, hashed, spans), [row, hashed], "left")

    def compute(batch: pa.RecordBatch) -> list:
        texts = batch.column(text)
        data, offsets = text_bytes(texts)
        words = split_words(texts)
        stays = np.ones(len(data), bool)
        for i, found in enumerate(batch.column(spans).to_pylist()):
            for span in found or ():
                next_word = words.offsets[i] + span["last"] + 1
                end = words.start[next_word] if next_word < words.offsets[i + 1] else offsets[i + 1]
                stays[words.start[words.offsets[i] + span["first"]] : end] = False
        ends = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int64)
        rest = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(data[stays]))
        return [pc.if_else(texts.is_null(), None, rest.cast(texts.type))]

    fields = T.StructType([T.StructField(cut, T.StringType())])
    done = with_text_columns(joined, text, fields, compute)
    return done.select(*[F.col(cut).alias(c) if c == text else F.col(quoted(c)) for c in docs.columns])


def documents_with_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more with earlier ones: how much, and with which."""
    found = find_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    words = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"] + 1)
    return found.select("doc_id", words.alias("n_repeated_words"), F.array_distinct("repeats.earlier_id").alias("earlier_ids"), "repeats")
