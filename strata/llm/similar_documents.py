"""Documents with similar word shingles, joined by signature trees.

A signature is a bitmap with one bit for each shingle, taken of its hash, so two documents can
share no more shingles than their bitmaps allow. A tree's nodes hold the OR of the bitmaps below
and the range of set sizes. Two trees are walked together: a pair of nodes whose largest possible
overlap is too small for any link is dropped with everything below it. What remains is compared
exactly.

Documents with equal sets are one class and enter once. The trees are walked twice:

1. Per shared min-hash, which brings similar documents together: of `min_hashes` independent ones, a
   pair at the threshold of 0.8 shares none with a chance of 0.2 ** min_hashes, 7e-12 by default. This
   walk sees bitmaps alone. What it takes for possible links joins the documents to clusters, and no
   link leads out of a cluster.
2. Per cluster, whose documents bring their whole sets. Shingles that only one of them has cannot be
   shared, so they stay out of the bitmaps, and each link is confirmed on the sets at once.

Only links that join different groups matter, so both walks report a spanning forest. Pages that are
all alike, but not alike enough, cost comparisons within their task and leave no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import connected_components
from strata.llm.shared import join_groups, stored, unused_name
from strata.llm.word_arrays import mix, powers, quoted, shingles, split_words, with_text_columns

SHINGLE_WORDS = 5
PERCENT = 80
MIN_HASHES = 16
#: The most signatures of one shared min-hash that a task compares; those of more are one cluster unseen.
BLOCK = 1 << 15
#: The most shingles of a cluster that a task takes from either side; larger clusters are cut into blocks.
BLOCK_SHINGLES = 1 << 21
_LEAF, _FANOUT = 32, 8
_SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
    T.StructField("min_hashes", T.ArrayType(T.LongType())), T.StructField("bits", T.BinaryType()),
])
_SET = T.StructType([T.StructField("set_id", T.LongType()), T.StructField("members", T.BinaryType())])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the offsets of each text's set."""
    words = split_words(texts)
    hashes, first = shingles(words, size)
    owner = words.text_of()[first]
    _, keep = np.unique(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    keep.sort()
    return hashes[keep], np.searchsorted(owner[keep], np.arange(len(texts) + 1))


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _bitmaps(hashes: np.ndarray, of: np.ndarray, sizes: np.ndarray, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap for each set, of at least 2 ** spread bits for each of its `sizes`; where each begins."""
    width = 1 << np.maximum(8, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) + spread)
    base = np.concatenate([[0], np.cumsum(width)])
    bits = np.zeros(base[-1], bool)
    bits[base[of] + (hashes & (width - 1).astype(np.uint64)[of]).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little"), base // 8


def signatures(docs: DataFrame, text: str, keep: list[str], size: int, min_hashes: int) -> DataFrame:
    """Set size, set id, min-hashes and a bitmap of 4 to 8 bits a shingle for each text."""
    seeds = mix(powers(min_hashes + 1)[1:]) | np.uint64(1)

    def compute(batch: pa.RecordBatch) -> list:
        hashes, offsets = shingle_sets(batch.column(text), size)
        count = np.diff(offsets)
        full = np.flatnonzero(count)
        lowest = np.zeros((len(full), min_hashes), np.int64)
        for k, seed in enumerate(seeds):
            if len(full):
                lowest[:, k] = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, offsets[full]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count > 0)]) * min_hashes, pa.int32()), pa.array(lowest.ravel()))
        return [count, _set_ids(hashes, offsets), lists, _binary(*_bitmaps(hashes, np.repeat(np.arange(len(count)), count), count, 2))]

    return with_text_columns(docs, text, _SIGNATURE, compute, keep)


class Tree:
    """Nodes over signatures sorted by set size, from leaves of _LEAF signatures up to a root.

    `held` is how many shingles of a set its bitmap stands for.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, held: np.ndarray):
        self.bits, self.sizes, self.held = bits, sizes, held
        self.slack = held - np.bitwise_count(bits).sum(1, dtype=np.int64)
        self.levels, step = [], _LEAF
        rows = (bits, sizes, held, self.slack)
        while True:
            at = np.arange(0, len(rows[0]), step)
            joins = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            rows = tuple(join.reduceat(x, at, axis=0) for join, x in zip(joins, rows))
            self.levels.append(rows)
            if len(at) == 1:
                break
            step = _FANOUT

    def close_leaves(self, percent: int) -> np.ndarray:
        """Pairs of leaves whose largest possible overlap could make a link, from the root down."""
        pairs = np.zeros((1, 2), np.int64)
        for level, (bits, least, most, slack) in zip(range(len(self.levels) - 1, -1, -1), reversed(self.levels)):
            if level < len(self.levels) - 1:
                below = np.arange(_FANOUT)
                grid = pairs[:, None, None, :] * _FANOUT + np.stack(np.meshgrid(below, below, indexing="ij"), -1)
                pairs = grid.reshape(-1, 2)
                pairs = pairs[(pairs[:, 0] <= pairs[:, 1]) & (pairs[:, 1] < len(bits))]
            kept = []
            for part in np.array_split(pairs, len(pairs) // 4096 + 1):
                a, b = part.T
                common = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64)
                most_shared = np.minimum(np.minimum(slack[a], slack[b]) + common, np.minimum(most[a], most[b]))
                kept.append(part[(100 + percent) * most_shared >= percent * (least[a] + least[b])])
            pairs = np.concatenate(kept)
        return pairs[np.lexsort((pairs[:, 0], pairs[:, 0] != pairs[:, 1]))]

    def possible(self, a: slice, b: slice, percent: int) -> np.ndarray:
        """Which signatures of two leaves could link."""
        common = np.bitwise_count(self.bits[a, None] & self.bits[None, b]).sum(2, dtype=np.int64)
        shared = np.minimum(self.slack[a, None], self.slack[None, b]) + common
        shared = np.minimum(shared, np.minimum(self.held[a, None], self.held[None, b]))
        return (100 + percent) * shared >= percent * (self.sizes[a, None] + self.sizes[None, b])


def spanning_links(
    sizes: np.ndarray, held: np.ndarray, bits: list[bytes], side: np.ndarray, percent: int, confirm: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """A spanning forest of the confirmed links, found by walking trees of equal bitmap width.

    Signatures with different non-negative sides belong to two blocks, and only pairs across them are
    wanted.
    """
    found: list[tuple[int, int]] = []
    group = np.arange(len(sizes))
    width = np.array([len(x) for x in bits])
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        # A set in the next wider class may still be close in size; its bitmap is folded in half.
        wider = np.flatnonzero((width == 2 * w) & (percent * sizes <= 100 * sizes[own].max()))
        members = np.concatenate([own, wider])
        if len(members) < 2:
            continue
        flat = np.frombuffer(b"".join(bits[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(wider):
            wide = np.frombuffer(b"".join(bits[i] for i in wider), np.uint64).reshape(len(wider), 2, -1)
            flat = np.concatenate([flat, wide[:, 0] | wide[:, 1]])
        order = np.argsort(sizes[members], kind="stable")
        members, tree = members[order], Tree(flat[order], sizes[members[order]], held[members[order]])
        folded = width[members] > w
        for p, q in tree.close_leaves(percent):
            a, b = slice(p * _LEAF, (p + 1) * _LEAF), slice(q * _LEAF, (q + 1) * _LEAF)
            left, right = members[a], members[b]
            open_ = (group[left][:, None] != group[right]) & ~(folded[a][:, None] & folded[b]) & ((side[left][:, None] != side[right]) | (side[left][:, None] < 0))
            if p == q:
                open_ = np.triu(open_, 1)
            if open_.any():
                open_ &= tree.possible(a, b, percent)
            for i, j in np.argwhere(open_):
                if group[left[i]] != group[right[j]] and confirm(left[i], right[j]):
                    found.append((left[i], right[j]))
                    group[group == group[right[j]]] = group[left[i]]
    return found


def _by_block(rows: DataFrame, order: list[str], link: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """The links `link` finds among the rows of each key and block, as pairs of their set ids."""

    def flush(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        ids = table["set_id"].to_numpy()
        pairs = np.array([(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in link(table)], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            key, block = batch.column("key").to_numpy(), batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1), len(key)]
            for a, b in zip(cuts, cuts[1:]):
                if last != (key[a], block[a]) and open_:
                    yield flush(open_)
                    open_ = []
                last = (key[a], block[a])
                open_.append(batch.slice(a, b - a))
        if open_:
            yield flush(open_)

    dealt = rows.repartition("key", "block").sortWithinPartitions("key", "block", *order)
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _possible_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links that the bitmaps of the rows of each key allow."""

    def link(table: pa.Table) -> list[tuple[int, int]]:
        sizes = table["n_shingles"].to_numpy()
        return spanning_links(sizes, sizes, table["bits"].to_pylist(), np.full(len(sizes), -1), percent, lambda i, j: True)

    return _by_block(rows.select("key", F.lit(0).alias("block"), "set_id", "n_shingles", "bits"), ["n_shingles", "set_id"], link)


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each key and block, compared member by member."""

    def link(table: pa.Table) -> list[tuple[int, int]]:
        members = table["members"].combine_chunks()
        sizes = np.array([len(x.as_buffer()) // 5 for x in members])
        short = np.frombuffer(b"".join(x.as_buffer() for x in members), np.uint8).reshape(-1, 5)
        hashes = np.zeros((len(short), 8), np.uint8)
        hashes[:, :5] = short
        hashes, of = hashes.view(np.uint64).ravel(), np.repeat(np.arange(len(sizes)), sizes)
        in_order = np.sort(hashes)
        common = in_order[1:][in_order[1:] == in_order[:-1]]
        kept = common[np.searchsorted(common, hashes).clip(max=max(len(common) - 1, 0))] == hashes if len(common) else np.zeros(len(hashes), bool)
        hashes, of = hashes[kept], of[kept]
        held = np.bincount(of, minlength=len(sizes))
        ends = np.concatenate([[0], np.cumsum(held)])
        data, base = _bitmaps(mix(hashes), of, sizes, 4)

        def confirm(i: int, j: int) -> bool:
            both = np.sort(np.concatenate([hashes[ends[i] : ends[i + 1]], hashes[ends[j] : ends[j + 1]]]))
            shared = np.count_nonzero(both[1:] == both[:-1])
            return 100 * shared >= percent * (sizes[i] + sizes[j] - shared)

        return spanning_links(sizes, held, [data[a:b].tobytes() for a, b in zip(base, base[1:])], table["side"].to_numpy(), percent, confirm)

    return _by_block(rows.select("key", "block", "side", "set_id", "members"), ["set_id"], link)


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal each cluster, with `blocks` blocks, so that every two of its blocks meet."""
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    return dealt.withColumn("block", block).withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")))


def similar_documents(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    min_hashes: int = MIN_HASHES,
) -> DataFrame:
    """Add `n_shingles` and `component_id` to the id of each document.

    Words are separated by ASCII white space, and A-Z are lower-cased. A document's set holds its
    distinct runs of `size` words; one of fewer words has its whole sequence as the only member.
    Two documents link when 100 * intersection >= percent * union. `component_id` is the smallest
    id reachable by links, or the document's own. A null or blank text has an empty set and links
    with nothing. Rows that repeat an id are rows of their own.
    """
    named = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    found = stored(signatures(named, "text", ["doc_id"], size, min_hashes), "signatures")
    classes = stored(
        found.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("min_hashes").alias("min_hashes"), F.first("bits").alias("bits")),
        "shingle-classes",
    )
    keys = classes.select("set_id", F.posexplode("min_hashes").alias("k", "lowest")).select("set_id", F.xxhash64("k", "lowest").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("set_id").alias("first")).where("n > 1")
    rows = join_groups(keys, shared, "key", "set_id").where("n is not null")
    near = rows.where(F.col("n") <= BLOCK).join(classes.select("set_id", "n_shingles", "bits"), "set_id")
    unseen = rows.where(F.col("n") > BLOCK).where("set_id != first").select(F.col("first").alias("a"), F.col("set_id").alias("b"))
    possible = stored(_possible_links(near, percent).union(unseen), "possible-links")

    clusters = connected_components(possible).withColumnsRenamed({"node": "set_id", "component": "key"})
    total = clusters.join(classes.select("set_id", "n_shingles"), "set_id").groupBy("key").agg(F.sum("n_shingles").alias("total"))
    blocks = total.select("key", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = _blocks(join_groups(clusters, blocks, "key", "set_id"))
    links = stored(_links(dealt.join(_members(named, classes, clusters, size), "set_id"), percent), "links")
    groups = connected_components(links)

    of_class = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = of_class.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("together")).where("together > 1")
    to_join = of_class.join(smallest, "component").select("set_id", "component_id")
    joined = join_groups(found.select("doc_id", "n_shingles", "set_id"), to_join, "set_id", "doc_id")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _members(docs: DataFrame, classes: DataFrame, clusters: DataFrame, size: int) -> DataFrame:
    """The sets in clusters, as 40-bit hashes, computed from one document of each class."""

    def compute(batch: pa.RecordBatch) -> list:
        hashes, offsets = shingle_sets(batch.column("text"), size)
        short = hashes.view(np.uint8).reshape(-1, 8)[:, :5]
        return [_set_ids(hashes, offsets), _binary(np.ascontiguousarray(short), offsets * 5)]

    wanted = clusters.select("set_id")
    ids = classes.join(wanted, "set_id").select(F.col("doc_id").alias("id")).distinct()
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    return stored(with_text_columns(texts, "text", _SET, compute, []).join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "shingle-sets")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    A row without an id stays only if no row of its group has one. Of rows with equal ids in one
    group one stays, and of rows that repeat both id and text, too, even if the text is null or blank.
    """
    doc_id, text = (F.col(quoted(options.pop(name, name))) for name in ("doc_id", "text"))
    row = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), F.xxhash64(text).alias("text_hash"))
    name = unused_name(docs, "row")
    keyed = docs.withColumn(name, row)
    found = similar_documents(keyed.select(F.col(name).alias("doc_id"), text.alias("text")), **options)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(name))
    return keyed.join(kept, keyed[name].eqNullSafe(kept[name]), "left_semi").dropDuplicates([name]).drop(name)
