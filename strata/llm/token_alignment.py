"""How the tokens of two tokenizers line up, and which pairs of tokens usually do.

Both tokenizers spell the same bytes. Where tokens of both end at the same byte, the text is cut into
groups, and two tokens whose bytes overlap are linked. A pair of token ids counts the documents that
hold it linked.

The counts stand in dense vectors. A first pass over the texts finds the distinct pairs and each
task's counts. A minimal perfect hash gives every pair a slot of its own, tasks add up their counts
by slot, and the vectors are summed in a tree. A second pass aligns the texts again and looks up the
count of each link; the pair is kept with its slot and compared.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from strata.llm.byte_bpe import ByteBpe
from strata.llm.chunk_cache import ChunkCache, distinct, flat, ragged
from strata.llm.minimal_hash import MinimalHash, build_shard
from strata.llm.shared import stored, unused_name
from strata.llm.token_counts import byte_letters
from strata.llm.word_arrays import quoted, steps, text_bytes, with_text_columns

#: Pairs that one task hashes, and shards of pairs whose counts a task holds in one pass.
SHARD_PAIRS, SHARDS_PER_PASS = 1 << 17, 1 << 7
#: Distinct pairs that a task counts before it hands them on.
_HELD = 1 << 22
#: Parts in which the count vectors of a shard are summed before the last sum.
_BRANCHES = 16
_BEFORE = T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
FIELDS = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")),
    *_BEFORE.fields, T.StructField("groups", T.StringType()),
])


class TokenPair:
    """Two tokenizers: a byte-level one, which gets a space before each text, and one of pieces, which adds it."""

    def __init__(self, byte_level: str, pieces: bytes):
        definition = json.loads(byte_level)
        vocab, letters = definition["model"]["vocab"], byte_letters()
        merges = [x if isinstance(x, list) else x.split(" ") for x in definition["model"]["merges"]]
        special = {x["content"] for x in definition["added_tokens"]}
        spell = lambda token: bytes(letters[c] for c in token)
        if any(vocab[a + b] >= vocab[c + d] for (a, b), (c, d) in zip(merges, merges[1:])):
            raise ValueError("the ids of a byte-level vocabulary must have the order of its merges")
        self.first = ByteBpe({spell(token): i for token, i in vocab.items() if token not in special})
        self.second = other = SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = self.first.sizes
        b_bytes = [
            bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()
            for i in range(other.get_piece_size())
        ]
        self.b_sizes = np.array([len(x) for x in b_bytes])
        self.b_data, self.b_starts = np.frombuffer(b"".join(b_bytes), np.uint8), np.cumsum(self.b_sizes) - self.b_sizes
        if any(" " in token.decode(errors="replace").lstrip(" ") for token in b_bytes):
            raise ValueError("pieces must not hold a space after another character")

    def align(self, chunks: list[str]) -> tuple[Alignment, np.ndarray]:
        """Tokens of both sides for texts that begin with a space; which of them both spell byte by byte.

        The others have no tokens.
        """
        blank = [self.second.piece_to_id("▁")]
        found = self.second.encode([chunk[1:] for chunk in chunks], num_threads=1)
        b_counts, b = flat([ids if chunk != " " else blank for ids, chunk in zip(found, chunks)])
        data, offsets = text_bytes(pa.array(chunks, pa.string()))
        of = np.repeat(np.arange(len(chunks)), b_counts)
        same = np.bincount(of, self.b_sizes[b], len(chunks)) == np.diff(offsets)
        fits = same[of]
        spelled = self.b_data[ragged(self.b_starts[b[fits]], self.b_sizes[b[fits]])]
        at = np.repeat(np.arange(len(chunks)), np.diff(offsets))
        same[at[same[at]][spelled != data[same[at]]]] = False
        b, b_counts = b[same[of]], np.where(same, b_counts, 0)
        a_counts, a = self.first.encode_chunks([chunk if ok else "" for ok, chunk in zip(same.tolist(), chunks)])
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros(int(a_end[-1]) + 1 if len(a) else 1, np.int8)
        ends[a_end] = 1
        ends[b_end] += 2
        ends = ends[np.flatnonzero(ends)]
        in_a, in_b = ends & 1, ends >> 1
        offsets = (np.concatenate([[0], np.cumsum(x)]) for x in (a_counts, b_counts))
        return Alignment(a, b, *offsets, np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b, ends == 3), same

    def codes(self, links: Alignment) -> np.ndarray:
        """One number for the pair of ids of each link."""
        return links.a[links.left].astype(np.int64) * len(self.b_sizes) + links.b[links.right]


@dataclass
class Alignment:
    """Tokens of both sides for consecutive texts, and the links between them in text order."""

    a: np.ndarray
    b: np.ndarray
    a_offsets: np.ndarray
    b_offsets: np.ndarray
    #: Token of each side in each link, and whether a group ends with it.
    left: np.ndarray
    right: np.ndarray
    closes: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return (np.searchsorted(self.a_offsets, self.left, side="right") - 1).astype(np.int64)


def _decimals(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digits of the numbers 0 to n - 1 in one array; where each begins, and its length."""
    texts = [b"%d" % i for i in range(n)]
    sizes = np.array([len(x) for x in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


def write_groups(links: Alignment, decimals: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Groups as bytes 'a1,a2|b1;a3|b2,b3;': ids of both sides in order. Where each text's end, and all."""
    digits, starts, sizes = decimals
    last_a, last_b = links.left[links.closes], links.right[links.closes]
    # A group's tokens of the one side stand before those of the other.
    place_a = np.arange(len(links.a)) + np.concatenate([[0], last_b + 1])[np.searchsorted(last_a, np.arange(len(links.a)))]
    place_b = np.arange(len(links.b)) + np.append(last_a, 0)[np.searchsorted(last_b, np.arange(len(links.b)))] + 1
    ids, mark = np.zeros(len(links.a) + len(links.b), np.int64), np.full(len(links.a) + len(links.b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = links.a, links.b
    mark[place_a[last_a]], mark[place_b[last_b]] = ord("|"), ord(";")
    end = np.cumsum(sizes[ids] + 1)
    out = np.zeros(end[-1] if len(end) else 0, np.uint8)
    inner = np.ones(len(out), bool)
    inner[end - 1] = False
    out[end - 1], out[inner] = mark, digits[ragged(starts[ids], sizes[ids])]
    return np.concatenate([[0], end])[links.a_offsets + links.b_offsets], out


def _spaced(texts: pa.Array) -> pa.Array:
    """A space before each text; a null or empty one stays empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))


@dataclass
class CountTable:
    """Counts of the pairs in some of all shards, by slot."""

    hash: MinimalHash
    first_shard: int
    n_shards: int
    keys: np.ndarray
    counts: np.ndarray

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """The count of each pair, or 0 if it is in another shard."""
        shard = codes % self.n_shards - self.first_shard
        own = np.flatnonzero((shard >= 0) & (shard < len(self.hash.sizes)))
        slot = self.hash.slots(codes[own], shard[own])
        known = self.keys[slot] == codes[own]
        out = np.zeros(len(codes), np.int64)
        out[own[known]] = self.counts[slot[known]]
        return out


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(codes), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


def _table(spark: SparkSession, partial: DataFrame, functions: DataFrame, first: int, n_shards: int) -> CountTable:
    """Hash and summed counts of the shards from `first` on that one pass looks up."""
    own = F.col("shard").between(first, first + SHARDS_PER_PASS - 1)
    rows = functions.where(own).orderBy("shard").toArrow()
    parts = [(np.frombuffer(s, np.int64), np.frombuffer(w, np.uint64)) for s, w in zip(rows["sizes"].to_pylist(), rows["words"].to_pylist())]
    table = CountTable(MinimalHash.join(parts), first, n_shards, np.frombuffer(b"".join(rows["pairs"].to_pylist()), np.int64), np.zeros(0, np.int64))
    shared = spark.sparkContext.broadcast(table.hash)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_ = shared.value
        vector = np.zeros(len(hash_), np.int64)
        for batch in batches:
            codes, n = batch.column("pair").to_numpy(), batch.column("n").to_numpy()
            np.add.at(vector, hash_.slots(codes, batch.column("shard").to_numpy() - first), n)
        cuts = hash_.first_slots()
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            if vector[lo:hi].any():
                yield pa.RecordBatch.from_arrays([pa.array([first + i], pa.int32()), pa.array([vector[lo:hi].tobytes()], pa.binary())], names=["shard", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, counts in zip(batch.column("shard").to_pylist(), batch.column("counts")):
                vector = np.frombuffer(counts.as_buffer(), np.int64)
                sums[shard] = sums[shard] + vector if shard in sums else vector
        for shard, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([vector.tobytes()], pa.binary())], names=["shard", "counts"])

    vectors = partial.where(own).mapInArrow(count, "shard int, counts binary")
    branch = F.pmod(F.spark_partition_id(), F.lit(_BRANCHES))
    vectors = vectors.withColumn("branch", branch).repartition("shard", "branch").drop("branch").mapInArrow(add, "shard int, counts binary")
    summed = vectors.repartition("shard").mapInArrow(add, "shard int, counts binary").orderBy("shard").toArrow()
    table.counts = np.frombuffer(b"".join(summed["counts"].to_pylist()), np.int64)
    return table


def _distinct_pairs(pair: TokenPair):
    """Whether a chunk is misspelled, and the distinct pairs linked in it."""

    def compute(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        links, same = pair.align(chunks)
        width = len(pair.a_sizes) * len(pair.b_sizes)
        of, codes = np.divmod(distinct(links.text_of * width + pair.codes(links)), width)
        return (~same).astype(np.int64)[:, None], np.bincount(of, minlength=len(chunks)), codes

    return compute


def count_pairs(docs: DataFrame, tokenizers, *, text: str = "text") -> list[CountTable]:
    """How many documents hold each pair of token ids linked, in one table for each pass.

    `tokenizers` is a broadcast of the two definitions. A table holds at most SHARDS_PER_PASS shards
    of about SHARD_PAIRS pairs, whatever the number of documents.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(*tokenizers.value)
        width = len(pair.a_sizes) * len(pair.b_sizes)
        chunks = ChunkCache(_distinct_pairs(pair))
        codes, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for lo, hi in steps(batch.column(0)):
                rows, offsets = chunks(_spaced(batch.column(0).slice(lo, hi - lo)))
                ends, found = chunks.lists(rows, offsets)
                whole = chunks.sums(rows, offsets)[:, 0] == 0
                of = np.repeat(np.arange(len(whole)), np.diff(ends))
                once = distinct((of * width + found)[whole[of]]) % width
                codes.append(once)
                counts.append(np.ones(len(once), np.int64))
                held += len(once)
                if held > _HELD:
                    codes, counts = ([x] for x in _merged(codes, counts))
                    held = 0
                    if len(codes[0]) > _HELD:
                        yield pa.RecordBatch.from_arrays([pa.array(codes[0]), pa.array(counts[0])], names=["pair", "n"])
                        codes, counts = [codes[0][:0]], [counts[0][:0]]
        keys, sums = _merged(codes, counts)
        for lo in range(0, len(keys), _HELD):
            yield pa.RecordBatch.from_arrays([pa.array(keys[lo : lo + _HELD]), pa.array(sums[lo : lo + _HELD])], names=["pair", "n"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, pairs in zip(batch.column("shard").to_pylist(), batch.column("pairs")):
                keys = pairs.values.to_numpy()
                sizes, words = build_shard(keys)
                slots = MinimalHash.join([(sizes, words)]).slots(keys, np.zeros(len(keys), np.int64))
                in_order = np.empty_like(keys)
                in_order[slots] = keys
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (sizes, words, in_order))], names=["shard", "sizes", "words", "pairs"])

    found = stored(docs.select(F.col(quoted(text)).cast("string")).mapInArrow(find, "pair long, n long"), "token-pairs")
    pairs = stored(found.select("pair").distinct(), "distinct-pairs")
    n_shards = max(1, -(-pairs.count() // SHARD_PAIRS))
    shard = (F.col("pair") % n_shards).cast("int")
    sharded = pairs.groupBy(shard.alias("shard")).agg(F.collect_list("pair").alias("pairs"))
    functions = stored(sharded.mapInArrow(build, "shard int, sizes binary, words binary, pairs binary"), "pair-hashes")
    partial = found.withColumn("shard", shard)
    return [_table(docs.sparkSession, partial, functions, first, n_shards) for first in range(0, n_shards, SHARDS_PER_PASS)]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and of one of pieces (b) in every text.

    Both arguments are paths, read where the job starts. Adds `n_a`, `n_b`, `n_groups`, `n_links`,
    `n_best` (links whose pair counts as many documents as any pair of its a token, ties included),
    `count_sum` (document counts over all links) and `groups`, written as 'a1,a2|b1;a3|b2,b3'. Input
    columns of these names are replaced. Special tokens in a text are ordinary text. A text that is
    null or empty, or that one of the two does not spell byte by byte, has no tokens: zeros, and
    empty groups. Repeated rows count as documents of their own.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level, encoding="utf-8") as file, open(pieces, "rb") as model:
        tokenizers = context.broadcast((file.read(), model.read()))
    n_pieces = len(TokenPair(*tokenizers.value).b_sizes)
    tables = count_pairs(docs, tokenizers, text=text)
    best = np.zeros(1, np.int64)
    for table in tables:
        token = table.keys // n_pieces
        best = np.pad(best, (0, max(0, int(token.max(initial=0)) + 1 - len(best))))
        np.maximum.at(best, token, table.counts)
    best = context.broadcast(best)
    kept = docs.columns if keep is None else keep
    before = unused_name(docs, "found_before")
    for i, table in enumerate(tables):
        last = i == len(tables) - 1
        if i:
            docs = docs.withColumn(before, F.struct("n_best", "count_sum"))
        need = [*kept, *([before] if i else []), *([] if last else [text])]
        docs = with_text_columns(docs, text, FIELDS, _look_up(text, tokenizers, context.broadcast(table), best, before if i else None), need)
    return docs.drop(before)


def _look_up(text: str, tokenizers, table, best, before: str | None):
    built: list[ChunkCache] = []

    def judge(pair: TokenPair):
        """Whether a chunk is misspelled, its counts, and its groups in writing."""
        decimals = _decimals(max(len(pair.a_sizes), len(pair.b_sizes)))

        def compute(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            links, same = pair.align(chunks)
            of, n = links.text_of, len(chunks)
            counts = table.value.look_up(pair.codes(links))
            is_best = (counts > 0) & (counts == best.value[links.a[links.left]])
            numbers = [~same, np.diff(links.a_offsets), np.diff(links.b_offsets)]
            numbers += [np.bincount(x, minlength=n) for x in (of[links.closes], of, of[is_best])]
            sums = np.zeros(n, np.int64)
            np.add.at(sums, of, counts)
            ends, written = write_groups(links, decimals)
            return np.stack([*numbers, sums], 1).astype(np.int64), np.diff(ends), written

        return compute

    def compute(batch: pa.RecordBatch) -> list:
        if not built:
            built.append(ChunkCache(judge(TokenPair(*tokenizers.value))))
        rows, offsets = built[0](_spaced(batch.column(text)))
        whole = built[0].sums(rows, offsets)[:, 0] == 0
        # A text with a misspelled chunk has no tokens at all.
        kept = np.repeat(whole, np.diff(offsets))
        rows, offsets = rows[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
        numbers = built[0].sums(rows, offsets)[:, 1:]
        if before:
            for i in range(2):
                numbers[:, 4 + i] += batch.column(before).field(i).to_numpy()
        ends, written = built[0].lists(rows, offsets)
        stays = np.ones(len(written), bool)
        stays[ends[1:][np.diff(ends) > 0] - 1] = False  # the mark after a text's last group
        ends = np.concatenate([[0], np.cumsum(stays)])[ends].astype(np.int64)
        groups = pa.LargeStringArray.from_buffers(len(whole), pa.py_buffer(ends), pa.py_buffer(written[stays]))
        return [*numbers.T, groups]

    return compute


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document; the groups as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
