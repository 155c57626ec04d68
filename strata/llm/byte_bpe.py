"""Byte-level BPE: the token ids of texts, and the texts that ids stand for.

A vocabulary is a list of byte strings with their ranks, which are their ids. A text is split into
pre-tokens, and within each the two neighbours merge that together have the lowest rank, the
leftmost of equals first, until no two neighbours make a token.

Pre-tokens of similar length stand in one padded matrix, a row each. In a round every row merges its
own leftmost pair of minimum rank, found by hashed lookups of pairs. Each row thus gets one symbol
shorter, so the matrix is compacted by a column, and rows without a pair leave it.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.chunk_cache import ChunkCache, flat, ragged
from strata.llm.token_counts import PRE_TOKEN
from strata.llm.word_arrays import HashTable, list_array, other_columns, quoted, with_text_columns

FIELDS = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
#: The longest pre-tokens, in bytes, of each matrix; longer ones merge by a queue of their pairs.
WIDTHS = (4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_CELLS = 1 << 20
_NONE = np.int64(2**31 - 1)
_PAD = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


class ByteBpe:
    """Encodes and decodes with one vocabulary, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_id = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.merged = HashTable(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs)), _NONE)
        spelled: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            spelled[rank] = token
        self.sizes = np.array([-1 if x is None else len(x) for x in spelled])
        self.data = np.frombuffer(b"".join(x or b"" for x in spelled), np.uint8)
        self.starts = np.cumsum(self.sizes.clip(0)) - self.sizes.clip(0)
        self.split = regex.compile(PRE_TOKEN).findall
        self.chunks = ChunkCache(lambda chunks: (np.zeros((len(chunks), 0), np.int64), *self.encode_chunks(chunks)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids end, from 0 on, and the ids of all texts."""
        return self.chunks.lists(*self.chunks(texts))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each text, and all tokens in order; each pre-token is merged once."""
        # A chunk of a space and letters is one pre-token; most are.
        pieces = [[chunk] if chunk[1:].isalpha() and chunk[0] == " " else self.split(chunk) for chunk in chunks]
        number: dict[str, int] = {}
        n_pieces, of = flat([[number.setdefault(piece, len(number)) for piece in own] for own in pieces])
        counts, ids = self.encode_pieces(list(number))
        ends = np.concatenate([[0], np.cumsum(counts[of])])[np.concatenate([[0], np.cumsum(n_pieces)])]
        return np.diff(ends), ids[ragged((np.cumsum(counts) - counts)[of], counts[of])]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each non-empty pre-token, and all tokens in order."""
        data = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.ranks.get(x, _PAD) for x in data), np.int64, len(data))
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        counts = np.ones(len(data), np.int64)
        found = [(np.flatnonzero(whole != _PAD), whole[whole != _PAD])]
        least = 0
        for widest in WIDTHS:
            rows = np.flatnonzero((whole == _PAD) & (sizes > least) & (sizes <= widest))
            least = widest
            for part in np.array_split(rows, len(rows) * widest // _CELLS + 1):
                if len(part):
                    symbols = np.full((len(part), int(sizes[part].max())), _PAD, np.int64)
                    inside = np.arange(symbols.shape[1]) < sizes[part][:, None]
                    symbols[inside] = self.byte_id[np.frombuffer(b"".join(data[i] for i in part), np.uint8)]
                    tokens = self.merge_rows(symbols)
                    counts[part] = (tokens != _PAD).sum(1)
                    found.append((np.repeat(part, counts[part]), tokens[tokens != _PAD]))
        for i in np.flatnonzero((whole == _PAD) & (sizes > least)):
            tokens = self.merge_long(self.byte_id[np.frombuffer(data[i], np.uint8)])
            counts[i] = len(tokens)
            found.append((np.full(len(tokens), i), tokens))
        owner = np.concatenate([x for x, _ in found])
        return counts, np.concatenate([x for _, x in found])[np.argsort(owner, kind="stable")]

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """The tokens of each row of symbols; rows are padded at their ends."""
        symbols, done = symbols.copy(), np.full_like(symbols, _PAD)
        place = np.arange(len(symbols))
        rank = self._rank(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1 and len(symbols):
            row, at = np.arange(len(symbols)), rank.argmin(1)
            lowest = rank[row, at]
            live = lowest < _NONE
            if not live.all():
                done[place[~live], : symbols.shape[1]] = symbols[~live]
                symbols, rank, place, at, lowest = (x[live] for x in (symbols, rank, place, at, lowest))
                row = row[: len(symbols)]
            symbols[row, at] = lowest
            symbols, rank = _without(symbols, at + 1), _without(rank, at)
            for pair in (at - 1, at):
                has = np.flatnonzero((pair >= 0) & (pair < rank.shape[1]))
                rank[has, pair[has]] = self._rank(symbols[has, pair[has]], symbols[has, pair[has] + 1])
        done[place, : symbols.shape[1]] = symbols
        return done

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours make, or _NONE."""
        out = np.full(left.shape, _NONE)
        both = right != _PAD
        out[both] = self.merged.get(left[both] << 32 | right[both])
        return out

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The tokens of one pre-token of any length, in time that grows little faster than it."""
        rank = [*self._rank(symbols[:-1], symbols[1:]).tolist(), int(_NONE)]
        ids, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [r << 40 | i for i, r in enumerate(rank) if r < _NONE]
        heapq.heapify(queue)
        while queue:
            lowest, i = divmod(heapq.heappop(queue), 1 << 40)
            if rank[i] != lowest:
                continue
            gone = after[i]
            ids[i], ids[gone], rank[gone] = lowest, _PAD, int(_NONE)
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0:
                    right = after[left]
                    rank[left] = self.pairs.get(ids[left] << 32 | ids[right], int(_NONE)) if right < n else int(_NONE)
                    if rank[left] < _NONE:
                        heapq.heappush(queue, rank[left] << 40 | left)
        ids = np.array(ids)
        return ids[ids != _PAD]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all rows of ids, and where each row ends among them."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.sizes) or self.sizes[ids].min() < 0):
            raise ValueError("an id is not in the vocabulary")
        sizes = self.sizes[ids]
        return self.data[ragged(self.starts[ids], sizes)], np.concatenate([[0], np.cumsum(sizes)])[offsets]


def _without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The matrix without one cell of each row."""
    stays = np.ones(rows.shape, bool)
    stays[np.arange(len(rows)), at] = False
    return rows[stays].reshape(len(rows), rows.shape[1] - 1)


def encode_texts(docs: DataFrame, ranks: str, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `token_ids`, the ids of each text, in place of an input column of that name.

    `ranks` is the path of a rank file, read where the job starts. No special tokens are added or
    looked for, so their strings are ordinary text. A null or empty text has an empty list.
    """
    codec = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    built: list[ByteBpe] = []

    def compute(batch: pa.RecordBatch) -> list:
        if not built:
            built.append(ByteBpe(codec.value))
        return [list_array(*built[0].encode(batch.column(text)))]

    return with_text_columns(docs, text, FIELDS, compute, keep)


def decode_ids(docs: DataFrame, ranks: str, *, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add `decoded`, the bytes that each list of ids stands for, in place of a column of that name.

    They are bytes and not text, since a list may begin or end within a character. A null list gives
    null and an empty one no bytes; an id outside the vocabulary is an error.
    """
    codec = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    keep = [name for name in other_columns(docs, ["decoded"]) if keep is None or name in keep]
    schema = T.StructType([*docs.select(*map(quoted, keep)).schema.fields, T.StructField("decoded", T.BinaryType())])
    source = docs.select(*map(quoted, keep), F.col(quoted(ids)).cast("array<int>").alias("_decoded_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec_ = ByteBpe(codec.value)
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch.column(len(keep)).value_lengths().fill_null(0).to_numpy())])
            lo = 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + _CELLS, side="right")) - 1)
                part = batch.slice(lo, hi - lo)
                lists = part.column(len(keep))
                data, offsets = codec_.decode(lists.flatten().to_numpy(), ends[lo : hi + 1] - ends[lo])
                decoded = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.compute.if_else(lists.is_null(), None, decoded)], names=schema.names)
                lo = hi

    return source.mapInArrow(run, schema)


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the bytes that they decode to, as a count and two digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks, keep=["doc_id"])
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
