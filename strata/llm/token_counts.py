"""Token counts of a byte-level BPE vocabulary, by merging many pre-tokens at once.

The distinct pre-tokens of a batch are held as one ragged numpy array of symbols. In each round
every sequence merges its own lowest-rank pair, wherever it occurs; a sequence without a known
pair is done, and its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.word_arrays import HashTable, text_bytes, with_text_columns

#: How byte-level BPE vocabularies split text before any merge.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIELDS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
#: Pre-tokens whose counts a task remembers; beyond that it starts anew.
REMEMBERED = 400_000
_NONE = np.int64(2**62)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """Ranks of symbol pairs, and the symbol that each pair becomes."""

    def __init__(self, definition: dict):
        model, steps = definition["model"], definition.get("pre_tokenizer") or {}
        flags = [x for x in definition["added_tokens"] if x["lstrip"] or x["rstrip"] or x["single_word"]]
        if model["type"] != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or definition.get("normalizer") or flags:
            raise ValueError("only byte-level BPE vocabularies without normaliser or prefix space are supported")
        vocab = model["vocab"]
        self.special = [x["content"] for x in definition["added_tokens"]]
        self.byte_id = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_id[byte] = vocab[letter]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.result = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = HashTable(keys, np.arange(len(keys)), _NONE)

    def count(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each non-empty pre-token."""
        data, offsets = text_bytes(pa.array(pieces, pa.large_string()))
        symbols = self.byte_id[data]
        owner = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        counts = np.diff(offsets)
        ranks = self._pairs(symbols, owner)
        while len(symbols):
            start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            length = np.diff(np.append(start, len(owner)))
            lowest = np.minimum.reduceat(ranks, start)
            counts[owner[start]] = length
            live = np.repeat(lowest < _NONE, length)
            lowest = np.repeat(lowest, length)[live]
            symbols, owner, ranks = symbols[live], owner[live], ranks[live]
            if not len(symbols):
                break
            hit = ranks == lowest
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (place - run) % 2 == 1  # in a run such as "aaa" the pairs overlap: every other one merges
            at = np.flatnonzero(hit)
            symbols[at] = self.result[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            ranks[at] = -1
            ranks[at[at > 0] - 1] = -1
            symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
            new = np.flatnonzero(ranks == -1)
            ranks[new] = self._pairs(symbols, owner, new)
        return counts

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Ranks of the pairs that begin at the given symbols; a sequence's last symbol has none."""
        at = np.arange(len(symbols)) if at is None else at
        out = np.full(len(at), _NONE, np.int64)
        inner = np.flatnonzero(at + 1 < len(symbols))
        inner = inner[owner[at[inner]] == owner[at[inner] + 1]]
        out[inner] = self.ranks.get(symbols[at[inner]] << 32 | symbols[at[inner] + 1])
        return out


class TokenCounter:
    """Counts tokens of texts and remembers the counts of recent pre-tokens."""

    def __init__(self, definition: str):
        self.table = MergeTable(json.loads(definition))
        self.split = regex.compile(PRE_TOKEN).findall
        special = "|".join(regex.escape(x) for x in sorted(self.table.special, key=len, reverse=True))
        self.parts = regex.compile(special).split if special else lambda text: [text]
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        pieces: list[str] = []
        ends, extra = [0], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = self.parts(text or "")
            extra[i] = len(parts) - 1
            for part in parts:
                pieces += self.split(part)
            ends.append(len(pieces))
        new = list(set(pieces) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(pieces))
        if new:
            self.known.update(zip(new, self.table.count(new).tolist()))
        counts = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[ends]) + extra


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of each text, as the vocabulary file's own library counts.

    `tokenizer` is the path of a byte-level BPE definition in JSON, read on the driver. No begin or
    end tokens are added; a special token's string inside a text counts as one token. A null or
    empty text has none. Input columns of these names are replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    counter: list[TokenCounter] = []

    def compute(batch: pa.RecordBatch) -> list:
        if not counter:
            counter.append(TokenCounter(definition.value))
        texts = batch.column(text)
        return [np.diff(text_bytes(texts)[1]), counter[0](texts.to_pylist())]

    return with_text_columns(docs, text, FIELDS, compute, keep)


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of `limit` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, keep=["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
