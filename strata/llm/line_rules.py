"""Line-first cleaning: drop lines that are not prose, then reject documents that lose too much.

Every line is judged by itself: repeated lines, navigation bars, boilerplate phrases, symbol noise
and stuttering words fail. What remains is the clean text. A document is rejected when the failed
lines held too much of it, or when it fails the base rules on length and repetition.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.llm.word_arrays import hash_runs, mix, shingles, split_words, text_bytes, with_text_columns

FIELDS = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("lost_share", T.DoubleType()),
    T.StructField("clean_text", T.StringType()),
])

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that seldom end a word of prose.
NOISE_ENDS = np.isin(np.arange(256), list(b"#*$%&|<>=~^_+{}[]\\/@"))
#: Single-character words that separate the entries of a menu.
SEPARATORS = np.isin(np.arange(256), list(b"|<>/"))
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie policy|"
    rb"use[sd]? cookies|accept cookies|enable javascript|subscribe to our|sign up for our|click here|"
    rb"copyright \(c\)|permission is hereby granted",
    re.IGNORECASE,
)


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its owner has it earlier, and how often its owner has it."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, back, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), bool)
    earlier[first] = False
    return earlier, counts[back]


def judge_lines(
    docs: DataFrame,
    *,
    text: str = "text",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_lost_share: float = 0.3,
    keep: list[str] | None = None,
) -> DataFrame:
    """Clean each text line by line and judge the document.

    Adds counts of the whole text (`n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`), `base_failed` (too few words, or too many inside repeated 3-word runs),
    `clean_text` (the text without failed lines), `lost_share` (share of word characters in failed
    lines) and `kept`. A null text counts as empty: it has no words and is not kept. Input columns
    of these names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list:
        texts = batch.column(text)
        rows = len(texts)
        data, offsets = text_bytes(texts)
        words = split_words(texts, lower=False)
        owner = words.text_of()
        # Lines: each ends after its line feed or with its text.
        breaks = data == 10
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        begins[1:] |= breaks
        line_start = np.flatnonzero(begins[:-1])
        line_owner = np.searchsorted(offsets, line_start, side="right") - 1
        length = np.add.reduceat(~breaks, line_start, dtype=np.int64) if len(data) else np.zeros(0, np.int64)
        line_of = np.searchsorted(line_start, words.start, side="right") - 1
        count = lambda chosen: np.bincount(line_of[chosen], minlength=len(line_start))
        size = count(slice(None))
        line_hash = np.zeros(len(line_start), np.uint64)
        line_hash[length > 0] = hash_runs(data[~breaks], length[length > 0])
        worded = np.flatnonzero(size)
        repeated = np.zeros(len(line_start), bool)
        repeated[worded] = _distinct(line_owner[worded], line_hash[worded])[0]

        runs, first = shingles(words, 3, short_texts=False)
        often = first[_distinct(owner[first], runs)[1] > 1]
        in_run = np.zeros(len(words.hash) + 2, bool)
        for j in range(3):
            in_run[often + j] = True

        last = data[words.end - 1]
        before = data[np.maximum(words.end - 2, 0)]
        single = words.end - words.start == 1
        shout = (last == 33) & (before == 33) & ~single
        stutter = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (line_of[1:] == line_of[:-1])])[: len(last)]
        bars = count(single & SEPARATORS[last])
        failed = repeated | ((bars >= 2) & (bars >= 0.2 * size))
        failed |= (size >= 5) & (count(NOISE_ENDS[last] | shout) >= 0.3 * size)
        failed |= (size >= 5) & (count(stutter) >= 0.3 * size)
        phrases = np.fromiter((m.start() for m in BOILERPLATE.finditer(data)), np.int64)
        failed[np.searchsorted(line_start, phrases, side="right") - 1] = True

        inside = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = inside[words.end] - inside[words.start]
        total = np.bincount(owner, chars, rows)
        lost = np.bincount(owner, chars * failed[line_of], rows) / np.maximum(total, 1)
        n_words, n_repeat = words.counts, np.bincount(owner[in_run[: len(owner)]], minlength=rows)
        base_failed = (n_words < min_words) | (n_repeat > max_repeat_share * n_words)
        stays = np.repeat(~failed, np.diff(np.append(line_start, len(data))))
        ends = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int64)
        clean = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(ends), pa.py_buffer(data[stays]))
        per_text = lambda flags: np.concatenate([[0], np.cumsum(flags)])
        symbols = per_text(SYMBOLS[data])
        return [
            n_words, total.astype(np.int64), symbols[offsets[1:]] - symbols[offsets[:-1]],
            np.bincount(line_owner[repeated], minlength=rows), n_repeat,
            base_failed, ~base_failed & (lost <= max_lost_share), lost, clean,
        ]

    return with_text_columns(docs, text, FIELDS, compute, keep)


def line_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts and the keep-or-reject verdict of each document."""
    return judge_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"]).drop("clean_text")
