"""Language identification of mixed texts: script ranges, word scores and a Viterbi path.

Each word is scored under every language by its letter trigrams and as a whole, with frequencies
counted over labelled documents. A word's script excludes languages that do not use it. The best
path through the words of a text, where changing the language costs a penalty, labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.folds import in_training_fold
from strata.llm.word_arrays import list_array, mix, quoted, steps, with_text_columns

#: First code points of blocks of letters and the number of the script that begins there.
#: 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian, 5 Hebrew, 6 Arabic, 7 Indic, 8 Thai and Lao, 9 Georgian,
#: 10 Hangul, 11 Kana, 12 Han, 0 any other.
SCRIPT_STARTS = (
    (0x0041, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0900, 7),
    (0x0E00, 8), (0x0F00, 0), (0x10A0, 9), (0x1100, 10), (0x1200, 0), (0x1E00, 1), (0x1F00, 2),
    (0x2000, 0), (0x3040, 11), (0x3100, 0), (0x3400, 12), (0xA000, 0), (0xAC00, 10), (0xD7B0, 0),
    (0xF900, 12), (0xFB00, 0), (0x20000, 12),
)
SCRIPTS = 13
BUCKETS = 1 << 15
#: A language uses a script if at least this share of its training words is in it.
SCRIPT_SHARE = 0.01
FIELDS = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("lang_score", T.DoubleType()),
    T.StructField("lang_spans", T.ArrayType(T.StructType([
        T.StructField("lang", T.StringType()), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
    ]))),
])
_LETTERS: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def word_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters: word offsets of each text, scripts, feature buckets and each word's first feature.

    The features of a word are the trigrams of its lower-case letters between two borders, and the
    word as a whole.
    """
    lower = [(t or "").lower() for t in texts]
    ends = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lower])])
    code = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = letters()[code]
    start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    end = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
    offsets = np.searchsorted(start, ends)
    edge, script = np.array(SCRIPT_STARTS, np.int64).T
    scripts = np.concatenate([[0], script])[np.searchsorted(edge, code[start], side="right")]
    # Borders become 0, so the trigram around letter i is code[i - 1], code[i], code[i + 1].
    border = np.concatenate([[0], np.where(inside, code, 0), [0]]).astype(np.uint64)
    at = np.flatnonzero(inside)
    grams = mix(border[at] << np.uint64(42) | border[at + 1] << np.uint64(21) | border[at + 2])
    length = end - start
    first = np.concatenate([[0], np.cumsum(length)])
    whole = mix(np.add.reduceat(grams, first[:-1]) * np.uint64(3)) if len(start) else grams
    buckets = np.insert((grams & np.uint64(BUCKETS - 1)).astype(np.int64), first[1:], (whole & np.uint64(BUCKETS - 1)).astype(np.int64))
    return offsets, scripts, buckets, first[:-1] + np.arange(len(start))


class LanguageModel:
    """Log-probabilities of feature buckets and allowed scripts of each language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        """counts: per language the BUCKETS feature counts, then word counts by script."""
        self.names = names
        grams, scripts = counts[:, :BUCKETS] + 0.2, counts[:, BUCKETS:]
        self.log = np.ascontiguousarray(np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32))
        self.uses = (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)).T

    def word_scores(self, scripts: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros((0, len(self.names)), np.float32)
        scores = np.add.reduceat(self.log[buckets], first, axis=0)
        allowed = self.uses[scripts]
        allowed |= ~allowed.any(1, keepdims=True)
        return np.where(allowed, scores, scores - np.float32(1000))


def best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its text; all texts advance together."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    begin, live = offsets[:-1][order], np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
    changes, best = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int32)
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(live):
        at, own = begin[:n] + t, value[:n]
        top = own.argmax(1)
        jump = own[np.arange(n), top] - np.float32(penalty)
        changes[at], best[at] = own < jump[:, None], top
        value[:n] = np.maximum(own, jump[:, None]) + scores[at]
    path = np.zeros(len(scores), np.int32)
    state = value.argmax(1)
    for t in range(len(live) - 1, -1, -1):
        n = live[t]
        at = begin[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(changes[at, state[:n]], best[at], state[:n])
    return path


def train_language_model(docs: DataFrame, *, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count word features per language over all rows that have a text and a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lo, hi in steps(batch.column(0)):
                part = batch.slice(lo, hi - lo)
                offsets, scripts, buckets, first = word_features(part.column(0).to_pylist())
                langs = np.array(part.column(1).to_pylist(), object)
                of_word = np.repeat(langs, np.diff(offsets))
                of_bucket = np.repeat(of_word, np.diff(np.append(first, len(buckets))))
                for name in set(langs):
                    total = counts.setdefault(name, np.zeros(BUCKETS + SCRIPTS, np.int64))
                    total[:BUCKETS] += np.bincount(buckets[of_bucket == name], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts[of_word == name], minlength=SCRIPTS)
        for name, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])], names=["lang", "bucket", "n"])

    labelled = docs.select(F.col(quoted(text)).alias("text"), F.col(quoted(lang)).cast("string").alias("lang")).dropna()
    table = labelled.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(table["lang"].to_pylist(), object)
    names = sorted(set(langs))
    counts = np.zeros((len(names), BUCKETS + SCRIPTS))
    counts[np.searchsorted(names, langs.astype(str)) if names else [], table["bucket"].to_numpy()] = table["n"].to_numpy()
    return LanguageModel(names, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text", penalty: float = 12.0, keep: list[str] | None = None) -> DataFrame:
    """Label each text with its main language and with spans of words in one language.

    Adds `lang_pred` (the language of most letters' words; `und` without any letter, for null texts
    and for an empty model), `lang_score` (its share of the words, from 0 to 1) and `lang_spans`
    (language, first and last word from 0), replacing input columns of these names. Ties go to the
    language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    undetermined = ("und", 0.0, [])

    def compute(batch: pa.RecordBatch) -> list:
        model: LanguageModel = shared.value
        if not model.names:
            return [pa.array([x] * len(batch), f) for x, f in zip(undetermined, (pa.string(), pa.float64(), _SPANS))]
        texts = batch.column(text)
        offsets, scores = [0], []
        for lo, hi in steps(texts):
            ends, scripts, buckets, first = word_features(texts.slice(lo, hi - lo).to_pylist())
            offsets.extend((ends[1:] + offsets[-1]).tolist())
            scores.append(model.word_scores(scripts, buckets, first))
        offsets = np.array(offsets)
        path = best_path(np.concatenate(scores), offsets, penalty)
        owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
        votes = np.bincount(owner * len(model.names) + path, minlength=len(batch) * len(model.names)).reshape(len(batch), -1)
        total = votes.sum(1)
        names = np.array([*model.names, "und"], object)
        turn = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])])[: len(path)])
        last = np.append(turn[1:], len(path))[: len(turn)] - 1
        base = offsets[owner[turn]]
        spans = pa.StructArray.from_arrays(
            [pa.array(names[path[turn]], pa.string()), pa.array(turn - base, pa.int32()), pa.array(last - base, pa.int32())], names=["lang", "first", "last"]
        )
        return [
            pa.array(names[np.where(total > 0, votes.argmax(1), len(model.names))], pa.string()),
            votes.max(1) / np.maximum(total, 1),
            list_array(np.searchsorted(turn, offsets), spans),
        ]

    return with_text_columns(docs, text, FIELDS, compute, keep, step_bytes=32 << 20)


_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of each document, by a model of the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_language_model(docs.where(in_training_fold("doc_id")))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", (~in_training_fold("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
