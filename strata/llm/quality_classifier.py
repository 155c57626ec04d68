"""Text quality by supervised subword embeddings.

Words and character n-grams are hashed into a table of learned vectors. A document is the average
of its features' vectors, and a softmax layer turns that average into class probabilities. Both are
trained together by stochastic gradient descent. For scoring, the softmax weights are multiplied
into the table once, so a feature costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.folds import in_training_fold
from strata.llm.word_arrays import mix, powers, quoted, split_words, steps, text_bytes, with_text_columns

BUCKETS = 1 << 16
DIMENSIONS = 8
#: Lengths in bytes of the character n-grams, which may span a space.
GRAMS = (2, 3, 4)
#: The most labelled documents that one model is trained on.
TRAINING_ROWS = 4000
FIELDS = T.StructType([T.StructField("quality_score", T.DoubleType())])


def feature_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets in blocks, each with the offsets of every text: character n-grams, words, repeats.

    Letters keep their case. A word equal to one of the two before it adds the feature "repeat".
    """
    data, offsets = text_bytes(texts)
    wide = data.astype(np.uint64)
    for size in GRAMS:
        sums = np.zeros(max(len(data) - size + 1, 0), np.uint64)
        for j in range(size):
            sums += wide[j : j + len(sums)] << np.uint64(8 * j)
        ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
        bounds = np.minimum(np.stack([offsets[:-1], ends], 1), len(sums))
        inside = np.zeros(len(sums) + 1, np.int8)
        np.add.at(inside, bounds[:, 0], 1)
        np.add.at(inside, bounds[:, 1], -1)
        sums = sums[np.cumsum(inside[:-1]) > 0]
        yield _bucket(sums + np.uint64(size << 56)), np.concatenate([[0], np.cumsum(bounds[:, 1] - bounds[:, 0])])
    words = split_words(texts, lower=False)
    yield _bucket(words.hash), words.offsets
    repeat = np.zeros(len(words.hash), bool)
    for back in (1, 2):
        repeat[back:] |= words.hash[back:] == words.hash[: max(len(words.hash) - back, 0)]
    at = np.flatnonzero(repeat)
    yield np.zeros(len(at), np.int64), np.searchsorted(at, words.offsets)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


class QualityModel:
    """Feature vectors and a two-class softmax layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
        self.weights = np.zeros((DIMENSIONS, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str], labels: list[int], epochs: int = 4, rate: float = 0.5, seed: int = 7) -> QualityModel:
        rng = np.random.default_rng(seed)
        bags = []
        for text in texts:
            features = np.concatenate([block for block, _ in feature_blocks(pa.array([text], pa.string()))])
            which, counts = np.unique(features, return_counts=True)
            bags.append((which.astype(np.int32), (counts / max(len(features), 1)).astype(np.float32)))
        total, done = epochs * len(bags), 0
        for _ in range(epochs):
            for i in rng.permutation(len(bags)):
                step = np.float32(rate * (1 - done / total))
                done += 1
                which, share = bags[i]
                rows = self.vectors[which]
                mean = share @ rows
                logits = mean @ self.weights + self.bias
                odds = np.exp(logits - logits.max())
                error = odds / odds.sum()
                error[labels[i]] -= 1
                back = self.weights @ error
                self.weights -= step * np.outer(mean, error)
                self.bias -= step * error
                # Shares of a long text are tiny; relative to the largest, all texts teach alike.
                self.vectors[which] = rows - step * np.outer(share / share.max() if len(share) else share, back)
        return self

    def table(self) -> tuple[np.ndarray, float]:
        """What each feature adds to the log-odds of class 1, and the part without features."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), float(self.bias[1] - self.bias[0])


def score_texts(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for features, offsets in feature_blocks(texts):
        sums = np.concatenate([[0], np.cumsum(table[features], dtype=np.float64)])
        total += sums[offsets[1:]] - sums[offsets[:-1]]
        count += np.diff(offsets)
    return 1 / (1 + np.exp(-(bias + total / np.maximum(count, 1))))


def train_quality_model(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model on at most `rows` labelled documents, chosen by the hash of their ids.

    `labels` has the id and a label of 0 or 1; other labels and null texts are left out. Without
    any labelled document the model scores every text 0.5.
    """
    chosen = (
        labels.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(label)).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    )
    texts = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen), "id").toArrow().sort_by([("id", "ascending"), ("label", "ascending"), ("text", "ascending")])
    return QualityModel().fit(sample["text"].to_pylist(), sample["label"].to_pylist())


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `quality_score`, the probability of label 1, from 0 to 1.

    A null text scores like an empty one. An input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.table())
    return with_text_columns(docs, text, FIELDS, lambda batch: [score_texts(batch.column(text), *shared.value)], keep)


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of each document, learned from the labelled documents outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.where(in_training_fold("doc_id")))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", (~in_training_fold("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
