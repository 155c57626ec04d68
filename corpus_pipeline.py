"""From raw documents to sampled training sequences.

Each stage works on what the one before it kept: documents of low quality go, one of each group of
near-duplicates stays, passages that an earlier document has are cut, documents that hold benchmark
passages go, and the rest is written in pieces of a tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import find_benchmark_passages
from strata.llm.folds import in_training_fold
from strata.llm.quality_classifier import score_quality, train_quality_model
from strata.llm.repeated_passages import cut_repeated_passages
from strata.llm.segmentation_sampling import sample_segmentations
from strata.llm.shared import stored
from strata.llm.similar_documents import keep_one_of_each_group

QUALITY = 0.3


def select_by(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows that meet a condition on what `judge` adds, whatever the other columns are called."""
    plain = docs.toDF(*[name if name in ("doc_id", "text") else f"column_{i}" for i, name in enumerate(docs.columns)])
    return judge(plain).where(condition).select(plain.columns).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(in_training_fold("doc_id"))
    model = train_quality_model(docs, labels)
    return select_by(docs, lambda d: score_quality(d, model), F.col("quality_score") >= QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of earlier documents; what consisted of nothing else goes."""
    cut = cut_repeated_passages(docs).withColumn("_length", F.length("text").cast("long"))
    emptied = (F.col("_length") == 0) & (F.col("n_chars") > 0)
    kept = cut.where(~F.coalesce(emptied, F.lit(False)))
    return kept.withColumn("n_chars", F.coalesce("_length", "n_chars")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return select_by(docs, lambda d: find_benchmark_passages(d, benchmark), F.col("n_hit") == 0)


def write_in_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document, by id; either decodes to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(docs, model, keep=["doc_id"])


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_shared_passages),
    ("benchmark passages", drop_contaminated),
    ("segmentations", write_in_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
