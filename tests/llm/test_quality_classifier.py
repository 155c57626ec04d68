import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm.quality_classifier import GRAMS, document_quality, feature_blocks, score_quality, train_quality_model


def test_features_never_span_texts():
    texts = [t or "" for t in ODD_TEXTS] + random_texts(20, 3)
    together = list(feature_blocks(pa.array(texts)))
    assert len(together) == len(GRAMS) + 2
    for i, text in enumerate(texts):
        for (features, offsets), (alone, ends) in zip(together, feature_blocks(pa.array([text]))):
            assert np.array_equal(features[offsets[i] : offsets[i + 1]], alone) and ends[1] == len(alone)


def test_learns_a_separable_rule_and_scores_odd_texts(spark):
    prose = random_texts(120, 1)
    texts = [t.replace(" ", " | ") if i % 2 else t for i, t in enumerate(prose)]
    docs = documents(spark, texts + ODD_TEXTS, ("Quality_Score",))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(81, None), (None, 1), (5000, 1), (3, 0)], "doc_id long, quality int")
    rows = score_quality(docs, train_quality_model(docs, labels)).orderBy("doc_id").collect()
    assert all((r["quality_score"] > 0.5) == (i % 2 == 0) for i, r in enumerate(rows[:120]) if len(texts[i].split()) > 5)
    assert all(0 <= r["quality_score"] <= 1 for r in rows)
    untaught = train_quality_model(docs, labels.limit(0))
    assert {r["quality_score"] for r in score_quality(docs, untaught).collect()} == {0.5}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r["quality"]: r["right"] for r in held.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.9 and right[1] > 0.97
