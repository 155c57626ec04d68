import os
import sys

import pytest

from odd_rows import ODD_TEXTS, documents, random_texts

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    prose = random_texts(60, 1, longest=200)
    shared, secret = " ".join(random_texts(1, 7)[0].split() * 80).split()[:80], random_texts(1, 8, longest=99)[0].split()[:15]
    assert len(secret) >= 10
    fresh = random_texts(2, 30, longest=300)
    texts = [*prose, *(t.replace(" ", " | ") for t in prose), prose[0], f"{fresh[0]} {' '.join(shared)}", f"{fresh[1]} new {' '.join(shared)} end", " ".join(secret) + " tail", *ODD_TEXTS]
    documents(spark, texts, ("n_hit",)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(secret))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, tables):
    docs = before = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == before.columns and {r.n_hit for r in docs.collect()} == {"was here"}, name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert sum(60 <= i < 120 for i in kept[0]) < 5 and sum(i < 60 for i in kept[0]) > 55
    assert 120 in kept[0] and 120 not in kept[1]
    assert len(kept[2][122]) < len(kept[1][122]) and kept[2][121] == kept[1][121]
    assert 123 in kept[2] and 123 not in kept[3]


def test_run_and_empty_tables(spark, tables, tmp_path):
    assert corpus_pipeline.run(spark, tables).where("size(segmentations) > 0").count() > 40
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
