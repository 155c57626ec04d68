import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from odd_rows import ODD_TEXTS, documents
from strata.llm.folds import in_training_fold
from strata.llm.languages import best_path, document_languages, identify_languages, train_language_model

#: Made up for the tests.
SENTENCES = {
    "en": "the cat and the dog were walking through the green garden when they heard another sound",
    "de": "der Hund und die Katze gingen durch den Garten als sie ein anderes Geräusch hörten",
    "ru": "кошка и собака гуляли по саду когда они услышали другой звук",
}


def test_path_equals_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 4, 4, 5, 10])
    scores = rng.normal(size=(10, 3)).astype(np.float32)
    path = best_path(scores, offsets, 1.5)
    for a, b in zip(offsets[:-1], offsets[1:]):
        value = lambda p: sum(scores[a + i, s] for i, s in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        assert tuple(path[a:b]) == max(itertools.product(range(3), repeat=b - a), key=value)


def test_mixed_and_odd_texts(spark):
    rng = random.Random(2)
    say = lambda lang, n: " ".join(rng.choices(SENTENCES[lang].split(), k=n))
    train = spark.createDataFrame([(say(lang, 30), lang) for lang in SENTENCES for _ in range(20)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = train_language_model(train)
    assert model.names == ["de", "en", "ru"]
    texts = [say("en", 30), f"{say('de', 20)}. {say('en', 8)}", say("ru", 5), "123 ... !", *ODD_TEXTS]
    rows = identify_languages(documents(spark, texts, ("lang_pred",)), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["en", "de", "ru", "und"]
    assert [tuple(s) for s in rows[1].lang_spans] == [("de", 0, 19), ("en", 20, 27)]
    assert all(r.lang_pred == "und" and r.lang_score == 0 for r in rows if not any(c.isalpha() for c in r.text or ""))
    empty = train_language_model(train.limit(0))
    assert {r.lang_pred for r in identify_languages(documents(spark, texts), empty).collect()} == {"und"}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where(~in_training_fold("doc_id"))
    right = document_languages(spark, folder).join(known.dropna(), "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] > 0.97 and right[1] > 150
