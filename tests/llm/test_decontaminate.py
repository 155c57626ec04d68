import random
import re

import pytest

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm.decontaminate import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == parts[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [1_000_000, 40])
def test_equals_brute_force(spark, per_pass):
    rng = random.Random(5)
    items = list(enumerate(random_texts(12, 1, longest=30))) + [(12, "Short item"), (13, "one"), (14, None), (15, "--"), (16, "déjà vu"), (0, "repeated id")]
    texts = ODD_TEXTS + random_texts(40, 2)
    for i in range(15, 50):
        passage = words(rng.choice(items)[1])
        start = rng.randint(0, max(0, len(passage) - 12))
        texts[i] = f"{texts[i]} {' '.join(passage[start : start + rng.randint(5, 25)]).upper()}, {texts[i][:50]}"
    got = find_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), patterns_per_pass=per_pass)
    assert {"doc_id", "text", "source", "score"} <= set(got.columns) and got.columns.count("n_words") == 1
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_hit, r.hit_items) == brute(text, items, 10), i
        assert sum(s["last"] - s["first"] + 1 for s in r.hit_spans) == r.n_hit


def test_empty_tables(spark):
    docs, items = documents(spark, ["some text", None]), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark_passages(docs, items).orderBy("doc_id").collect()] == [(2, 0), (0, 0)]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
