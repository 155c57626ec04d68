import math
import re
from collections import Counter

import pytest

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [word.translate(LOWER) for word in TERM.findall(text or "")]


def expected(texts, items, k):
    """Every document scored for every item."""
    held = [Counter(terms(text)) for text in texts]
    n_docs, total = sum(bool(x) for x in held), sum(sum(x.values()) for x in held)
    df = Counter(term for x in held for term in x)
    rows = []
    for item, text in items.items():
        scores = []
        for doc, found in enumerate(held):
            score = 0
            for term in set(terms(text)) & found.keys():
                m = 50 + 50 * sum(found.values()) * n_docs // total
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("words_per_pass", [1 << 20, 60])
def test_equals_brute_force(spark, words_per_pass):
    texts = ODD_TEXTS + random_texts(700, 1, vocabulary=150, longest=60) + random_texts(40, 2, longest=900)
    texts += texts[20:120] + ["déjà-VU one"] * 9
    items = {f"i{n}": text for n, text in enumerate(random_texts(12, 3, vocabulary=300, longest=25) + [None, "", "!?", "ONE Déjà one", "nothing-like-it"])}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = rank_documents(documents(spark, texts, ("rank", "score", "item")).repartition(5), table, k=20, words_per_pass=words_per_pass)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(texts, items, 20)


def test_repeated_items_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "red apple"), (None, "green apple"), (2, "green pear"), (2, "green pear")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "pear"), ("a", "green"), ("a", "apple"), ("a", "green")], "item_id string, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, 2), (None, 2, 2), ("a", 1, 1), ("a", 2, 2), ("a", 3, 2)], key=str)


def test_empty_tables(spark):
    docs, items = documents(spark, ["one two"]), spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
