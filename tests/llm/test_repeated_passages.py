import random

import pytest

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm import repeated_passages as module
from strata.llm.repeated_passages import cut_repeated_passages, find_repeated_passages
from strata.llm.shared import join_groups


def brute(texts, least=50):
    """Per document, the words inside runs of `least` words that a document of smaller id has."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        runs = [tuple(words[j : j + least]) for j in range(len(words) - least + 1)]
        inside = {j + k for j, run in enumerate(runs) if run in seen for k in range(least)}
        if inside:
            out[i] = inside
        seen.update(runs)
    return out


def sample():
    rng = random.Random(4)
    texts = random_texts(80, 9, longest=400)
    passages = [" ".join(random_texts(1, 100 + i, longest=200)[0].split() * 3).split()[:n] for i, n in enumerate([49, 50, 51, 60, 120, 90, 300])]
    for i in range(60):
        words = texts[i].split()
        at = rng.randint(0, len(words))
        texts[i] = " ".join(words[:at] + rng.choice(passages) + words[at:])
    return texts + [texts[0], texts[1].upper(), " ".join(passages[3])]


@pytest.mark.parametrize("block", [1 << 15, 4])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    texts = sample() + [t for t in ODD_TEXTS if t != "x " * 3000] * 2
    got = {r.doc_id: {k for s in r.repeats for k in range(s["first"], s["last"] + 1)} for r in find_repeated_passages(documents(spark, texts, ("repeats", "key"))).collect()}
    assert got == brute(texts)


@pytest.mark.parametrize("block", [1 << 15, 40])
def test_passages_around_a_frequent_notice(spark, monkeypatch, block):
    """Pairs share the words before a notice that many documents have, and differ behind it."""
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(8)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    notice = fresh(35)
    texts = [f"{fresh(40)} {notice} {fresh(40)}" for _ in range(300)]
    for _ in range(60):
        before = fresh(25)
        texts += [f"{fresh(20)} {before} {notice} {fresh(40)}" for _ in range(2)]
    rng.shuffle(texts)
    got = {r.doc_id: {k for s in r.repeats for k in range(s["first"], s["last"] + 1)} for r in find_repeated_passages(documents(spark, texts)).collect()}
    assert len(got) == 60 and got == brute(texts)


def test_cutting_leaves_the_first_copy_and_clean_documents(spark):
    texts = sample() + ODD_TEXTS
    docs = documents(spark, texts, ("_doc", "_repeats", "row", "text_hash", "spans", "cut"))
    cut = cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    rows = {r.doc_id: r.text for r in cut.collect()}
    found = brute(texts)
    for i, text in enumerate(texts):
        if i not in found:
            assert rows[i] == text
        else:
            assert rows[i].split() == [w for k, w in enumerate(text.split()) if k not in found[i]]
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_groups_are_not_broadcast(spark):
    rows, groups = spark.range(50).selectExpr("id % 7 AS key", "id"), spark.range(5).selectExpr("id AS key", "id * 10 AS tens")
    joined = join_groups(rows, groups, "key", "id")
    assert sorted((r.id, r.tens) for r in joined.collect()) == [(i, i % 7 * 10 if i % 7 < 5 else None) for i in range(50)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
