import random
import re

import numpy as np
import pytest

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm import similar_documents as module
from strata.llm.components import connected_components
from strata.llm.similar_documents import keep_one_of_each_group, similar_documents


def brute_sets(texts):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    return out


def brute_components(texts):
    sets, own = brute_sets(texts), list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                low, high = sorted((own[i], own[j]))
                own = [low if c == high else c for c in own]
    return [(len(s), c) for s, c in zip(sets, own)]


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(["new", "other", "NEW", "x"])
    return " ".join(words)


@pytest.mark.parametrize("block, shingles", [(1 << 15, 1 << 21), (8, 1000)])
def test_equals_brute_force(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", shingles)
    rng = random.Random(11)
    base = random_texts(60, 5, longest=300)
    texts = ODD_TEXTS + base
    for text in base:
        texts += [edited(rng, text, rng.randint(0, 6)) for _ in range(rng.choice([0, 1, 2, 4]))]
    texts += [edited(rng, base[0] * 3, rng.randint(1, 9)) for _ in range(70)] + [base[1]] * 40 + [base[2].upper()]
    rng.shuffle(texts)
    rows = similar_documents(documents(spark, texts, ("component_id", "set_id"))).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute_components(texts)


def test_pages_of_a_template_just_below_the_threshold(spark):
    """All pairs of the first pages have a similarity of about 0.787; a few others link."""
    rng = random.Random(2)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    frame = fresh(304)
    pages = [" ".join(frame + fresh(40)) for _ in range(1500)]
    pages += [page + " more words" for page in pages[:5]]
    docs = documents(spark, pages)
    found = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert found == {i: i if i < 1500 else i - 1500 for i in range(1505)}


def test_documents_that_stay(spark):
    text = " ".join(map(str, range(40)))
    docs = documents(spark, [text, "other", None, text, "", text + " 40"], ("row", "_row", "Row_"))
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == [0, 1, 2, 4]
    assert keep_one_of_each_group(docs).columns == docs.columns
    assert similar_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_repeated_rows(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (None, a), (None, b), (None, b + " more"), (2, c), (2, c), (2, c + " more"), (3, None), (3, None), (None, None)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in kept) == [(0, "-"), (0, "b"), (1, "a"), (2, "c"), (3, "-")]


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 200), (202, 202)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([tuple(map(int, x)) for x in links], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}
