import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm import segmentation_sampling as module
from strata.llm.segmentation_sampling import Pieces, decode_pieces, draw_segmentations, sample_segmentations

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    with open(PATH, "rb") as file:
        return Pieces(file.read())


def all_paths(pieces, text):
    """Every segmentation of a short text with its chance."""
    plain = pieces.library.normalize(text).replace(" ", "▁")
    ids = {pieces.library.id_to_piece(i): i for i in range(3 + 256, pieces.library.vocab_size()) if pieces.library.get_score(i) > -1e8 or len(pieces.library.id_to_piece(i)) == 1}
    paths = {0: {(): 0.0}}
    for i in range(len(plain)):
        for j in range(i + 1, len(plain) + 1):
            if plain[i:j] in ids:
                for path, log in paths.get(i, {}).items():
                    paths.setdefault(j, {})[*path, ids[plain[i:j]]] = log + pieces.log_weight[ids[plain[i:j]]]
    logs = paths[len(plain)]
    total = np.logaddexp.reduce(list(logs.values()))
    return {path: float(np.exp(log - total)) for path, log in logs.items()}


@pytest.mark.parametrize("text", ["the other", "a then"])
def test_chances_equal_brute_force(pieces, text):
    chances = all_paths(pieces, text)
    n, k = 20_000, 3
    rows = draw_segmentations(pieces, [text] * n, np.arange(n, dtype=np.uint64) * np.uint64(977), k)
    first, pairs, weighted = Counter(), Counter(), Counter()
    for row in rows:
        drawn = [tuple(ids.tolist()) for ids, _, _ in row]
        assert len(set(drawn)) == min(k, len(chances))
        first[drawn[0]] += 1
        pairs[drawn[0], drawn[1]] += 1
        for path, (_, log, inclusion) in zip(drawn, row):
            assert abs(np.exp(log) - chances[path]) < 1e-7
            weighted[path] += np.exp(log) / inclusion
    for path, p in chances.items():
        assert abs(first[path] / n - p) < 5 * (p / n) ** 0.5 + 1e-4
        if p > 0.02:
            assert abs(weighted[path] / n - p) < 0.15 * p  # weighting by the inclusion chance is unbiased
            for other, q in chances.items():
                if other != path and q > 0.02:
                    expected = p * q / (1 - p)
                    assert abs(pairs[path, other] / n - expected) < 6 * (expected / n) ** 0.5


def test_few_paths_are_listed_once(pieces):
    chances = all_paths(pieces, "an")
    row = draw_segmentations(pieces, ["an"], np.zeros(1, np.uint64), 50)[0]
    assert sorted(tuple(ids.tolist()) for ids, _, _ in row) == sorted(chances)
    assert all(inclusion == 1 for _, _, inclusion in row)


def test_round_trip_and_independence_of_partitions(spark):
    texts = ODD_TEXTS + random_texts(60, 3) + ["two  spaces   and more ", " leading", "x" * 300 + "\n\n\ty"]
    docs = documents(spark, texts, ("segmentations", "decoded"))
    one, many = (sample_segmentations(d, PATH, k=3) for d in (docs.coalesce(1), docs.repartition(7)))
    rows = one.orderBy("doc_id").collect()
    assert rows == many.orderBy("doc_id").collect() and len(rows) == len(texts)
    assert all(r.decodes_to_text for r in rows)
    flat = decode_pieces(one.select("doc_id", F.explode("segmentations").alias("s")).select("doc_id", "s.pieces"), PATH).collect()
    assert all(r.decoded == (texts[r.doc_id] or "") for r in flat)
    assert all(len({tuple(s.pieces) for s in r.segmentations}) == len(r.segmentations) for r in rows)
    assert all(len(r.segmentations) == 3 for r in rows[len(ODD_TEXTS) :] if len(r.text) > 20)
    assert sample_segmentations(docs.limit(0), PATH).count() == 0


def test_memory_of_one_step_is_bounded(pieces):
    texts, size = [], 0
    for text in random_texts(20_000, 3, longest=300):
        if size + len(text.encode()) > module.STEP_BYTES:
            break
        texts.append(text)
        size += len(text.encode())
    tracemalloc.start()
    draw_segmentations(pieces, texts, np.arange(len(texts), dtype=np.uint64), 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size > module.STEP_BYTES / 2 and peak < 200e6, (size, peak)
