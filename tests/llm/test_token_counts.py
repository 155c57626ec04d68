import os
import random

import pytest
from tokenizers import Tokenizer

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, texts):
    return [len(x.ids) for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_random_characters(library):
    rng = random.Random(3)
    ranges = [(32, 127), (0, 0x250), (0x370, 0x3FF), (0x900, 0x97F), (0x2000, 0x2070), (0x3000, 0x30FF), (0x4E00, 0x4F00), (0x1F600, 0x1F640)]
    pick = lambda: rng.choice([" ", "\n", "a", "e", "'s", "1", chr(rng.randint(*rng.choice(ranges)))])
    texts = ["".join(pick() for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += ["a" * n for n in range(1, 40)] + ["aab" * n for n in range(1, 20)] + ["<|endoftext|> a <|endoftext|><|endoftext|>b  ", "x<|endoftext"]
    with open(PATH, encoding="utf-8") as file:
        assert TokenCounter(file.read())(texts).tolist() == expected(library, texts)


def test_tables(spark, library):
    texts = ODD_TEXTS + random_texts(50, 4)
    got = count_tokens(documents(spark, texts, ("n_tokens", "N_BYTES")), PATH)
    rows = sorted(got.collect(), key=lambda r: r["doc_id"])
    assert [r["n_tokens"] for r in rows] == expected(library, texts)
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]
    assert count_tokens(documents(spark, texts).limit(0), PATH).count() == 0
