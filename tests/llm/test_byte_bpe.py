import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from strata.llm.token_counts import PRE_TOKEN

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=read_ranks(PATH), special_tokens={})


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(read_ranks(PATH))


def encoded(codec, texts):
    offsets, ids = codec.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]


def test_equals_the_library(codec, library):
    rng = random.Random(5)
    ranges = [(32, 127), (0, 0x250), (0x370, 0x3FF), (0x900, 0x97F), (0x2000, 0x2070), (0x3000, 0x30FF), (0x4E00, 0x4F00), (0x1F600, 0x1F640)]
    pick = lambda: rng.choice([" ", " ", "\n", "a", "e", "'s", "1", chr(rng.randint(*rng.choice(ranges)))])
    texts = ["".join(pick() for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += ["".join(rng.choices("aeinst", k=rng.randint(1, 1500))) for _ in range(100)] + ["a" * n for n in range(1, 600, 7)]
    texts += [f"a{chr(i)} b {chr(i)} c" for i in range(0x3100)]
    assert encoded(codec, texts) == library.encode_ordinary_batch(texts)


def test_one_very_long_text(codec, library):
    text = " ".join(random_texts(40_000, 6))
    assert encoded(codec, [text]) == [library.encode_ordinary(text)]


def test_long_rows_merge_as_short_ones(codec):
    rng = random.Random(7)
    for _ in range(200):
        symbols = codec.byte_id[np.frombuffer("".join(rng.choices("abe' \n", k=rng.randint(2, 90))).encode(), np.uint8)]
        row = codec.merge_rows(symbols[None])[0]
        assert codec.merge_long(symbols).tolist() == row[row >= 0].tolist()


def test_tables(spark, library):
    texts = ODD_TEXTS + random_texts(50, 4) + ["<|endoftext|> a", "one", "one"]
    docs = encode_texts(documents(spark, texts, ("Token_Ids", "decoded")), PATH)
    rows = sorted(decode_ids(docs, PATH).collect(), key=lambda r: r["doc_id"])
    assert [r["token_ids"] for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in texts]
    assert [r["lang"] for r in rows] == ["en" if i % 3 else None for i in range(len(texts))]
    assert decode_ids(docs.limit(0), PATH).count() == 0


def test_ids_that_are_null_or_unknown(spark):
    lists = spark.createDataFrame([(1, None), (2, []), (3, [64])], "k int, token_ids array<int>")
    assert {r["k"]: r["decoded"] and bytes(r["decoded"]) for r in decode_ids(lists, PATH).collect()} == {1: None, 2: b"", 3: b"a"}
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids(spark.createDataFrame([([10**6],)], "token_ids array<int>"), PATH).collect()
