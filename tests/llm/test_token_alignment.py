import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm import token_alignment
from strata.llm.minimal_hash import MinimalHash, build_shard
from strata.llm.token_alignment import align_tokens
from strata.llm.token_counts import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spelled(texts):
    """Ids and bytes of both sides by the tokenizers' own libraries; none where a side spells other bytes."""
    a_side, b_side, letters = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), byte_letters()
    a_side.encode_special_tokens = True
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        yield (a, b) if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])


def expected(texts):
    """Every overlap of two tokens, by comparing byte ranges one by one."""
    links_of, groups_of, sides = [], [], list(spelled(texts))
    for a, b in sides:
        cuts = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        common, links, groups = sorted(cuts[0] & cuts[1]), [], []
        ranges = []
        for side in (a, b):
            end = np.cumsum([len(x) for _, x in side]).tolist()
            ranges.append([(i, hi - len(x), hi) for (i, x), hi in zip(side, end)])
        for lo, hi in zip([0, *common], common):
            inside = [[r for r in side if lo <= r[1] and r[2] <= hi] for side in ranges]
            links += [(i, j) for i, p, q in inside[0] for j, r, s in inside[1] if p < s and r < q]
            groups.append("|".join(",".join(str(r[0]) for r in side) for side in inside))
        links_of.append(links)
        groups_of.append(";".join(groups))
    count = Counter(pair for links in links_of for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (len(a), len(b), len(g.split(";")) if g else 0, len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), g)
        for (a, b), links, g in zip(sides, links_of, groups_of)
    ]


def texts():
    rng = random.Random(8)
    mixed = ["".join(rng.choice([" ", "\n", "e", "th", "'s", "1", "é", "漢", "😀", " "]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    return ODD_TEXTS + mixed + random_texts(60, 9) + ["a▁b", "<|endoftext|> <s> <0x41>", "  ", "a ", "one", "one"]


@pytest.mark.parametrize("shards", [(1 << 17, 1 << 7), (200, 2)])
def test_equals_brute_force(spark, monkeypatch, shards):
    monkeypatch.setattr(token_alignment, "SHARD_PAIRS", shards[0])
    monkeypatch.setattr(token_alignment, "SHARDS_PER_PASS", max(shards[1], 1))
    given = texts()[: None if shards[1] > 2 else 60]
    rows = align_tokens(documents(spark, given, ("N_A", "groups")).repartition(3), BYTES, PIECES).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert [tuple(r[name] for name in names) for r in sorted(rows, key=lambda r: r["doc_id"])] == expected(given)


def test_empty_table(spark):
    assert align_tokens(documents(spark, ["one"]).limit(0), BYTES, PIECES).count() == 0


def test_minimal_hash_gives_each_key_a_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 30_000))
    table = MinimalHash.join([build_shard(keys[keys % 4 == i]) for i in range(4) if i != 3] + [build_shard(keys[:0])])
    placed = keys[keys % 4 != 3]
    assert sorted(table.slots(placed, placed % 4)) == list(range(len(placed)))
