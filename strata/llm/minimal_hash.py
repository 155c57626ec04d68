"""A minimal perfect hash of many keys, built in shards.

Each of n distinct keys gets a slot of its own from 0 to n - 1. A shard tries to place its keys in a
bitmap of twice as many bits; keys that fall on the same bit go on to the next, smaller bitmap. A
key's slot is the number of bits set before its own, over all bitmaps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from strata.llm.word_arrays import mix

_STEP = 0x9E3779B97F4A7C15


def _bit(keys: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    spread = mix(keys.astype(np.uint64) + np.uint64(_STEP * (level + 1) % 2**64))
    return (spread % np.asarray(bits, np.uint64)).astype(np.int64)


def build_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each bitmap, 64 bits a word, and all words; the keys are distinct."""
    sizes, words = [], [np.zeros(0, np.uint64)]
    while len(keys):
        size = -(-2 * len(keys) // 64)
        at = _bit(keys, len(sizes), size * 64)
        alone = np.bincount(at, minlength=size * 64) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        keys = keys[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate(words)


@dataclass
class MinimalHash:
    """Shards in order: the words of each one's bitmaps, as a matrix, and all words."""

    sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def join(cls, shards: list[tuple[np.ndarray, np.ndarray]]) -> MinimalHash:
        sizes = np.zeros((len(shards), max((len(s) for s, _ in shards), default=0)), np.int64)
        for row, (own, _) in zip(sizes, shards):
            row[: len(own)] = own
        return cls(sizes, np.concatenate([np.zeros(0, np.uint64), *(w for _, w in shards)]))

    def __post_init__(self) -> None:
        ends = np.cumsum(self.sizes.ravel())
        self.base = (ends - self.sizes.ravel()).reshape(self.sizes.shape)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def first_slots(self) -> np.ndarray:
        """Where each shard's slots begin, and their total."""
        return np.append(self.before[self.base[:, 0]] if self.sizes.size else [], len(self)).astype(np.int64)

    def slots(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """The slot of each key; of a key that was not among those built, any slot or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shard[left], level] > 0]
            if not len(left):
                break
            at = _bit(keys[left], level, 64 * self.sizes[shard[left], level])
            word, bit = self.base[shard[left], level] + (at >> 6), (at & 63).astype(np.uint64)
            found = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word[found]] & ((np.uint64(1) << bit[found]) - np.uint64(1))
            out[left[found]] = self.before[word[found]] + np.bitwise_count(below)
            left = left[~found]
        return out
