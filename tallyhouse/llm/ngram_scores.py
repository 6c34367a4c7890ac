"""Hashed word and character n-gram features, and linear scores over them.

Features of a text: its byte 3-grams and 4-grams, its words, and its pairs of
neighbouring words. All pairs of twice the same word share one feature, so
that a model can learn what repetition means whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tallyhouse.llm.hashing import Block, blocks, mix

#: Hash buckets are this many bits wide.
BITS = 18
GRAMS = (3, 4)


def _bucket(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - BITS)).astype(np.int32)


def _families(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of each family with the bounds of every part in them."""
    for n in GRAMS:
        yield _bucket(block.grams(n)), block.starts, block.ends
    words = block.words()
    h = words.hashes()
    yield _bucket(h), words.first, words.last
    if len(h) > 1:
        pairs = mix(h[:-1] + np.uint64(3) * h[1:])
        pairs[h[:-1] == h[1:]] = 0
        yield _bucket(pairs), words.first, np.maximum(words.last - 1, words.first)


def bags(texts: Iterable[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and their shares of all its features."""
    texts = list(texts)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for block in blocks(texts):
        for buckets, starts, ends in _families(block):
            for owner, a, b in zip(block.owners, starts, ends):
                found[owner].append(buckets[a:b])
    out = []
    for parts in found:
        ids, counts = np.unique(np.concatenate(parts), return_counts=True)
        out.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    return out


def mean_weight(texts: Iterable[str | None], weights: np.ndarray) -> np.ndarray:
    """The mean of ``weights[bucket]`` over all features of each text (none: 0)."""
    texts = list(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for block in blocks(texts):
        for buckets, starts, ends in _families(block):
            total += block.add_up(weights[buckets], starts, ends, len(texts))
            np.add.at(count, block.owners, ends - starts)
    return total / np.maximum(count, 1)
