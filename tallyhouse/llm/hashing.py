"""Hashed words and character n-grams of many texts at once, in numpy.

Texts are packed into blocks of about ``BLOCK`` bytes and all positions of a
block are hashed together. A text longer than a block is split at white space
into parts with the same owner, so memory is bounded by the block (or by the
longest single word) and no part of a text is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK = 1 << 16
#: White space between parts: no n-gram that starts in one part reaches the next.
GAP = b"\n" * 8

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


@dataclass
class Block:
    """Parts of texts: ``data[starts[i]:ends[i]]`` belongs to text ``owners[i]``."""

    data: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def add_up(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               texts: int) -> np.ndarray:
        """Sum ``values[starts[i]:ends[i]]`` of each part into its text's total."""
        full = starts < ends
        total = np.zeros(texts)
        if full.any():
            bounds = np.stack([starts[full], ends[full]], axis=1).ravel()
            sums = np.add.reduceat(np.append(values, values.dtype.type(0)), bounds,
                                   dtype=np.float64)[::2]
            np.add.at(total, self.owners[full], sums)
        return total

    def words(self) -> Words:
        """All words (runs without white space) with their 64-bit hashes."""
        space = _IS_SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _power(_BASE, len(self.data)), out=sums[1:])
        return Words(starts, ends, sums, np.searchsorted(starts, self.starts),
                     np.searchsorted(starts, self.ends))

    def grams(self, n: int) -> np.ndarray:
        """The hash of the ``n`` bytes (at most 8) from each position on."""
        wide = self.data.astype(np.uint64)
        size = len(wide) - n + 1
        packed = wide[:size].copy()
        for k in range(1, n):
            packed |= wide[k:k + size] << np.uint64(8 * k)
        return (packed + np.uint64(n)) * np.uint64(_BASE)


@dataclass
class Words:
    """Words of a block; part i has those from ``first[i]`` up to ``last[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.starts + prefix, self.ends)
        inverse = _power(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])


def blocks(texts: Iterable[str | None], table: bytes | None = None,
           size: int = BLOCK) -> Iterator[Block]:
    """Pack texts (null: empty) into blocks; ``table`` translates their bytes first."""
    held, owners, starts, ends, used = [GAP], [], [], [], len(GAP)

    def block() -> Block:
        return Block(np.frombuffer(b"".join(held), np.uint8), np.array(owners, np.int64),
                     np.array(starts, np.int64), np.array(ends, np.int64))

    for owner, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if table is not None:
            raw = raw.translate(table)
        at = 0
        while True:
            cut = _SPACE.search(raw, at + size) if len(raw) - at > size else None
            end = cut.start() if cut else len(raw)
            if owners and used + end - at > size:
                yield block()
                held, owners, starts, ends, used = [GAP], [], [], [], len(GAP)
            held += [raw[at:end], GAP]
            owners.append(owner)
            starts.append(used)
            ends.append(used + end - at)
            used = ends[-1] + len(GAP)
            at = end
            if at >= len(raw):
                break
    if owners:
        yield block()
