"""Near-duplicate documents by SimHash fingerprints.

Each bit of a fingerprint is the majority of that bit over the hashes of all
word shingles of the text. Documents are linked if their fingerprints differ in
at most a few bits, and linked documents form groups.

Finding the links:

* Equal fingerprints are merged first, so copies cost nothing further.
* The 64 bits are cut into two blocks more than bits may differ. Linked
  fingerprints agree in two whole blocks at least, so they meet under one of the
  block pairs they are dealt out by. A pair of values that many fingerprints
  share is dealt out once more by blocks of the remaining bits.
* Fingerprints that meet are sorted by Gray rank, which brings similar ones
  together, and form a hierarchical index: bits that neighbours share move up
  into common nodes. A search adds up its differing bits on the way down and
  leaves a node, with all below it, once they are too many.
* Each task keeps only as many links as its groups need to stay connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import stored
from tallyhouse.operators.graph import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints that may share one block pair before they are dealt out further.
CROWDED = 4096

_LOWER = bytes(range(256)).lower()
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_FAN = 8
_FRONTIER = 1 << 20


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the whole text as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(size))) if len(words) > size else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += part.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS, column: str = "fingerprint"
                     ) -> DataFrame:
    """Add the fingerprint of each whole text as a long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return docs.withColumn(column, fingerprints("text"))


def block_masks(bits: list[int], max_bits: int) -> list[int]:
    """Masks of two out of ``max_bits + 2`` blocks of ``bits``: two numbers that differ
    in at most ``max_bits`` of these bits agree under one of the masks."""
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, max_bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _finer(mask: int, max_bits: int) -> list[int]:
    rest = [b for b in range(64) if not mask >> b & 1]
    return [mask | more for more in block_masks(rest, max_bits)]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit number in the Gray code's order."""
    rank = codes.copy()
    for k in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(k)
    return rank


class GrayIndex:
    """Hierarchical index of fingerprints; only those of one group can meet.

    ``codes`` are ordered by group, then by Gray rank. Level 0 holds the codes;
    a node above holds the bits in which up to ``_FAN`` neighbours of the same
    group agree.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        self.levels = [(np.full(len(codes), _ALL), codes)]
        self.children: list[np.ndarray] = []
        while True:
            first = np.flatnonzero(np.insert(groups[1:] != groups[:-1], 0, True))
            if len(first) == len(groups):
                self.top = groups
                return
            size = np.diff(np.append(first, len(groups)))
            place = np.arange(len(groups)) - np.repeat(first, size)
            starts = np.flatnonzero(place % _FAN == 0)
            mask, value = self.levels[-1]
            every = np.bitwise_and.reduceat(value, starts)
            agree = (np.bitwise_and.reduceat(mask, starts)
                     & ~(every ^ np.bitwise_or.reduceat(value, starts)))
            self.levels.append((agree, every & agree))
            self.children.append(np.append(starts, len(groups)))
            groups = groups[starts]

    def pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs that differ in at most ``max_bits`` bits, in pieces."""
        members = self._members()
        todo = [(len(self.levels) - 1, np.arange(len(self.codes)), members,
                 np.zeros(len(self.codes), np.uint8))]
        while todo:
            level, query, node, bits = todo.pop()
            if level == 0:
                yield query, node
                continue
            bounds = self.children[level - 1]
            size = bounds[node + 1] - bounds[node]
            if size.sum() > _FRONTIER and len(node) > 1:
                half = len(node) // 2
                todo += [(level, query[part], node[part], bits[part])
                         for part in (slice(half, None), slice(half))]
                continue
            below = np.repeat(bounds[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
            query, parent = np.repeat(query, size), np.repeat(node, size)
            mask, value = self.levels[level - 1]
            own = mask[below] & ~self.levels[level][0][parent]
            bits = np.repeat(bits, size) + np.bitwise_count((self.codes[query] ^ value[below]) & own)
            near = bits <= max_bits
            if level == 1:
                near &= query < below
            todo.append((level - 1, query[near], below[near], bits[near]))

    def _members(self) -> np.ndarray:
        """The top node above each code."""
        node = np.arange(len(self.levels[-1][0]))
        for bounds in reversed(self.children):
            node = np.repeat(node, np.diff(bounds))
        return node


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``labels`` names each one's smallest member."""
    while True:
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        if not len(a):
            return
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels[:] = further


def _connect(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links that connect near fingerprints of the same mask and shared bits."""

    def links(mask: np.ndarray, shared: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
        group = np.cumsum(np.insert((mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1]), 0, 0))
        crowd = np.bincount(group)[group] > 1
        codes, group = codes[crowd].view(np.uint64), group[crowd]
        order = np.lexsort((gray_rank(codes), group))
        codes, group = codes[order], group[order]
        labels = np.arange(len(codes))
        if len(codes):
            for a, b in GrayIndex(codes, group).pairs(max_bits):
                merge(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(codes)))
        return pd.DataFrame({"src": codes[linked].view(np.int64),
                             "dst": codes[labels[linked]].view(np.int64)})

    held: list[tuple[np.ndarray, ...]] = []
    for frame in frames:
        held.append(tuple(frame[c].to_numpy() for c in ("mask", "shared", "fingerprint")))
        if sum(len(x[0]) for x in held) < 1 << 17:
            continue
        mask, shared, codes = (np.concatenate(x) for x in zip(*held))
        edges = np.flatnonzero((mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1]))
        cut = edges[-1] + 1 if len(edges) else 0  # the last group may go on
        if cut:
            yield links(mask[:cut], shared[:cut], codes[:cut])
        held = [(mask[cut:], shared[cut:], codes[cut:])]
    if held:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) links that connect all distinct fingerprints within ``max_bits`` bits."""
    masks = block_masks(list(range(64)), max_bits)
    dealt = distinct.select("fingerprint", F.explode(_longs(masks)).alias("mask")).withColumn(
        "shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
    crowded = stored(dealt.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("_n"))
                     .filter(F.col("_n") > CROWDED), "crowded-blocks")
    finer = F.create_map(*[x for m in masks for x in (
        F.lit(_signed(m)).cast("long"), _longs(_finer(m, max_bits)))])
    dealt = (dealt.join(crowded, ["mask", "shared"], "left")
             .select("fingerprint", F.explode(F.when(F.col("_n").isNull(), F.array("mask"))
                                              .otherwise(finer[F.col("mask")])).alias("mask"))
             .withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    return (dealt.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
            .mapInPandas(lambda frames: _connect(frames, max_bits), "src long, dst long"))


def with_group_root(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add to each distinct fingerprint the ``root`` of its group: the smallest one in it."""
    roots = component_roots(near_fingerprints(distinct, max_bits))
    return (distinct.join(roots, distinct["fingerprint"] == roots["id"], "left")
            .select(*distinct.columns, F.coalesce("component", "fingerprint").alias("root")))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
                          ) -> DataFrame:
    """(doc_id, fingerprint, component_id): each row of ``docs`` with its group.

    ``component_id`` is the smallest doc_id that links reach. Texts without
    words, null ones too, have fingerprint 0 and are linked like any other.
    Repeated rows stay. A group whose ids are all null has a null id.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), size)
                    .select("doc_id", "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    rooted = with_group_root(distinct, max_bits)
    heads = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(heads, "root").select("fingerprint", "component_id"),
                    "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; the fingerprint in hex."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_groups(docs).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
