"""Near-duplicate vectors by cosine similarity.

Equal vectors are merged first. The distinct ones are dealt into shards of bounded
size, each with a small-world graph of its own, and every shard is searched for the
vectors of every other. The beam of a search is widened until made-up vectors that
are just similar enough are found in nearly all cases. A vector whose beam fills up
with links may have more of them: it is compared with the whole shard. All links
are verified in double precision.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import stored
from tallyhouse.llm.simhash import merge
from tallyhouse.llm.small_world import SmallWorld
from tallyhouse.operators.aggregates import spread_groups
from tallyhouse.operators.graph import component_roots

MIN_COSINE = 0.95
#: Distinct vectors in one shard, on average.
SHARD = 16_384
FIRST_BEAM = 32
#: Beams that would have to be wider than this give way to comparing all vectors.
WIDEST_BEAM = 512
#: Share of the audit's links that a search must find.
RECALL = 0.99
AUDIT = 512

_KEY_BYTES = 16
#: Single precision may miss this much of a cosine; candidates get it back.
_SLACK = 1e-5
_BLOCK = 256


def vector_keys(vectors: pd.Series) -> pd.Series:
    """A hash of each vector's bytes; null if it is null, zero or not finite throughout."""

    def key(vector: np.ndarray | None) -> bytes | None:
        if vector is None or not len(vector) or not np.isfinite(vector).all() or not vector.any():
            return None
        return hashlib.blake2b(vector.tobytes(), digest_size=_KEY_BYTES).digest()

    return pd.Series([key(v) for v in vectors], dtype=object)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision, also of very long or short ones."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's vectors and the graph over them."""
    shard = shard.sort_values("key")  # keys are hashes, so this order is random
    vectors = unit(np.stack(shard["vector"].to_list()))
    graph = SmallWorld.build(vectors.astype(np.float32))
    return pd.DataFrame({
        "size": [vectors.shape[1]], "shard": [shard["shard"].iloc[0]],
        "shards": [shard["shards"].iloc[0]], "keys": [b"".join(shard["key"])],
        "copies": [shard["copies"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "links": [graph.dump()]})


class _Shard:
    def __init__(self, row: pd.Series):
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.keys = np.frombuffer(row["keys"], f"V{_KEY_BYTES}")
        self.vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(self.copies), -1)


def _edge_cases(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Made-up vectors, each with the least cosine that links to one of ``vectors``."""
    noise = np.random.default_rng(len(vectors)).normal(size=vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    length = np.linalg.norm(noise, axis=1, keepdims=True)
    noise /= np.where(length > 0, length, 1)
    return min_cosine * vectors + np.sqrt(max(0.0, 1 - min_cosine ** 2)) * noise


def audited_beam(graph: SmallWorld, min_cosine: float = MIN_COSINE) -> int | None:
    """The narrowest beam that finds enough of the audit's links; None if none does."""
    step = max(1, len(graph.vectors) // AUDIT)
    made_up = _edge_cases(graph.vectors[::step].astype(np.float64), min_cosine).astype(np.float32)
    near = made_up @ graph.vectors.T >= min_cosine - _SLACK
    beam = FIRST_BEAM
    while beam <= WIDEST_BEAM:
        ids, _ = graph.search(made_up, beam)
        found = np.take_along_axis(near, ids, 1) & (ids >= 0)
        # No beam can hold more links than it has room for.
        if found.sum() >= RECALL * np.minimum(near.sum(axis=1), beam).sum():
            return beam
        beam *= 2
    return None


def shard_links(left: _Shard, right: _Shard, links: bytes, same: bool, min_cosine: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """Links between two shards, or within one: how many each vector has, and its group.

    Vectors are numbered from ``left`` on to ``right`` (once if they are the same);
    a group is named for its smallest number.
    """
    offset = 0 if same else len(left.copies)
    count = np.zeros(offset + len(right.copies), np.int64)
    labels = np.arange(len(count))
    graph = SmallWorld.load(right.vectors.astype(np.float32), links)
    beam = audited_beam(graph, min_cosine)
    whole = np.ones(len(left.copies), bool)
    if beam is not None:
        queries = left.vectors.astype(np.float32)
        ids, near = graph.search(queries, beam)
        linked = (near >= min_cosine - _SLACK) & (ids >= 0)
        whole = linked.all(axis=1)
        a, place = np.nonzero(linked & ~whole[:, None])
        b = ids[a, place]
        if same:  # a link may be found from either end or from both
            other = ~whole[b] & (a != b)
            a, b = np.unique(np.sort(np.stack([a[other], b[other]]), axis=0), axis=1)
        true = np.einsum("ij,ij->i", left.vectors[a], right.vectors[b]) >= min_cosine
        a, b = a[true], b[true]
        np.add.at(count, a, right.copies[b])
        np.add.at(count, b + offset, left.copies[a])
        merge(labels, a, b + offset)
    whole = np.flatnonzero(whole)
    rest = np.ones(len(right.copies), bool)
    if same:  # these count their links themselves
        rest[whole] = False
    for at in range(0, len(whole), _BLOCK):
        part = whole[at:at + _BLOCK]
        hits = left.vectors[part] @ right.vectors.T >= min_cosine
        if same:
            hits[np.arange(len(part)), part] = False
        count[part] += hits @ right.copies
        count[offset:] += np.where(rest, left.copies[part] @ hits, 0)
        a, b = np.nonzero(hits)
        merge(labels, part[a], b + offset)
    return count, labels


def _cell(min_cosine: float):
    """A function of two shards that returns the vectors with links."""

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"key": [], "links": [], "root": []})
        same = left["left"].iloc[0] == left["right"].iloc[0]
        one, other = _Shard(left.iloc[0]), _Shard(right.iloc[0])
        count, labels = shard_links(one, other, right["links"].iloc[0], same, min_cosine)
        keys = one.keys if same else np.concatenate([one.keys, other.keys])
        linked = np.flatnonzero(count)
        return pd.DataFrame({"key": [k.tobytes() for k in keys[linked]], "links": count[linked],
                             "root": [k.tobytes() for k in keys[labels[linked]]]})

    return search


def vector_links(distinct: DataFrame, min_cosine: float = MIN_COSINE, shard: int = SHARD
                 ) -> DataFrame:
    """(key, links, root) of vectors with links; a key may have several rows.

    ``distinct`` has key, vector and copies. ``links`` adds up to the copies of all
    linked vectors, and the pairs of key and root connect each group.
    """
    size = F.size("vector")
    totals = distinct.groupBy(size.alias("size")).agg(
        F.ceil(F.count(F.lit(1)) / shard).alias("shards"))
    dealt = distinct.join(totals, size == totals["size"]).withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.col("shards")))
    index = stored(spread_groups(dealt, "size", "shard").groupBy("size", "shard").applyInPandas(
        _index, "size long, shard long, shards long, keys binary, copies binary, vectors binary,"
        " links binary"), "vector-shards")
    # Links have no direction: each pair of shards meets once.
    left = index.select("size", F.col("shard").alias("left"), F.explode(F.sequence(
        "shard", F.col("shards") - 1)).alias("right"), "keys", "copies", "vectors")
    right = index.select("size", F.explode(F.sequence(F.lit(0).cast("long"), "shard"))
                         .alias("left"), F.col("shard").alias("right"), "keys", "copies",
                         "vectors", "links")
    pair = ("size", "left", "right")
    left, right = (spread_groups(side, *pair).groupBy(*pair) for side in (left, right))
    return left.cogroup(right).applyInPandas(
        _cell(min_cosine), "key binary, links long, root binary")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                           shard: int = SHARD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``vectors``.

    ``vectors`` has vec_id and embedding, an array of numbers. Rows link if their
    cosine is at least ``min_cosine``: ``n_links`` counts a row's links, and
    ``component_id`` is the smallest vec_id that links reach. ``kept`` marks the rows
    that carry that id. Embeddings that are null, empty, zero or hold null or
    non-finite numbers link with nothing, nor do those of different length. Repeated
    rows link like any others. A group without ids has a null component and is kept.
    """
    key = F.pandas_udf(vector_keys, "binary")("embedding")
    keyed = vectors.select("vec_id", key.alias("key"), F.col("embedding").alias("vector"))
    rows = stored(keyed.select("vec_id", "key"), "vector-keys")
    distinct = stored(keyed.filter("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"),
        F.min("vec_id").alias("first_id")), "distinct-vectors")
    links = stored(vector_links(distinct, min_cosine, shard), "vector-links")
    roots = component_roots(links.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    grouped = stored(distinct.select("key", "copies", "first_id")
                     .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
                     .join(roots.withColumnRenamed("id", "key"), "key", "left")
                     .withColumn("root", F.coalesce("component", "key")), "vector-groups")
    heads = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(grouped.join(heads, "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id"), "vector-components")
    alone = rows.filter("key is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.join(groups, "key").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
