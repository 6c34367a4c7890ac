"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. All its documents then have the
same expected number of copies, the target over the source's size: a whole part
that each takes, and a remaining share that the cube method turns into one more
copy or none. It starts with every document at that share and moves along
directions that change neither the number of chosen documents nor their words,
until a document lands on 0 or 1. At most two documents are left undecided.

A source is dealt into blocks that are balanced on their own. What each leaves
undecided is balanced together in the next pass, until one block is left, and only the
last few documents are rounded.
"""

from __future__ import annotations

import zlib
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import stored
from tallyhouse.operators.keys import surrogate_key

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Documents that are balanced together.
BLOCK = 2000
#: Undecided documents of a source that are rounded together in the end.
LANDING = 12

_EDGE = 1e-9


def balance(share: np.ndarray, size: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move shares to 0 or 1, keeping their sum and the sum of share times size.

    At most two stay in between. With ``land`` the last ``LANDING`` ones are
    rounded together, to the choice whose total size is nearest to what their
    shares promise.
    """
    rng = np.random.default_rng(seed)
    share = share.astype(float).tolist()
    size = size.astype(float).tolist()
    waiting = [i for i in range(len(share) - 1, -1, -1) if _EDGE < share[i] < 1 - _EDGE]
    draws = iter(rng.random(2 * len(waiting) + 4).tolist())
    held: list[int] = []
    while True:
        while waiting and len(held) < 3:
            held.append(waiting.pop())
        if land and len(held) + len(waiting) <= LANDING:
            return _land(np.array(share), np.array(size), held + waiting)
        if len(held) == 3:
            a, b, c = (size[i] for i in held)
            way = [c - b, a - c, b - a]
            if not any(way):
                way = [1.0, -1.0, 0.0]
        elif len(held) == 2 and size[held[0]] == size[held[1]]:
            way = [1.0, -1.0]
        else:
            return np.array(share)
        up = min((1 - share[i] if w > 0 else share[i]) / abs(w) for i, w in zip(held, way) if w)
        down = min((share[i] if w > 0 else 1 - share[i]) / abs(w) for i, w in zip(held, way) if w)
        # Each way is taken with the chance that keeps every share's expectation.
        step = up if next(draws) * (up + down) < down else -down
        for i, w in zip(held, way):
            share[i] += step * w
            if not _EDGE < share[i] < 1 - _EDGE:
                share[i] = float(round(share[i]))
        held = [i for i in held if 0 < share[i] < 1]


def _land(share: np.ndarray, size: np.ndarray, rest: list[int]) -> np.ndarray:
    """Round the undecided ``rest``: nearest total size first, then nearest number."""
    choices = np.arange(1 << len(rest))[:, None] >> np.arange(len(rest)) & 1
    off = choices - share[rest]
    words = np.abs(off @ size[rest])
    share[rest] = choices[np.lexsort((np.abs(off.sum(axis=1)), words))[0]]
    return share


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, documents, target) from rows with source and size.

    The targets share the total of all sizes by weight. None is above
    ``max_copies`` times its source's size: the excess goes to the others by
    weight, until none is above. Sources are ordered by code point, null last.
    """
    sources, _ = surrogate_key(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                    F.count(F.lit(1)).alias("documents")),
        "_place", [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("_weight", weight), "sources")
    most = F.col("source_size") * max_copies
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    each, before = Fraction(0), None
    while each != before:  # words for each unit of weight; it only grows
        full = most * each.denominator <= F.col("_weight") * F.lit(float(each.numerator)) \
            if before is not None else F.lit(False)
        spent, rest = sources.agg(F.sum(F.when(full, most).otherwise(0)),
                                  F.sum(F.when(full, 0).otherwise(F.col("_weight")))).first()
        before, each = each, Fraction(total - (spent or 0), rest) if rest else each
    return sources.select("source", "source_size", "documents", F.least(
        most.cast("double"), F.col("_weight") * F.lit(float(each))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs`` the number of ``copies`` that the mix takes.

    Returns doc_id, source, size (words of the whole text; null: 0),
    source_size, target, copies and taken (words, copies counted), then the
    columns ``keys``, which tell rows with the same id apart. The result
    depends only on the rows, not on how they are spread; repeated rows are
    drawn one by one.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        *keys), "document-sizes")
    targets = stored(source_targets(sizes, weights, max_copies), "source-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sizes.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_whole", F.floor(ratio + _EDGE))
             .withColumn("_share", F.greatest(ratio - F.col("_whole"), F.lit(0.0)))
             .withColumn("_blocks", F.ceil(F.col("documents") / BLOCK))
             .withColumn("_block", F.pmod(F.xxhash64("doc_id", "size"), F.col("_blocks"))))
    blocks = (targets.agg(F.max("documents")).first()[0] or 0) // BLOCK + 1
    columns = units.columns

    def decide(frame: pd.DataFrame) -> pd.DataFrame:
        # The largest documents come last: rounded together, they can meet any total closely.
        frame = frame.sort_values(["size", "doc_id", *keys])
        source, block, count = frame[["source", "_block", "_blocks"]].iloc[0]
        frame["_share"] = balance(frame["_share"].to_numpy(), frame["size"].to_numpy(),
                                  zlib.crc32(f"{source}/{block}/{count}".encode()), count <= 1)
        return frame

    decided = []
    while True:
        units = stored(units.groupBy("source", "_block").applyInPandas(decide, units.schema)
                       .select(columns), "mix-units")
        settled = F.col("_share").isin(0.0, 1.0)
        decided.append(units.filter(settled))
        if blocks <= 1:
            break
        fan = BLOCK // 2  # each block leaves two documents at most
        units = (units.filter(~settled).withColumn("_blocks", F.ceil(F.col("_blocks") / fan))
                 .withColumn("_block", F.floor(F.col("_block") / fan)))
        blocks = -(-blocks // fan)
    every = decided[0]
    for more in decided[1:]:
        every = every.unionByName(more)
    copies = (F.col("_whole") + F.col("_share")).cast("long")
    return every.select("doc_id", "source", "size", "source_size", "target",
                        copies.alias("copies"), (copies * F.col("size")).alias("taken"), *keys)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target, taken, and more."""
    mixed = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
