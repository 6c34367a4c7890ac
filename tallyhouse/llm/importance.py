"""Drawing documents that resemble target texts, by importance resampling.

Features are runs of one to three words, hashed into buckets by CRC-32. A bucket's
gain says how much more often it occurs in the target texts than in the documents;
a document's weight adds up the gains of its features. Weights with Gumbel noise
draw without replacement, in proportion to the likelihood ratio.

CRC-32 is linear over bits, so a feature's hash is the exclusive or of what each
of its bytes contributes at its distance from the end, and a constant for its
length. The contributions come from a table; all features of many texts are hashed
together. Features longer than the table are folded block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import stored
from tallyhouse.llm.words import SPACE, word_text
from tallyhouse.operators.keys import surrogate_key

BUCKETS = 10_000
#: Longest run of words that forms a feature.
RUN_WORDS = 3
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Documents drawn out of 100 that have enough words.
PERCENT = 5
SEED = 42

#: Bytes of text that are hashed together.
_BLOCK = 1 << 17
#: Features that are hashed together.
_FEATURES = 1 << 12
#: Distances from a feature's end that the table covers.
_REACH = 128


def _contributions() -> np.ndarray:
    """What byte ``b`` adds to a CRC-32 at distance ``d`` from the end: [d, b]."""
    table = np.empty((_REACH, 256), np.uint32)
    table[0] = np.arange(256)
    for _ in range(8):
        table[0] = (table[0] >> 1) ^ np.where(table[0] & 1, np.uint32(0xEDB88320), np.uint32(0))
    for d in range(1, _REACH):
        table[d] = (table[d - 1] >> 8) ^ table[0][table[d - 1] & 0xFF]
    return table


_TABLE = _contributions()
_FLAT = _TABLE.ravel()
#: The CRC-32 of zero bytes: what a feature's length alone contributes.
_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(_REACH + 1)], np.uint32)
_ALL = np.uint32(0xFFFFFFFF)


def _sums(data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Exclusive or of the byte contributions of spans no longer than the table."""
    first = np.cumsum(size) - size
    place = np.arange(first[-1] + size[-1], dtype=np.int32)
    back = np.repeat((first + size - 1).astype(np.int32), size)
    back -= place
    place += np.repeat((starts - first).astype(np.int32), size)
    back <<= 8
    back |= data.take(place)
    return np.bitwise_xor.reduceat(_FLAT.take(back), first)


def _folded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of long spans: each block moves the state on by the block's length."""
    size = (ends - starts - 1) % _REACH + 1
    state = _sums(data, starts, size) ^ _LENGTH[size] ^ _ALL
    at = starts + size
    while len(more := np.flatnonzero(at < ends)):
        block = _sums(data, at[more], np.full(len(more), _REACH))
        for k in range(4):  # the state acts like the first four bytes of the next block
            block ^= _TABLE[_REACH - 1 - k][state[more] >> np.uint32(8 * k) & np.uint32(0xFF)]
        state[more] = block
        at[more] += _REACH
    return state ^ _ALL


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each non-empty span ``data[starts[i]:ends[i]]``."""
    size = ends - starts
    hashes = np.empty(len(starts), np.uint32)
    short = size <= _REACH
    if short.all():
        return _sums(data, starts, size) ^ _LENGTH[size] if len(size) else hashes
    if short.any():
        hashes[short] = _sums(data, starts[short], size[short]) ^ _LENGTH[size[short]]
    hashes[~short] = _folded(data, starts[~short], ends[~short])
    return hashes


def _packed(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts with words, separated by single spaces, in blocks of at least one text."""
    owners: list[int] = []
    held: list[bytes] = []
    size = 0
    for owner, text in enumerate(texts):
        raw = word_text(text)
        while b"  " in raw:
            raw = raw.replace(b"  ", b" ")
        raw = raw.strip(b" ")
        if not raw:
            continue
        if held and size + len(raw) > _BLOCK:
            yield owners, held
            owners, held, size = [], [], 0
        owners.append(owner)
        held.append(raw)
        size += len(raw)
    if held:
        yield owners, held


def feature_hashes(texts: Iterable[str | None], longest: int = RUN_WORDS
                   ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(run length, text numbers, hashes) of all features of ``texts``, in pieces."""
    for owners, held in _packed(texts):
        data = np.frombuffer(b" ".join(held), np.uint8)
        gaps = np.flatnonzero(data == SPACE)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        size = np.array([len(raw) + 1 for raw in held])
        owner = np.repeat(owners, np.diff(np.searchsorted(starts, np.append(0, np.cumsum(size)))))
        for words in range(1, longest + 1):
            for at in range(0, len(starts) - words + 1, _FEATURES):
                first = np.arange(at, min(at + _FEATURES, len(starts) - words + 1))
                first = first[owner[first] == owner[first + words - 1]]
                if len(first):
                    yield words, owner[first], span_hashes(
                        data, starts[first], ends[first + words - 1])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for _, _, hashes in feature_hashes(frame["text"]):
                total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    # At most one row for each bucket reaches the driver.
    found = (texts.select("text").mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares, target over corpus, in thousandths."""
    buckets = len(corpus)
    corpus_size, target_size = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_size
                                                / ((s + 1.0) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weight(docs: DataFrame, gains: np.ndarray, column: str = "importance") -> DataFrame:
    """Add a struct of n_words, n_features and weight (the sum of the features' gains)."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        words, features, weight = np.zeros((3, len(texts)), np.int64)
        for run, owner, hashes in feature_hashes(texts):
            first = np.flatnonzero(np.insert(owner[1:] != owner[:-1], 0, True))
            size = np.diff(np.append(first, len(owner)))
            features[owner[first]] += size
            if run == 1:
                words[owner[first]] += size
            weight[owner[first]] += np.add.reduceat(gains[hashes % len(gains)], first)
        return pd.DataFrame({"n_words": words, "n_features": features, "weight": weight})

    return docs.withColumn(column, weigh("text"))


def resample(docs: DataFrame, targets: DataFrame, percent: int = PERCENT,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with enough words, those like ``targets`` likelier.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``
    (columns doc_id and text); rows that aren't drawn have a null rank. The noise
    depends on seed and doc_id only, so reruns agree. Null and empty texts have no
    features and weigh nothing. Null ids share one noise and come last among equal
    scores. Repeated rows are drawn one by one. ``targets`` has a column text.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(targets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(with_weight(docs.select("doc_id", "text"), gains).select(
        "doc_id", "importance.*").withColumn("score", F.col("weight") + noise), "importance")
    enough = F.col("n_words") >= min_words
    drawn = scored.filter(enough).count() * percent // 100
    ranked, _ = surrogate_key(scored, "place", [
        enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(),
        F.col("weight"), F.col("n_features")])
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents with their draw towards the benchmark's texts."""
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"),
                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
