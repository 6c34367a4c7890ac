"""Ranked search of documents for the words of given items.

A document's score adds up, over an item's terms, how rare the term is times how
often the document holds it, damped by the document's length.

Documents are searched in blocks. In each block the documents are grouped, for one
item, by the set of its terms that they hold, as a mask of bits. No document of a
group can score more than its terms' best values in the block together. Groups are
scored from the highest such bound on, until the next bound is below the worst of
the best documents found so far: no other document can then get among them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import stored
from tallyhouse.llm.words import word_text

TOP = 10
#: Part of the score's damping that depends on the document's length, in percent.
LENGTH_PERCENT = 75
#: Characters of items that one pass over the documents searches for.
PASS_CHARS = 4_000_000
#: Documents that are grouped together.
BLOCK = 4096
#: Documents that are at least scored before the bounds are looked at again.
_STEP = 64
#: Parts that an item's best documents are first ranked in.
_PARTS = 32


@dataclass
class Items:
    """Items as numbers of terms in ``vocabulary``, with how often each term occurs."""

    keys: list[int | None]
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Items:
        counts = [Counter(word_text(text).split()) for _, text in rows]
        vocabulary = {term: n for n, term in enumerate(sorted(set().union(*counts)))}
        return cls([key for key, _ in rows], vocabulary,
                   [np.array([vocabulary[t] for t in c], np.int64) for c in counts],
                   [np.array(list(c.values()), np.int64) for c in counts])


def _spans(starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the spans of ``size[i]`` from ``starts[i]``, one after another."""
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of each document with a term: how many terms it has
    in all, and how often it holds each of those in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, terms, counts = [], [], []
            for text in batch.column("text"):
                words = word_text(text.as_py()).split()
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                held = sorted(known)
                size.append(len(words))
                terms.append(held)
                counts.append([known[t] for t in held])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0")


class Best:
    """The highest-scoring documents so far; equal scores by ascending id, no id last."""

    def __init__(self, top: int):
        self.top = top
        self.rows = np.empty((3, 0), np.int64)  # score, 1 without id, id

    @property
    def least(self) -> int:
        """The lowest score that can still get in."""
        return int(self.rows[0, -1]) if self.rows.shape[1] == self.top else 1

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows[:, rows[0] >= self.least]], axis=1)
        self.rows = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[:self.top]]


class Block:
    """Documents with the terms they hold, by document and by term."""

    def __init__(self, ids: np.ndarray, size: np.ndarray, terms: np.ndarray,
                 values: np.ndarray, weights: np.ndarray):
        self.ids, self.size, self.terms, self.values = ids, size, terms, values
        self.first = np.cumsum(size) - size
        self.weights = weights
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(size)), size)[order]
        self.df = np.bincount(terms, minlength=len(weights))
        self.at = np.cumsum(self.df) - self.df
        self.most = np.zeros(len(weights), np.int64)
        if len(terms):
            held = np.flatnonzero(self.df)
            self.most[held] = np.maximum.reduceat(values[order], self.at[held])

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: Best) -> None:
        """Add to ``best`` every document that can get among the item's best."""
        gain = repeats * self.weights[terms]
        useful = (self.df[terms] > 0) & (gain > 0)
        terms, gain = terms[useful], gain[useful]
        bound = gain * self.most[terms]
        if bound.sum() < best.least:
            return
        holds = np.zeros((-(-len(terms) // 64) * 64, len(self.size)), bool)
        df = self.df[terms]
        holds[np.repeat(np.arange(len(terms)), df), self.holders[_spans(self.at[terms], df)]] = True
        masks = np.ascontiguousarray(np.packbits(holds, axis=0).T).view(np.uint64)
        first, group = _groups(masks)
        highest = bound @ holds[:len(terms), first]
        left = np.flatnonzero(highest >= best.least)
        left = left[np.argsort(-highest[left], kind="stable")]
        members = np.argsort(group, kind="stable")
        size = np.bincount(group)
        start = np.cumsum(size) - size
        gains = np.zeros(len(self.weights), np.int64)
        gains[terms] = gain
        while len(left) and highest[left[0]] >= best.least:
            take = int(np.searchsorted(np.cumsum(size[left]), _STEP)) + 1
            best.add(self._scored(members[_spans(start[left[:take]], size[left[:take]])], gains))
            left = left[take:]

    def _scored(self, docs: np.ndarray, gains: np.ndarray) -> np.ndarray:
        held = _spans(self.first[docs], self.size[docs])
        scores = np.add.reduceat(gains[self.terms[held]] * self.values[held],
                                 np.cumsum(self.size[docs]) - self.size[docs])
        return np.concatenate([scores[None], self.ids[:, docs]])


def _groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of each distinct mask, and the group that each row belongs to."""
    _, first, group = np.unique(masks[:, 0], return_index=True, return_inverse=True)
    for more in masks.T[1:]:
        _, part = np.unique(more, return_inverse=True)
        _, first, group = np.unique(group * len(masks) + part, return_index=True,
                                    return_inverse=True)
    return first, group


def _blocks(batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int
            ) -> Iterator[Block]:
    for at in range(0, batch.num_rows, BLOCK):
        part = batch.slice(at, BLOCK)
        ids = part.column("doc_id")
        known = np.stack([ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64),
                          ids.fill_null(0).to_numpy()])
        length = part.column("n").to_numpy()
        size = part.column("terms").value_lengths().to_numpy().astype(np.int64)
        terms = part.column("terms").flatten().to_numpy().astype(np.int64)
        often = part.column("counts").flatten().to_numpy().astype(np.int64)
        damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * documents // total
        values = 1_000_000_000 * often // (1000 * often + 8 * np.repeat(damping, size))
        some = size > 0
        yield Block(known[:, some], size[some], terms, values, weights)


def search_items(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """The best ``top`` documents of each of a bounded number of items."""
    counted = stored(term_counts(docs, items.vocabulary), "term-counts")
    documents, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.full(len(items.vocabulary), math.floor(1000 * math.log(2.0 * documents + 2)))
    # One row for each term of the items at most.
    for term, df in (counted.select(F.explode("terms").alias("term")).groupBy("term")
                     .count().collect()):
        weights[term] = math.floor(1000 * math.log((2.0 * documents + 2) / (2.0 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in items.keys]
        for batch in batches:
            for block in _blocks(batch, weights, documents, total):
                for terms, repeats, found in zip(items.terms, items.repeats, best):
                    block.search(terms, repeats, found)
        rows = [(n, items.keys[n], None if none else key, score)
                for n, found in enumerate(best) for score, none, key in found.rows.T.tolist()]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["item", "item_id", "doc_id", "score"])

    found = counted.mapInArrow(search, "item long, item_id long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(_PARTS))
    for keys in ([F.col("item"), part], [F.col("item")]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        found = found.withColumn("rank", place).filter(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Only documents that
    score above 0 are ranked; equal scores go by ascending doc_id, null ids last.
    Null and empty texts hold no terms: they rank nowhere and find nothing.
    Repeated documents are ranked one by one. Items repeated with the same id and
    text count once; an id with several texts has a ranking for each.
    """
    wanted = items.select("item_id", "text").filter("text is not null").distinct()
    passes = (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    found = None
    for k in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        best = search_items(docs, Items.of([(r["item_id"], r["text"]) for r in part]), top)
        best = stored(best, "best-documents") if passes > 1 else best
        found = best if found is None else found.unionByName(best)
    return found


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/benchmark.parquet"))
