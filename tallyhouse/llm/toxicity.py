"""Toxicity from a convolutional text classifier over hashed word embeddings.

A word's vector is the sum of the learned vectors of its hash and of the
hashes of its first few bytes, so inflected forms of a toxic stem are known
without having been seen. Filters one, two and three words wide slide over the
whole text, each keeps its largest response, and a logistic layer turns those
into a probability. One insult in a very long text therefore weighs as much as
in a short one.

Everything is trained in numpy on a bounded sample of labelled documents.
Vectors start from how much more often their hash occurs in toxic documents;
hashes without such a lean share the zero vector. A fifth of the sample is kept
out of the fit, to turn responses into probabilities and to choose, for each
language, the probability from which a document counts as toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.calibration import platt
from tallyhouse.llm.hashing import Block, blocks
from tallyhouse.llm.samples import fold, labelled_sample

#: Labelled documents that the model is trained on, at most.
TRAINING_ROWS = 4000
EPOCHS = 8
HELD_OUT_FOLDS = 3
#: Probability from which a document counts as toxic, unless its language has its own.
TOXIC_FROM = 0.7

BITS = 22
PREFIXES = (4, 5, 6, 7, 8)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Windows are dealt in turn to so many groups, each pooled by its maximum, so that words
#: which mean little alone add up.
GROUPS = 4
_PAD = max(WIDTHS) - 1

#: Letters in lower case, digits and all bytes of other scripts stay; the rest is space.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in
                 bytes(range(256)).lower())
#: For each column of the filter table: its filter and its offset in the window.
_FILTER = np.concatenate([np.tile(np.arange(FILTERS) + k * FILTERS, w)
                          for k, w in enumerate(WIDTHS)])
_OFFSET = np.concatenate([np.repeat(np.arange(w), FILTERS) for w in WIDTHS])


def _buckets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of each word (one row a word), and the words of each part."""
    words = block.words()
    shift = np.uint64(64 - BITS)
    columns = [words.hashes() >> shift]
    columns += [(words.hashes(k) * np.uint64(2 * k + 1)) >> shift for k in PREFIXES]
    return np.stack(columns, axis=1).astype(np.int32), words.first, words.last


@dataclass
class ToxicityModel:
    """``slots`` names the hash buckets that rows 1.. of ``vectors`` belong to."""

    slots: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def rows(self) -> np.ndarray:
        """For each hash bucket its row in ``vectors``; 0 is the zero vector."""
        table = np.zeros(1 << BITS, np.int32)
        table[self.slots] = np.arange(1, len(self.slots) + 1)
        return table

    def responses(self, words: np.ndarray) -> np.ndarray:
        """Response of each filter at each word, from the words' (padded) vectors."""
        each = words @ self.filters.T
        out = np.empty((len(words) - _PAD, len(WIDTHS) * FILTERS), np.float32)
        column = 0
        for k, width in enumerate(WIDTHS):
            part = out[:, k * FILTERS:(k + 1) * FILTERS]
            part[:] = each[:len(part), column:column + FILTERS]
            for offset in range(1, width):
                at = column + offset * FILTERS
                part += each[offset:offset + len(part), at:at + FILTERS]
            column += width * FILTERS
        return out

    def margins(self, texts: Iterable[str | None], table: np.ndarray) -> np.ndarray:
        """Uncalibrated output for each whole text; ``table`` comes from :meth:`rows`."""
        texts = list(texts)
        pooled = np.zeros((len(texts), GROUPS * len(WIDTHS) * FILTERS), np.float32)
        for block in blocks(texts, _LETTERS):
            buckets, first, last = _buckets(block)
            if not len(buckets):
                continue
            # Zero vectors between parts keep windows from reaching the next text, and let
            # each part start with the first group.
            room = -(-(last - first + _PAD) // GROUPS) * GROUPS
            starts = np.cumsum(room) - room
            words = np.zeros((room.sum() + _PAD, DIMENSIONS), np.float32)
            place = np.arange(len(buckets)) + np.repeat(starts - first, last - first)
            known = table[buckets]
            some = np.flatnonzero(known.any(axis=1))
            words[place[some]] = self.vectors[known[some]].sum(axis=1)
            out = self.responses(words)
            each = np.zeros_like(out)  # windows that start behind a part's last word don't count
            each[place] = np.maximum(out[place], 0)
            each = each.reshape(len(out) // GROUPS, -1)
            full = np.flatnonzero(first < last)
            most = np.maximum.reduceat(each, starts[full] // GROUPS, axis=0)
            np.maximum.at(pooled, block.owners[full], most)
        return (pooled.reshape(len(texts), GROUPS, -1).sum(axis=1) @ self.output[:-1]
                + self.output[-1])

    def probabilities(self, texts: Iterable[str | None], table: np.ndarray) -> np.ndarray:
        margin = self.slope * self.margins(texts, table) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))


def _word_buckets(texts: list[str | None]) -> list[np.ndarray]:
    found: list[list[np.ndarray]] = [[np.zeros((0, 1 + len(PREFIXES)), np.int32)] for _ in texts]
    for block in blocks(texts, _LETTERS):
        buckets, first, last = _buckets(block)
        for owner, a, b in zip(block.owners, first, last):
            found[owner].append(buckets[a:b])
    return [np.concatenate(parts) for parts in found]


def _leaning(words: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that lean to one class and whole words that share a beginning with
    them, and how much each leans (-1 to 1)."""
    counts = np.zeros((2, 1 << BITS), np.float32)
    for buckets, label in zip(words, labels):
        counts[label, np.unique(buckets)] += 1
    both = counts.sum(axis=0)
    expected = both * float(labels.mean())
    lean = (counts[1] - expected) / np.sqrt(expected + 1)
    known = (both >= 3) & (np.abs(lean) >= 1.6)
    toxic = known & (lean > 0)
    for buckets in words:
        forms = buckets[toxic[buckets[:, 1:]].any(axis=1), 0]
        known[forms[both[forms] >= 2]] = True
    slots = np.flatnonzero(known)
    return slots, np.tanh(lean[slots] / 3)


def train(texts: list[str | None], labels: np.ndarray, weights: np.ndarray,
          languages: list[str | None] | None = None, epochs: int = EPOCHS, rate: float = 0.05,
          seed: int = 3) -> ToxicityModel:
    """Fit, calibrate and choose thresholds; without both classes nothing is toxic."""
    rng = np.random.default_rng(seed)
    columns = len(_FILTER)
    calibrate = np.arange(len(labels)) % 5 == 0
    if any(len(set(labels[part].tolist())) < 2 for part in (calibrate, ~calibrate)):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros((1, DIMENSIONS), np.float32),
                             np.zeros((columns, DIMENSIONS), np.float32),
                             np.zeros(len(WIDTHS) * FILTERS + 1, np.float32), 1.0, -5.0)
    fit = np.flatnonzero(~calibrate)
    words = _word_buckets([texts[i] for i in fit])
    slots, lean = _leaning(words, labels[fit])
    vectors = rng.normal(0, 0.05, (len(slots) + 1, DIMENSIONS)).astype(np.float32)
    vectors[1:, 0] = lean
    vectors[0] = 0
    filters = rng.normal(0, 0.1, (columns, DIMENSIONS)).astype(np.float32)
    filters[:, 0] += 0.5
    output = np.full(len(WIDTHS) * FILTERS + 1, 0.1, np.float32)
    output[-1] = -1
    model = ToxicityModel(slots, vectors, filters, output)
    table = model.rows()
    known = [np.concatenate([table[w], np.zeros((_PAD, w.shape[1]), np.int32)]) for w in words]
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(fit)):
            rows = known[i]
            if len(rows) == _PAD:
                continue
            inputs = vectors[rows].sum(axis=1)
            out = model.responses(inputs)
            groups = min(GROUPS, len(out))
            best = np.stack([out[g::GROUPS].argmax(axis=0) * GROUPS + g for g in range(groups)])
            pooled = np.maximum(np.take_along_axis(out, best, axis=0), 0)
            total = pooled.sum(axis=0)
            margin = float(total @ output[:-1] + output[-1])
            error = step * (labels[fit[i]] - 1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            # Only the words under each filter's best windows have a gradient.
            pull = (error * output[:-1] * (pooled > 0))[:, _FILTER, None]
            at = best[:, _FILTER] + _OFFSET
            change = pull * filters
            filters += (pull * inputs[at]).sum(axis=0)
            np.add.at(vectors, rows[at], change[:, :, None, :])
            vectors[0] = 0
            output[:-1] += error * total
            output[-1] += error
    held = np.flatnonzero(calibrate)
    margins = model.margins([texts[i] for i in held], table)
    model.slope, model.intercept = platt(margins, labels[held], weights[held])
    if languages is not None:
        scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.intercept, -30, 30)))
        model.thresholds = language_thresholds(scores, labels[held], weights[held],
                                               [languages[i] for i in held])
    return model


def language_thresholds(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                        languages: list[str | None], least: int = 20) -> dict[str, float]:
    """For each language with ``least`` rows of both classes, the threshold with the
    least weighted error; of equally good ones the nearest to ``TOXIC_FROM``."""
    names = np.array([str(x) for x in languages])
    grid = np.linspace(0.3, 0.95, 14)
    found = {}
    for name in sorted({x for x in languages if x is not None}):
        own = names == name
        if min((labels[own] == k).sum() for k in (0, 1)) < least:
            continue
        errors = [(weights[own] * ((scores[own] >= t) != labels[own])).sum() for t in grid]
        found[name] = float(min(zip(np.round(errors, 6), np.abs(grid - TOXIC_FROM), grid))[2])
    return found


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS
                         ) -> ToxicityModel:
    """Train on labelled documents outside the held-out fold."""
    sample = labelled_sample(docs.select("doc_id", "text", "lang"), labels, "toxic", rows,
                             fold("doc_id", HELD_OUT_FOLDS) != 1)
    return train(sample["text"].tolist(), sample["label"].to_numpy(int),
                 sample["weight"].to_numpy(float), sample["lang"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic (null: as empty)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.rows()
        for texts in batches:
            yield pd.Series(model.probabilities(texts, table))

    return docs.withColumn(column, score("text"))


def language_threshold(model: ToxicityModel, lang: str = "lang"):
    """The column with the threshold of each row's language."""
    threshold = F.lit(TOXIC_FROM)
    for name, value in model.thresholds.items():
        threshold = F.when(F.col(lang) == name, F.lit(value)).otherwise(threshold)
    return threshold


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted, toxic) for every document.

    A third of the documents, by a hash of their id, is held out of training.
    ``predicted`` is 1 from a score of 0.7 on; ``toxic`` uses the threshold of
    the document's language. Null and empty texts are scored like a text
    without known words; repeated rows are scored one by one.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train_toxicity_model(docs, labels)
    return score_toxicity(docs, model, "score").select(
        "doc_id", F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == 1, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        (F.col("score") >= language_threshold(model)).alias("toxic"))
