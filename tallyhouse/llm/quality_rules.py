"""Quality filter: base rules, then a calibrated n-gram logistic regression.

The base rules reject texts under 50 words and texts where more than half of
the words lie in repeated 3-word windows. What they leave is judged by a
logistic regression over hashed word and character n-grams. It is trained on a
bounded sample of labelled documents; one fifth of that sample is kept out of
the fit to turn its margins into probabilities (Platt scaling), so that fixed
thresholds mean the same after every training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import ngram_scores
from tallyhouse.llm.calibration import platt
from tallyhouse.llm.repetition import text_counts
from tallyhouse.llm.samples import labelled_sample

#: Labelled documents that the model is trained on, at most.
TRAINING_ROWS = 4000
EPOCHS = 12
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents under this calibrated probability of good quality are dropped.
KEEP_FROM = 0.5


@dataclass
class RuleModel:
    """Probability of good quality: sigmoid(slope * mean weight + intercept)."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts) -> np.ndarray:
        margin = self.slope * ngram_scores.mean_weight(texts, self.weights) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(texts: list[str | None], labels: np.ndarray, weights: np.ndarray,
          epochs: int = EPOCHS, rate: float = 2.0, seed: int = 2) -> RuleModel:
    """Fit and calibrate; without rows of both classes, everything gets their share."""
    size = 1 << ngram_scores.BITS
    calibrate = np.arange(len(labels)) % 5 == 0
    if any(len(set(labels[part].tolist())) < 2 for part in (calibrate, ~calibrate)):
        share = float(np.average(labels, weights=weights)) if len(labels) else 1.0
        share = min(max(share, 0.01), 0.99)
        return RuleModel(np.zeros(size, np.float32), 1.0, float(np.log(share / (1 - share))))
    bags = ngram_scores.bags(texts)
    learned, bias = np.zeros(size, np.float32), 0.0
    rng = np.random.default_rng(seed)
    rows = np.flatnonzero(~calibrate)
    for epoch in range(epochs):
        for i in rng.permutation(rows):
            ids, shares = bags[i]
            margin = np.clip(float(shares @ learned[ids]) + bias, -30, 30)
            error = rate / (1 + epoch) * (labels[i] - 1 / (1 + np.exp(-margin)))
            learned[ids] += shares * np.float32(error / max(1e-6, float(shares @ shares)))
            bias += 0.1 * error
    margins = np.array([float(s @ learned[i]) for i, s in (bags[k] for k in np.flatnonzero(
        calibrate))])
    return RuleModel(learned, *platt(margins, labels[calibrate], weights[calibrate]))


def train_rule_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Train on a bounded sample of the documents with a quality label."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", rows)
    return train(sample["text"].tolist(), sample["label"].to_numpy(int),
                 sample["weight"].to_numpy(float))


def judge_quality(docs: DataFrame, model: RuleModel, column: str = "quality") -> DataFrame:
    """Add a struct with the counts, the base rules' result, the probability and ``kept``.

    Null texts have no words, so the base rules reject them.
    """
    kind = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, probability double, kept boolean")

    @F.pandas_udf(kind)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = text_counts(texts)
            out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
                100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
            out["probability"] = model.probabilities(texts)
            out["kept"] = ~out["base_failed"] & (out["probability"] >= KEEP_FROM)
            yield out

    return docs.withColumn(column, judge("text"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its word, symbol and repetition counts and whether it is kept.

    Null and empty texts fail the base rules; repeated rows are judged one by one.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return judge_quality(docs, train_rule_model(docs, labels)).select("doc_id", "quality.*")
