"""Document quality from learned subword embeddings.

Every hashed word and character n-gram has a learned vector. A document is the
mean of its features' vectors, and a softmax layer turns that mean into the
probability of good quality. Vectors and layer are trained together by
stochastic gradient descent on a bounded sample of labelled documents.

As the softmax of two classes depends on the difference of their outputs, and
that difference is linear in the mean, scoring needs only one number for each
hash bucket: its vector times the difference of the two output columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import ngram_scores
from tallyhouse.llm.samples import fold, labelled_sample

#: Labelled documents that the model is trained on, at most.
TRAINING_ROWS = 4000
DIMENSIONS = 8
EPOCHS = 8
HELD_OUT_FOLDS = 5
GOOD = 0.3


@dataclass
class SubwordModel:
    """``weights[bucket]`` and ``bias`` give the difference of the two outputs."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts) -> np.ndarray:
        margin = ngram_scores.mean_weight(texts, self.weights) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(texts: list[str | None], labels: np.ndarray, weights: np.ndarray,
          dimensions: int = DIMENSIONS, epochs: int = EPOCHS, rate: float = 4.0,
          seed: int = 1) -> SubwordModel:
    """Fit vectors and softmax layer; ``weights`` are the rows' importances.

    With fewer than two classes to learn from, every text gets the share of
    label 1 (0.5 without any rows).
    """
    size = 1 << ngram_scores.BITS
    share = float(np.average(labels, weights=weights)) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        share = min(max(share, 0.01), 0.99)
        return SubwordModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors = ((rng.random((size, dimensions)) - 0.5) / dimensions).astype(np.float32)
    layer = ((rng.random((dimensions, 2)) - 0.5)).astype(np.float32)
    bias = np.zeros(2)
    bags = ngram_scores.bags(texts)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            ids, share_of = bags[i]
            rows = vectors[ids]
            mean = share_of @ rows
            out = mean @ layer + bias
            out = np.exp(out - out.max())
            error = out / out.sum()
            error[labels[i]] -= 1
            error = (error * (rate * (1 - done / steps))).astype(np.float32)
            # Scaling by the features' squared norm keeps the step of a short text
            # and that of a long one alike.
            scale = share_of / max(1e-6, float(share_of @ share_of)) * 0.05
            vectors[ids] = rows - scale[:, None] * (layer @ error)
            layer -= np.outer(mean, error)
            bias -= error * 0.05
            done += 1
    # Trained on equal classes: shift the odds to those of all labelled rows.
    odds = weights[labels == 1].sum() / weights[labels == 0].sum()
    sampled = (labels == 1).sum() / (labels == 0).sum()
    return SubwordModel(vectors @ (layer[:, 1] - layer[:, 0]),
                        float(bias[1] - bias[0] + np.log(odds / sampled)))


def score_quality(docs: DataFrame, model: SubwordModel, column: str = "quality_score"
                  ) -> DataFrame:
    """Add the probability of good quality of each whole text (null: as empty)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probabilities(texts))

    return docs.withColumn(column, score("text"))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS
                        ) -> SubwordModel:
    """Train on labelled documents outside the held-out fold."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", rows,
                             fold("doc_id", HELD_OUT_FOLDS) != 0)
    return train(sample["text"].tolist(), sample["label"].to_numpy(int),
                 sample["weight"].to_numpy(float))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    A fifth of the documents, by a hash of their id, is held out of training.
    ``predicted`` is 1 from a score of 0.3 on. Null and empty texts are scored
    like a text without features; repeated rows are scored one by one.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train_quality_model(docs, labels)
    return score_quality(docs, model, "score").select(
        "doc_id", F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
