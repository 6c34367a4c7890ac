"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """crc32 of the key as text, modulo ``folds`` (null key: null)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    where: Column | None = None) -> pd.DataFrame:
    """Up to ``rows`` labelled documents, half of each class, on the driver.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; null labels and
    ids are ignored and an id with both labels counts as 1. Documents are
    drawn in the order of a hash of their id, so a rerun draws the same ones.
    Returns text, the document's other columns, ``label`` (0/1) and
    ``weight``: how many labelled documents of its class each row stands for.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if where is not None:
        known = known.filter(where)
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("_label"))
    totals = {r["_label"]: r["n"] for r in
              known.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [known.filter(F.col("_label") == value)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for value in (0, 1)]
    # At most ``rows`` ids: small enough for every executor.
    chosen = F.broadcast(drawn[0].unionAll(drawn[1]))
    found = docs.join(chosen, "doc_id").toPandas()
    found = found.drop_duplicates(["doc_id", "text"]).sort_values(
        ["doc_id", "text"]).sample(frac=1, random_state=7)
    found = found.rename(columns={"_label": "label"}).reset_index(drop=True)
    size = found.groupby("label")["label"].transform("size")
    found["weight"] = found["label"].map(totals) / size
    return found
