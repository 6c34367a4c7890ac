"""Version handling: newest row per key and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[Column | str],
                   order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (e.g. newest date first).

    Written as ``row_number() = 1`` so that Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle: each map task already keeps only
    one row per key, so a hot key costs no more than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def close_intervals(df: DataFrame, keys: Sequence[Column | str], start: str,
                    ties: Sequence[Column], end: str) -> DataFrame:
    """Set ``end`` to the next version's ``start`` within each key; the last is NULL.

    Versions are ordered by ``start`` ascending, NULLs first, then ``ties``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(), *ties)
    return df.withColumn(end, F.lead(F.col(start)).over(w))
