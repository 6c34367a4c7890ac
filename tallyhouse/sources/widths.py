"""Declared-width validation: accept, reject and explain rows.

A row is accepted when every text column is NULL or at most its declared
width in characters (spaces count, a non-ASCII letter is one character).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import FEEDS_BY_NAME, Feed


def _feed(feed: Feed | str) -> Feed:
    return FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed


def fits_widths(feed: Feed | str) -> Column:
    """Predicate: every width-limited text column of the row fits (NULL fits)."""
    f = _feed(feed)
    checks = [F.coalesce(F.length(F.col(c)) <= w, F.lit(True)) for c, w in f.widths.items()]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def accepted(df: DataFrame, feed: Feed | str) -> DataFrame:
    """Rows of a feed that fit the declared widths, everything else unchanged."""
    return df.filter(fits_widths(feed))


def rejected(df: DataFrame, feed: Feed | str) -> DataFrame:
    """Rows of a feed with at least one over-wide text value."""
    return df.filter(~fits_widths(feed))


def width_violations(df: DataFrame, feed: Feed | str) -> DataFrame:
    """One row per (input row, over-wide column): feed, column_name, value, length, width.

    A single narrow pass: each row builds a small array of its violations and
    ``inline`` expands it, so rows that fit produce nothing.
    """
    f = _feed(feed)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                      F.length(F.col(c)).alias("length"), F.lit(w).alias("width"))
             for c, w in f.widths.items()]
    return (df.select(F.inline(F.filter(F.array(*items),
                                        lambda s: s["length"] > s["width"])))
            .select(F.lit(f.name).alias("feed"), "column_name", "value",
                    F.col("length").cast("int").alias("length"),
                    F.col("width").cast("int").alias("width")))


def route_rows(raw: DataFrame, feed: Feed | str) -> DataFrame:
    """Tag each row of a permissive delimited load: ok, malformed or overwide.

    ``malformed`` rows broke the declared types or field count (their text is
    in ``_corrupt_record``); ``overwide`` rows parsed but break a width.
    """
    f = _feed(feed)
    route = (F.when(F.col("_corrupt_record").isNotNull(), F.lit("malformed"))
             .when(~fits_widths(f), F.lit("overwide")).otherwise(F.lit("ok")))
    return raw.withColumn("route", route)
