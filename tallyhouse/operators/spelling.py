"""Joining texts that differ by a few typing errors, without comparing all pairs.

A text is cut into one piece more than errors are allowed, so at least one piece of
it stands unchanged in any text that close, moved by no more places than there are
errors. The pieces of one side are joined with the parts of the other side that they
could be; only texts that share one are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_texts(left: DataFrame, right: DataFrame, edits: int, same: Sequence[str] = ()
               ) -> DataFrame:
    """All pairs of a left and a right text at most ``edits`` apart.

    Both sides have distinct rows of a column ``text`` and of the columns ``same``, which
    must be equal and not null. Returns these, ``left_text``, ``right_text`` and
    ``distance``: the fewest characters inserted, deleted or replaced.
    """
    pieces = edits + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")
    shift = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    first = F.floor(F.col("piece") * F.col("size") / pieces).cast("int")
    length = F.floor((F.col("piece") + 1) * F.col("size") / pieces).cast("int") - first

    cut = (left.select(*same, F.col("text").alias("left_text"), F.length("text").alias("size"),
                       number)
           .withColumn("part", F.substring("left_text", first + 1, length)))
    # The other text's length differs by the errors at most, as does a piece's place.
    start = first + F.col("shift")
    probe = (right.select(*same, F.col("text").alias("right_text"),
                          F.explode(F.sequence(F.length("text") - edits,
                                               F.length("text") + edits)).alias("size"))
             .filter("size >= 0").select("*", number).select("*", shift.alias("shift"))
             .filter((start >= 0) & (start + length <= F.length("right_text")))
             .withColumn("part", F.substring("right_text", start + 1, length)).drop("shift"))
    pairs = (cut.join(probe, [*same, "size", "piece", "part"])
             .select(*same, "left_text", "right_text").distinct())
    return (pairs.withColumn("distance", F.levenshtein("left_text", "right_text"))
            .filter(F.col("distance") <= edits))
