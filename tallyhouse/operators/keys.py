"""Dense positional surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY ...)`` without a partition sends every row to one
task. Instead the rows are range-partitioned on the total order, sorted within
each partition and written to a reliable checkpoint, which fixes both the
partition boundaries and the order inside each partition. Each row's key is
then ``rows in earlier partitions + position in its partition + 1``: only one
count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_dir

_POSITION_BITS = 33


def surrogate_key(df: DataFrame, name: str, order: Sequence[Column],
                  num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` 1..N in ``order``; returns (frame, N).

    ``order`` must be a total order up to exact duplicates (which may take
    their numbers in any order). The key column comes first.
    ``num_partitions`` fixes the number of ranges; by default the session's
    shuffle partitions, coalesced by adaptive execution.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count, adaptive execution sizes the ranges from the
    # real data; coalescing merges neighbouring ranges, so partition order
    # stays the global order.
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    staged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    rid = F.monotonically_increasing_id()
    positioned = staged.withColumn("_rid", rid)
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    counts = {r["_part"]: r["_n"] for r in
              positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .collect()}
    if not counts:
        empty = staged.select(F.lit(None).cast("bigint").alias(name), *df.columns)
        return empty.limit(0), 0
    offsets, running = [], 0
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          (part + 1).cast("int"))
    position = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = positioned.select((offset + position + 1).alias(name), *df.columns)
    return keyed, running
