"""Counting operators: row counts, duplicate keys, distinct values, equal groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One row per table: its name and row count (zero when empty).

    Each count is a global aggregate, so an empty table still yields a row;
    the per-table aggregates are unioned into a single job.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
             .select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, keys: Sequence[Column | str], n: str = "n") -> DataFrame:
    """``GROUP BY keys HAVING count(*) > 1``; NULL keys form one group."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))
            .filter(F.col(n) > 1))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The value combinations that occur."""
    return df.select(*cols).distinct()


def equal_groups(df: DataFrame, value: Column, tie: Column, groups: int,
                 name: str) -> DataFrame:
    """Split rows sorted by ``value`` then ``tie`` into ``groups`` consecutive groups.

    Group sizes differ by at most one, earlier groups taking the extra rows
    (``ntile`` semantics). Computed from a dense position, which is produced
    by range partitioning rather than a single-partition window.
    """
    from tallyhouse.operators.keys import surrogate_key
    keyed, total = surrogate_key(df.withColumn("_v", value).withColumn("_t", tie),
                                 "_pos", [F.col("_v").asc_nulls_first(),
                                          F.col("_t").asc_nulls_first()])
    base, extra = divmod(total, groups) if groups else (0, 0)
    pos = F.col("_pos") - 1
    big = F.lit(extra * (base + 1))
    grp = F.when(pos < big, F.floor(pos / F.lit(base + 1)) + 1).otherwise(
        F.floor((pos - big) / F.lit(max(base, 1))) + 1 + F.lit(extra))
    return keyed.withColumn(name, grp.cast("int")).drop("_pos", "_v", "_t")


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                  value: str, name: str) -> DataFrame:
    """Cumulative sum of ``value`` per partition in ``order``."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value).over(w))


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Partition ``df`` by ``keys`` for work that is long although its groups are small.

    Adaptive execution would merge partitions with few bytes and leave the groups to a
    few tasks; a number given here stays. It also suits aggregates with nearly as many
    groups as rows: no task then holds the groups of a whole file split in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
