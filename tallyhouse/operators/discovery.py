"""Finding what a feed doesn't declare: its keys, and columns that changed places."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairings whose total similarity differs by less than this count as equal.
SAME_TOTAL = 1e-6
#: A set of columns is first tested on one group of rows in so many.
GROUPS_TRIED_FIRST = 64
#: Most groups with differing rows that are compared by value at once.
GROUPS_COMPARED = 10_000


def smallest_hitting_sets(sets: Sequence[int], columns: int) -> list[int]:
    """All smallest sets of bits, one at least, that share a bit with each of ``sets``."""
    found = [1 << c for c in range(columns)]
    for wanted in sets:
        hit = [s for s in found if s & wanted]
        for missed in (s for s in found if not s & wanted):
            hit += [missed | 1 << c for c in range(columns) if wanted >> c & 1]
        found = [s for s in set(hit) if not any(t != s and t & s == t for t in hit)]
    return sorted(found)


def candidate_keys(rows: DataFrame) -> list[list[str]]:
    """All smallest sets of columns in which no two distinct rows agree.

    Nulls are equal. Rows are grouped by each set under test. Two rows of a group that
    differ elsewhere refute the set, and every other set of columns that they agree in:
    the next sets to test are the smallest ones that no such pair refutes.

    One group in :data:`GROUPS_TRIED_FIRST` is enough to refute most sets. Those that pass
    are tested on all groups, for which only hashes move: of the group, and the least and
    the greatest of its rows. Groups whose rows seem to differ are then compared by value.
    """
    columns = rows.columns
    whole = (1 << len(columns)) - 1

    def grouped(tests: Sequence[int]) -> DataFrame:
        """(tested, row, group): each row once for each tested set, with its group's hash."""
        every = rows.select(F.struct(*columns).alias("row"),
                            F.explode(F.array(*map(F.lit, tests))).alias("tested"))
        return every.withColumn("group", F.xxhash64("tested", *_key_columns(columns)))

    def agreements(groups: DataFrame) -> set[int]:
        """Bits of the columns in which the first and the last row of a group agree.

        At most one number for each set of columns reaches the driver, and as the groups
        keep two rows each, a frequent value costs no more than a rare one.
        """
        keys = [k.alias(f"key{n}") for n, k in enumerate(_key_columns(columns))]
        pairs = groups.groupBy("tested", *keys).agg(F.min("row").alias("a"), F.max("row").alias("b"))
        same = [F.when(F.col("a")[c].eqNullSafe(F.col("b")[c]), 1 << n).otherwise(0)
                for n, c in enumerate(columns)]
        found = pairs.select(reduce(lambda x, y: x + y, same).alias("same")).distinct()
        return {r["same"] for r in found.collect()} - {whole}

    def differing_groups(tests: Sequence[int]) -> list[int]:
        """Hashes of groups with rows that differ, :data:`GROUPS_COMPARED` at most."""
        # Null flags keep rows apart whose values only stand in other columns.
        row = F.xxhash64(*[x for c in columns for x in (F.col("row")[c], F.col("row")[c].isNull())])
        ends = grouped(tests).select("group", row.alias("hash")).groupBy("group").agg(
            F.min("hash").alias("least"), F.max("hash").alias("greatest"))
        return [r["group"] for r in ends.filter("least != greatest").select("group")
                .limit(GROUPS_COMPARED).collect()]

    agree: set[int] = set()
    proven: set[int] = set()

    def unrefuted(tests: Sequence[int]) -> list[int]:
        return [k for k in tests if not any(k & a == k for a in agree)]

    while True:
        keys = smallest_hitting_sets(sorted(whole - a for a in agree), len(columns))
        tests = [k for k in keys if k not in proven]
        if not tests:
            return [[c for n, c in enumerate(columns) if k >> n & 1] for k in keys]
        agree |= agreements(grouped(tests).filter(
            F.pmod("group", F.lit(GROUPS_TRIED_FIRST)) == 0))
        tests = unrefuted(tests)
        if not tests:
            continue
        differing = differing_groups(tests)
        if differing:
            agree |= agreements(grouped(tests).filter(F.col("group").isin(differing)))
        if len(differing) < GROUPS_COMPARED:  # all of them were compared
            proven.update(unrefuted(tests))


def _key_columns(columns: Sequence[str]) -> list[Column]:
    """The columns of ``row`` that belong to the set of bits ``tested``; the others are null."""
    return [F.when(F.col("tested").bitwiseAND(1 << n) != 0, F.col("row")[c])
            for n, c in enumerate(columns)]


def best_pairing(similarity: Sequence[Sequence[float]]) -> list[int]:
    """For each row the column it is paired with, one to one, of greatest total similarity.

    Among equal totals most rows keep their own column, then earlier rows take earlier
    columns.
    """
    size = len(similarity)
    rest = [sum(max(row) for row in similarity[n:]) for n in range(size + 1)]
    best: list[tuple[float, int, list[int]]] = []

    def extend(chosen: list[int], total: float) -> None:
        if best and total + rest[len(chosen)] < max(b[0] for b in best) - SAME_TOTAL:
            return
        if len(chosen) == size:
            best.append((total, sum(a != b for a, b in enumerate(chosen)), chosen))
            return
        for column in sorted(set(range(size)) - set(chosen),
                             key=lambda c: -similarity[len(chosen)][c]):
            extend([*chosen, column], total + similarity[len(chosen)][column])

    extend([], 0.0)
    greatest = max(b[0] for b in best)
    return min(b[1:] for b in best if b[0] >= greatest - SAME_TOTAL)[1]


def moved_columns(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                  columns: Mapping[str, Sequence[str]]) -> list[tuple[str, str, str]]:
    """(feed, column, earlier column whose values now arrive in it) of each text column.

    Two columns are as similar as their distinct values overlap. Every value of a feed
    carries one bit for each column and delivery that it occurs in; how many values have
    each pattern of bits gives all similarities at once.
    """
    def values(feed: str, rows: DataFrame, shift: int) -> DataFrame:
        held = F.array(*[F.struct(F.lit(1 << n + shift).cast("bigint").alias("place"),
                                  F.col(c).alias("value")) for n, c in enumerate(columns[feed])])
        return rows.select(F.lit(feed).alias("feed"), F.inline(held)).filter("value IS NOT NULL")

    every = reduce(DataFrame.union, [
        values(feed, rows[feed], shift) for feed in columns
        for rows, shift in ((before, 0), (after, len(columns[feed])))])
    patterns = (every.groupBy("feed", "value").agg(F.bit_or("place").alias("places"))
                .groupBy("feed", "places").count().collect())
    result = []
    for feed, names in columns.items():
        size = len(names)
        counts = [(r["places"], r["count"]) for r in patterns if r["feed"] == feed]

        def overlap(new: int, old: int) -> float:
            bits = 1 << new + size, 1 << old
            both = sum(n for places, n in counts if places & bits[0] and places & bits[1])
            either = sum(n for places, n in counts if places & (bits[0] | bits[1]))
            return both / either if either else 0.0

        pairing = best_pairing([[overlap(new, old) for old in range(size)] for new in range(size)])
        result += [(feed, name, names[old]) for name, old in zip(names, pairing)]
    return result
