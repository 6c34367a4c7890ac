"""Joins: enrichment, surrogate-key lookup, orphans and point-in-time matches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import spread_groups

#: Largest lookup side (in rows) that is broadcast. Overridable per session
#: through ``tallyhouse.broadcast.maxRows``.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
#: Share of the probe side above which a key counts as hot and is salted.
DEFAULT_HOT_KEY_SHARE = 0.01
#: Number of salt buckets a hot key is spread over.
DEFAULT_SALT_BUCKETS = 32
#: Number of buckets in which rows are counted to find hot keys.
KEY_BUCKETS = 4096


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("tallyhouse.broadcast.maxRows", None)
    return int(value) if value is not None else DEFAULT_MAX_BROADCAST_ROWS


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast-hint ``df`` only after checking it has at most ``max_rows`` rows.

    Larger frames are returned unchanged, leaving Spark (and adaptive
    execution, from real shuffle sizes) to choose a shuffle join.
    """
    limit = max_rows if max_rows is not None else max_broadcast_rows(df)
    return F.broadcast(df) if df.count() <= limit else df


def enrich_left(base: DataFrame, lookup: DataFrame, on: Column) -> DataFrame:
    """Left equi-join: a miss gives NULLs, duplicate lookup keys multiply rows."""
    return base.join(lookup, on, "left")


def enrich_left_skewed(base: DataFrame, lookup: DataFrame, base_key: Column,
                       lookup_key: Column, max_rows: int | None = None,
                       hot_share: float = DEFAULT_HOT_KEY_SHARE,
                       salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Left equi-join that survives a hot key on the *lookup* side.

    Same result as :func:`enrich_left` on the key equality. A lookup side of
    at most ``max_rows`` rows is broadcast. Otherwise keys holding at least
    ``hot_share`` of the lookup rows are split: their lookup rows are spread
    over ``salt_buckets`` buckets and each base row with such a key is
    replicated once per bucket and inner-joined (the key is known to match,
    so no NULL row is invented); all other rows take a plain shuffle join.
    """
    lk = lookup.withColumn("_ek", lookup_key)
    limit = max_rows if max_rows is not None else max_broadcast_rows(base)
    b = base.withColumn("_bk", base_key)
    if lk.count() <= limit:
        return b.join(F.broadcast(lk), b["_bk"] == lk["_ek"], "left").drop("_bk", "_ek")
    hot = hot_keys(lk, "_ek", hot_share)
    if not hot:
        return b.join(lk, b["_bk"] == lk["_ek"], "left").drop("_bk", "_ek")
    base_hot = F.col("_bk").isin(hot)
    cold_base = b.filter(~base_hot | F.col("_bk").isNull())
    cold_lk = lk.filter(~F.col("_ek").isin(hot))
    cold = cold_base.join(cold_lk, cold_base["_bk"] == cold_lk["_ek"], "left")
    hot_base = b.filter(base_hot).withColumn(
        "_s", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    hot_lk = lk.filter(F.col("_ek").isin(hot)).withColumn(
        "_s2", F.pmod(F.xxhash64(*[F.col(c) for c in lookup.columns]), F.lit(salt_buckets)))
    warm = hot_base.join(hot_lk, (hot_base["_bk"] == hot_lk["_ek"])
                         & (hot_base["_s"] == hot_lk["_s2"])).drop("_s", "_s2")
    return cold.unionByName(warm).drop("_bk", "_ek")


def lookup_keys(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column,
                take: Sequence[str], dim_rows: int | None = None,
                max_rows: int | None = None,
                hot_share: float = DEFAULT_HOT_KEY_SHARE,
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                residual: Callable[[DataFrame, DataFrame], Column] | None = None,
                ) -> DataFrame:
    """Attach ``take`` columns of ``dim`` to every ``fact`` row by key (left join).

    A miss or a NULL key keeps the fact row with NULLs; several dimension rows
    with the key multiply it. Two physical strategies:

    * the dimension lookup has at most ``max_rows`` rows: broadcast hash join,
      no shuffle of the fact;
    * otherwise a shuffle join in which keys holding at least ``hot_share``
      of the fact rows are salted over ``salt_buckets`` buckets (their
      dimension rows replicated per bucket) and NULL keys are spread by the
      same salt, so no single task receives a hot key's lines. At most
      ``1 / hot_share`` keys can be hot, so the hot-key list is bounded. The
      join sorts its rows, so they are dealt out to many small tasks.

    ``residual(probe, lookup)`` adds a non-equi condition (e.g. a validity
    interval) evaluated on the matched pairs.
    """
    lookup = dim.select(dim_key.alias("_lk"), *take)
    limit = max_rows if max_rows is not None else max_broadcast_rows(fact)
    rows = dim_rows if dim_rows is not None else lookup.count()
    probe = fact.withColumn("_fk", fact_key)
    if rows <= limit:
        cond = probe["_fk"] == lookup["_lk"]
        if residual is not None:
            cond = cond & residual(probe, lookup)
        joined = probe.join(F.broadcast(lookup), cond, "left")
        return joined.drop("_fk", "_lk")

    hot = hot_keys(probe, "_fk", hot_share)
    is_hot = F.col("_fk").isin(hot) if hot else F.lit(False)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets))
    salted_probe = probe.withColumn(
        "_salt", F.when(is_hot | F.col("_fk").isNull(), spread).otherwise(F.lit(0)))
    lk_hot = F.col("_lk").isin(hot) if hot else F.lit(False)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.when(lk_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                           .otherwise(F.array(F.lit(0)))))
    cond = ((salted_probe["_fk"] == salted_lookup["_lk"])
            & (salted_probe["_salt"] == salted_lookup["_salt"]))
    if residual is not None:
        cond = cond & residual(salted_probe, salted_lookup)
    joined = spread_groups(salted_probe, "_fk", "_salt").join(salted_lookup, cond, "left")
    return joined.drop("_fk", "_lk", "_salt")


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_KEY_SHARE) -> list:
    """Non-NULL values of ``key`` holding at least ``share`` of the rows of ``df``.

    Rows are first counted by buckets of their keys' hashes, so what a task holds and
    shuffles doesn't grow with the number of keys. Only a bucket with that many rows can
    have such a key; a second pass counts the single keys of those buckets, if there are
    any. At most ``1 / share`` keys can qualify, so the list is bounded.
    """
    bucket = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)))
    counts = {r["bucket"]: r["count"] for r in df.groupBy(bucket.alias("bucket")).count().collect()}
    threshold = max(1, int(sum(counts.values()) * share))
    full = [b for b, n in counts.items() if b is not None and n >= threshold]
    if not full:
        return []
    keys = df.filter(bucket.isin(full)).groupBy(key).count().filter(F.col("count") >= threshold)
    return [r[key] for r in keys.limit(int(1 / share) + 1).collect()]


def find_orphans(fact: DataFrame, key: str) -> DataFrame:
    """Fact rows whose dimension key is NULL, i.e. that matched no dimension row.

    Surrogate keys are only ever NULL after a failed lookup, so a filter is an
    exact anti join that needs no second pass over the dimension.
    """
    return fact.filter(F.col(key).isNull())


def point_in_time_join(facts: DataFrame, versions: DataFrame, fact_key: Column,
                       version_key: Column, at: Column, start: str, end: str,
                       take: Sequence[str], max_rows: int | None = None) -> DataFrame:
    """Left-join each fact to the versions valid at ``at``: ``start <= at < end``.

    An open ``end`` (NULL) means current and a NULL ``at`` matches nothing.
    The key equality drives the join (broadcast or salted shuffle, see
    :func:`lookup_keys`) and the interval is a residual condition, so there is
    no range or cross join.
    """
    probe = facts.withColumn("_at", at)
    versions = versions.select(F.col(start).alias("_vs"), F.col(end).alias("_ve"),
                               *[F.col(c) for c in take], version_key.alias("_vkey"))

    def valid(p: DataFrame, v: DataFrame) -> Column:
        return (v["_vs"] <= p["_at"]) & (v["_ve"].isNull() | (p["_at"] < v["_ve"]))

    joined = lookup_keys(probe, versions, fact_key, F.col("_vkey"),
                         ["_vs", "_ve", *take], max_rows=max_rows, residual=valid)
    return joined.drop("_at", "_vs", "_ve")
