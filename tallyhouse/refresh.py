"""Bring the stored sales fact up to date with what changed between two deliveries.

A fact row depends on one sales line and on the dimension rows that it matches. So
only those lines need a new look whose extract file changed, or whose product or
customer has other dimension rows than before. Their fact rows are built for both
deliveries and counted with opposite signs, so that whatever stayed the same cancels
out. All other stored rows are carried over; only their positional keys are
translated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.text import natural_key
from tallyhouse.operators.joins import lookup_keys
from tallyhouse.plans.gold import FACT_NAMES, StarSchema, build_star
from tallyhouse.plans.silver import clean_sales, silver_frames
from tallyhouse.schemas import SALES
from tallyhouse.session import checkpoint_dir
from tallyhouse.tables import store_star, stored_star

#: The values of a fact row that don't depend on how dimension rows are numbered.
FACT_VALUES = ["order_number", "product_id", "customer_id", "order_date", "shipping_date",
               "due_date", "sales_amount", "quantity", "price"]
FACT_COLUMNS = list(FACT_NAMES.values())


def signed_counts(before: DataFrame, after: DataFrame, columns: Sequence[str],
                  name: str = "change") -> DataFrame:
    """New minus old number of copies of each distinct row, where it isn't zero."""
    signs = (before.select(*columns, F.lit(-1).alias(name))
             .unionByName(after.select(*columns, F.lit(1).alias(name))))
    return (signs.groupBy(*columns).agg(F.sum(name).cast("bigint").alias(name))
            .filter(F.col(name) != 0))


def changed_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """(key): extract files whose lines differ between two deliveries, in any order.

    Each file's lines are added up to checksums in one pass that combines before its
    shuffle, so no line moves.
    """
    row = F.xxhash64(*SALES.columns).cast("decimal(20,0)")
    again = F.xxhash64(F.lit(1), *reversed(SALES.columns)).cast("decimal(20,0)")
    signs = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1)))
    return (signs.groupBy(F.coalesce("src_file", F.lit("")).alias("key"))
            .agg(F.sum("_sign").alias("n"), F.sum(F.col("_sign") * row).alias("a"),
                 F.sum(F.col("_sign") * again).alias("b"))
            .filter("n != 0 OR a != 0 OR b != 0").select("key"))


def _lines_to_review(lines: DataFrame, reasons: list[tuple[DataFrame, Column]]) -> DataFrame:
    """Clean sales lines that match at least one of the (keys, line key) pairs."""
    rows = clean_sales(lines, keep=("src_file",))
    flags = []
    for n, (keys, line_key) in enumerate(reasons):
        flags.append(f"_reason{n}")
        rows = lookup_keys(rows, keys.withColumn(flags[-1], F.lit(True)), line_key,
                           F.col("key"), flags[-1:])
    return rows.filter(F.coalesce(*flags)).drop(*flags)


def _fact_rows(lines: DataFrame, star: StarSchema) -> DataFrame:
    """Fact rows of clean lines, with the ids of the matched dimension rows beside the keys."""
    products = lookup_keys(lines, star.dim_products, natural_key("sls_prd_key"),
                           natural_key("product_number"), ["product_key", "product_id"],
                           dim_rows=star.product_rows)
    both = lookup_keys(products, star.dim_customers, F.col("sls_cust_id"), F.col("customer_id"),
                       ["customer_key", "customer_id"], dim_rows=star.customer_rows)
    return both.select(*[F.col(old).alias(new) for old, new in FACT_NAMES.items()],
                       "product_id", "customer_id")


def customer_key_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """(customer_id, old_key, new_key): each customer's keys in two customer dimensions.

    Keys follow the customer ids, so a customer's keys are consecutive: its first key
    and their number say them all. The first old key corresponds to the first new one,
    and so on; keys without a counterpart have a null beside them.
    """
    def ranges(dim: DataFrame, name: str) -> DataFrame:
        return dim.groupBy(F.col("customer_id").alias(f"{name}_id")).agg(
            F.min("customer_key").alias(f"{name}_first"), F.count(F.lit(1)).alias(f"{name}_n"))

    both = ranges(before, "old").join(
        ranges(after, "new"), F.col("old_id").eqNullSafe(F.col("new_id")), "full")
    most = F.greatest("old_n", "new_n")
    keys = [F.when(F.col("place") < F.col(f"{name}_n"), F.col(f"{name}_first") + F.col("place"))
            .alias(f"{name}_key") for name in ("old", "new")]
    return (both.withColumn("place", F.explode(F.sequence(F.lit(0).cast("bigint"), most - 1)))
            .select(F.coalesce("old_id", "new_id").alias("customer_id"), *keys))


def product_key_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """(old_key, new_key) of products whose number has as many rows in both dimensions."""
    def placed(dim: DataFrame, name: str) -> DataFrame:
        number = natural_key("product_number")
        place = F.row_number().over(Window.partitionBy(number).orderBy("product_key"))
        return dim.select(number.alias("number"), place.alias("place"),
                          F.col("product_key").alias(name))

    old, new = placed(before, "old_key"), placed(after, "new_key")
    same = old["number"].eqNullSafe(new["number"]) & (old["place"] == new["place"])
    return old.join(new, same).select("old_key", "new_key")


def _without(fact: DataFrame, removed: DataFrame) -> DataFrame:
    """``fact`` less the ``removed`` rows, copy by copy.

    Only rows of orders that lose a row are counted; the others pass as they are.
    """
    order = F.coalesce("order_number", F.lit(""))
    orders = removed.select(order.alias("key")).distinct().withColumn("_loses", F.lit(True))
    marked = lookup_keys(fact, orders, order, F.col("key"), ["_loses"])
    left = signed_counts(removed, marked.filter("_loses"), FACT_COLUMNS, "_copies")
    copies = left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    return marked.filter("_loses IS NULL").select(*FACT_COLUMNS).unionByName(
        copies.select(*FACT_COLUMNS))


def _with_new_keys(fact: DataFrame, old: StarSchema, new: StarSchema) -> DataFrame:
    """``fact`` with its keys translated from the old dimensions to the new ones."""
    for key, moves, rows in (
            ("product_key", product_key_moves(old.dim_products, new.dim_products),
             old.product_rows),
            ("customer_key", customer_key_moves(old.dim_customers, new.dim_customers)
             .filter("old_key IS NOT NULL"), old.customer_rows)):
        fact = (lookup_keys(fact, moves, F.col(key), F.col("old_key"), ["new_key"], dim_rows=rows)
                .drop(key).withColumnRenamed("new_key", key))
    return fact.select(*FACT_COLUMNS)


def store_fact(spark: SparkSession, feeds: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF
               ) -> DataFrame:
    """Build and publish the sales fact of one delivery (accepted rows by feed name)."""
    return store_star(spark, build_star(silver_frames(feeds, as_of)))


def update_fact(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame],
                as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Turn the stored fact of the delivery ``before`` into that of ``after``.

    Both map feed names to accepted rows. The new fact equals a rebuilt one, copies
    included, and is published with its dimensions in one commit, so a failed update
    leaves the earlier fact in place. Returns one row for each distinct fact row whose
    number of copies changed: its :data:`FACT_VALUES` and ``change``.
    """
    checkpoint_dir(spark)
    old, new = stored_star(spark), build_star(silver_frames(after, as_of))
    products = signed_counts(*(star.dim_products.select(
        natural_key("product_number").alias("key"), "product_id") for star in (old, new)),
        ["key", "product_id"])
    customers = signed_counts(*(star.dim_customers.select(F.col("customer_id").alias("key"))
                                for star in (old, new)), ["key"])
    reasons = [(keys.select("key").distinct().checkpoint(), line_key) for keys, line_key in (
        (changed_files(before[SALES.name], after[SALES.name]), F.coalesce("src_file", F.lit(""))),
        (products, natural_key("sls_prd_key")), (customers, F.col("sls_cust_id")))]
    removed, added = (_fact_rows(_lines_to_review(feeds[SALES.name], reasons), star).checkpoint()
                      for feeds, star in ((before, old), (after, new)))
    changes = signed_counts(removed, added, FACT_VALUES).checkpoint()
    kept = _with_new_keys(_without(old.fact_sales, removed), old, new)
    new.fact_sales = kept.unionByName(added.select(*FACT_COLUMNS))
    store_star(spark, new)
    return changes
