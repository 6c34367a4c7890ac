"""Typing errors: misspelt countries, and people registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import NOT_AVAILABLE
from tallyhouse.operators.graph import component_roots
from tallyhouse.operators.spelling import near_texts
from tallyhouse.session import checkpoint_dir

#: A country's spelling is common if at least this share of the rows has it.
COMMON_SHARE = 0.01
MAX_EDITS = 2


def country_suggestions(locations: DataFrame, common_share: float = COMMON_SHARE,
                        edits: int = MAX_EDITS) -> DataFrame:
    """(cntry, n, suggestion, distance): each rare spelling with the common one it may mean.

    The nearest common spelling at most ``edits`` away, in any case, is suggested; ties
    go to the more frequent one, then to the first by code points. Rare spellings with
    none that near have nulls.
    """
    checkpoint_dir(locations.sparkSession)
    spellings = (locations.filter(F.col("cntry") != NOT_AVAILABLE).groupBy("cntry")
                 .agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    total = spellings.agg(F.sum("n")).first()[0] or 0
    upper = F.upper("cntry")
    common = spellings.filter(F.col("n") >= common_share * total)
    rare = spellings.filter(F.col("n") < common_share * total)
    near = near_texts(rare.select(upper.alias("text")).distinct(),
                      common.select(upper.alias("text")).distinct(), edits)
    best = F.min(F.struct("distance", (-F.col("n")).alias("order"), F.col("cntry").alias("text")))
    found = (near.join(common, F.col("right_text") == upper).groupBy("left_text")
             .agg(best.alias("best")))
    return rare.join(found, upper == F.col("left_text"), "left").select(
        "cntry", "n", F.col("best.text").alias("suggestion"), "best.distance")


def customer_persons(customers: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(customer_id, person_id): the largest id of the person behind each customer id.

    ``customers`` are rows of the customer dimension. Two ids are one person if they
    share a birth date and their full names are at most ``edits`` apart, in any case,
    or if a third id links them. Rows without a name or birth date link nothing.
    """
    checkpoint_dir(customers.sparkSession)
    name = F.upper(F.concat("first_name", F.lit(" "), "last_name"))
    known = customers.filter("customer_id IS NOT NULL").select(
        "customer_id", "birthdate", name.alias("text")).distinct().checkpoint()
    # One id stands for all with the same name and birth date.
    named = known.dropna()
    heads = named.groupBy("birthdate", "text").agg(F.max("customer_id").alias("head")).checkpoint()
    same = named.join(heads, ["birthdate", "text"]).select(
        F.col("customer_id").alias("src"), F.col("head").alias("dst"))
    near = (near_texts(heads.drop("head"), heads.drop("head"), edits, ["birthdate"])
            .filter("left_text < right_text"))
    for side in ("left", "right"):
        near = near.join(heads.select("birthdate", F.col("text").alias(f"{side}_text"),
                                      F.col("head").alias(side)), ["birthdate", f"{side}_text"])
    links = same.union(near.select("left", "right"))
    # Groups are named for their smallest node, so nodes are the ids from the largest down.
    roots = component_roots(links.select((-F.col("src")).alias("src"), (-F.col("dst")).alias("dst")))
    return (known.select("customer_id").distinct()
            .join(roots, F.col("id") == -F.col("customer_id"), "left")
            .select("customer_id", F.coalesce(-F.col("component"), "customer_id")
                    .alias("person_id")))
