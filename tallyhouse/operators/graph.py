"""Connected components of an undirected graph with DataFrame joins.

Two steps alternate. The *large star* points every larger neighbour of a node at
the smallest node it knows, the *small star* does the same for a node and its
smaller neighbours. Long chains fold in half each round, so the number of
rounds grows with the logarithm of a component's size, and the links end as
stars around each component's smallest node. Each round is written to a
reliable checkpoint, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return (both.join(least, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = (links.join(least, "src").filter(F.col("dst") != F.col("_least"))
             .select(F.col("dst").alias("src"), F.col("_least").alias("dst")))
    return least.select("src", F.col("_least").alias("dst")).union(moved).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(id, component) for every node with a link that isn't its component's smallest.

    ``edges`` has columns src and dst of one orderable type; direction,
    repetition, loops and nulls don't matter.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .filter((F.col("src") != F.col("dst")) & edges["src"].isNotNull()
                     & edges["dst"].isNotNull()).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
        before = state
        links = _small_star(_large_star(links)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node; the component is its smallest node id."""
    return (nodes.select("id").distinct().join(component_roots(edges), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
