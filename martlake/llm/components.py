"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import checkpoint_dir

#: Edges of one task; a small graph takes few tasks, so that its many short steps leave few small files.
TASK_EDGES = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) between integers, each node with the smallest node it can reach.

    Returns one row (node, component) per node that has an edge to another node.
    Loops, repeated edges and edges with a NULL end count for nothing.

    Each round links a node's larger neighbours to its smallest one, then its
    smaller neighbours too, which halves the depth of every tree; the rounds grow
    with the logarithm of the longest path. Minima are pre-aggregated, so a hub with
    many edges is no hot group. Each round is checkpointed, which cuts the lineage.
    """
    checkpoint_dir(edges.sparkSession)

    def lowest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    # invariant: a > b
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
        .distinct()
        .checkpoint()
    )
    few = 1 + links.count() // TASK_EDGES
    links = links.coalesce(few)
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(few)
        smallest = lowest(both).select("a", F.least("a", "low").alias("low"))
        larger = both.join(smallest, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.coalesce(few).distinct().coalesce(few)
        smaller = larger.join(lowest(larger), "a").coalesce(few)
        links = (
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", F.col("low").alias("b")))
            .distinct()
            .coalesce(few)
            .checkpoint()
        )
