"""Find records of the same person or thing through the values that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.session import checkpoint_dir


def _smallest_neighbours(near: DataFrame) -> DataFrame:
    return near.groupBy("node").agg(F.min("other").alias("least"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, least) for each node of `edges` (a, b) that is linked to another: the smallest node it reaches.

    Nodes are of any type with an order. Each turn moves a node's larger neighbours to its smallest
    one, then its smaller neighbours too. That halves the depth of every tree, so a chain of n
    links takes about log n turns. Each turn is checkpointed: its plan stays short, and a lost
    executor repeats no earlier turn.
    """
    checkpoint_dir(edges.sparkSession)
    # `node` is always larger than `other`
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            roots = links.select(F.col("other").alias("node"), F.col("other").alias("least")).distinct()
            return links.withColumnRenamed("other", "least").union(roots)
        seen = state
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.join(_smallest_neighbours(both), "node").where("other > node")
        larger = larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        smaller = larger.join(_smallest_neighbours(larger), "node")
        moved = smaller.select("node", F.col("least").alias("other")).union(smaller.select(F.col("other").alias("node"), F.col("least").alias("other")))
        links = moved.where("node <> other").distinct().checkpoint()


def group_by_shared_values(records: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """(`key`, group, members) for every record; records that share any value, directly or through others, form a group.

    `values` names what is compared: equal values link records only under the same name, and NULL links
    nothing. group is the group's smallest key, members its number of keys. A value links each of its
    records to the smallest one only, so a value that many records share costs no more than a rare one.
    """
    named = F.array(*(F.when(value.isNotNull(), F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))) for name, value in values.items()))
    shared = records.select(F.col(key).alias("a"), F.explode(F.array_compact(named)).alias("shared"))
    smallest = shared.groupBy("shared").agg(F.min("a").alias("b"))
    reached = smallest_reachable(shared.join(smallest, "shared").select("a", "b"))
    grouped = (
        records.select(F.col(key).alias("node"))
        .distinct()
        .join(reached, "node", "left")
        .select("node", F.coalesce("least", "node").alias("group"))
    )
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    return grouped.join(sizes, "group").select(F.col("node").alias(key), "group", "members")
