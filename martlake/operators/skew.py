"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of one key to one task; the walk-in customer
account alone holds about a tenth of all sales lines. ``split_hot_join``
isolates the hot keys: their few dimension rows are broadcast to the fact rows
that carry them (a map-side join, no shuffle of the hot rows), and all other
keys take the ordinary join. Adaptive execution's skew handling covers the
same case at run time; this makes it explicit and independent of thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys holding at least ``min_share`` of the rows.

    One grouped count with map-side combining; only the qualifying keys reach
    the driver, and there can be at most ``1 / min_share`` of them.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return []
    rows = counts.where(F.col("_n") >= F.lit(min_share * total)).orderBy(F.col("_n").desc()).collect()
    return [r[key] for r in rows]


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, hot: list, how: str = "inner") -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of ``hot`` keys joined by broadcast.

    The dimension rows of the hot keys are bounded by the number of hot keys,
    at most ``1 / min_share``; the remaining keys are joined as usual.
    """
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
