"""Global numbering without a single-partition window.

``row_number``/``ntile`` over an unpartitioned window move every row into one
task. Here rows are range-partitioned on the sort order, numbered inside each
partition, and shifted by the row counts of the partitions before them. Only
the per-partition counts (one row per partition) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order) and ``_total`` = row count.

    The numbered rows are checkpointed, so the counts and the rows they are
    joined back to come from the same materialized partitions. (Range
    boundaries are sampled with a seed that changes on every evaluation, so
    two evaluations of an unmaterialized numbering need not agree.)
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    from martlake.session import checkpoint_dir

    checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    numbered = numbered.withColumns(
        {
            "_part": F.shiftright("_mid", _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_mid", "_part", "_local", "_offset")
    )


def tile_of(position: Column | str, total: Column | str, tiles: int = 5) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based position among ``total`` rows.

    The first ``total % tiles`` buckets hold one row more than the others.
    """
    r = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / tiles)
    x = n % tiles
    big = x * (q + 1)
    return (
        F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1)
        .otherwise(x + F.floor((r - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def assign_surrogate_keys(rows: DataFrame, key: str, start_after: int, order: list[Column]) -> DataFrame:
    """Give each row a unique integer ``key`` above ``start_after``, numbered in ``order``."""
    positioned = global_positions(rows, order, name="_pos")
    return positioned.withColumn(key, (F.col("_pos") + F.lit(start_after)).cast("bigint")).drop("_pos", "_total")


def max_key(df: DataFrame, key: str) -> int:
    """The largest existing key (0 for an empty table); a single scalar reaches the driver."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
