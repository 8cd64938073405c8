"""Bounded samples of labelled documents for training classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The remainder of the key's CRC-32 as text, by which rows are set aside; NULL for a NULL key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_ids(rows: DataFrame, size: int, *columns: Column) -> DataFrame:
    """At most `size` distinct documents with other `columns` (the least values), the same for the same rows."""
    least = [F.min(column).alias(f"label_{i}") for i, column in enumerate(columns)]
    grouped = rows.where("doc_id is not null").groupBy("doc_id").agg(*(least or [F.lit(0).alias("label_0")]))
    return grouped.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
