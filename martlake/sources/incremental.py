"""Incremental extraction by load marks, and the recent-days extract.

A load mark is a control row ``(TableName, WatermarkValue)`` stored after each
completed copy; the latest mark of a table is its highest value. Only two
scalars, the stored and the current mark, reach the driver; the copy itself
is a filtered read that Spark pushes to the source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates, text
from martlake.sources import writers

CONTROL_SCHEMA = "TableName string, WatermarkValue timestamp_ntz"


def last_watermark(control: DataFrame, table: str) -> dt.datetime | None:
    """Highest non-NULL mark of ``table``; names compare ignoring case and trailing spaces."""
    row = (
        control.where(text.loose("TableName") == F.lower(F.rtrim(F.lit(table))))
        .agg(F.max("WatermarkValue").alias("m"))
        .first()
    )
    return None if row is None else row["m"]


def current_watermark(source: DataFrame, column: str = "ModifiedDate") -> dt.datetime | None:
    """Highest change time in the source, fixed before the copy starts."""
    return source.agg(F.max(column).alias("m")).first()["m"]


def incremental_slice(source: DataFrame, column: str, last: dt.datetime | None, current: dt.datetime) -> DataFrame:
    """Rows with ``last < column <= current``; no stored mark means no lower bound.

    Rows whose change time is NULL or at or under the stored mark are not
    copied, even if they arrived late.
    """
    cond = F.col(column) <= dates.wall_clock(current)
    if last is not None:
        cond = cond & (F.col(column) > dates.wall_clock(last))
    return source.where(cond)


def slice_folder(target: str, last: dt.datetime | None) -> str:
    """The folder a slice is written to, named for its lower mark, so a retry replaces its own output."""
    name = "start" if last is None else last.strftime("%Y%m%dT%H%M%S%f")
    return f"{target.rstrip('/')}/from={name}"


def advance_watermark(spark: SparkSession, control_path: str, table: str, value: dt.datetime) -> None:
    """Append a new mark row for ``table``; called only after its copy succeeded."""
    row = spark.createDataFrame([(table, value)], CONTROL_SCHEMA)
    writers.write_table(row, control_path, mode="append")


def incremental_extract(
    spark: SparkSession, source: DataFrame, control_path: str, table: str, target: str, column: str = "ModifiedDate"
) -> tuple[str | None, dt.datetime | None, dt.datetime | None]:
    """Copy the rows changed since the stored mark to ``target`` and advance the mark.

    Returns (slice folder or None, lower mark, new mark). An empty source
    leaves the marks unchanged and copies nothing.
    """
    last = last_watermark(spark.read.parquet(control_path), table)
    current = current_watermark(source, column)
    if current is None or (last is not None and current <= last):
        return None, last, last
    folder = slice_folder(target, last)
    writers.write_table(incremental_slice(source, column, last, current), folder)
    advance_watermark(spark, control_path, table, current)
    return folder, last, current


def extract_recent(source: DataFrame, as_of: dt.date, days: int = 1, column: str = "OrderDate") -> DataFrame:
    """Rows with ``column`` on or after ``as_of - days``; there is no upper bound."""
    return source.where(F.col(column) >= F.lit(as_of - dt.timedelta(days=days)))
