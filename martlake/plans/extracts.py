"""Extract jobs against the operational order-line table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martlake import schemas
from martlake.session import run_folder
from martlake.sources import incremental, writers
from martlake.sources.readers import read_table

RECENT_AS_OF = dt.date(2025, 12, 31)


def extract_recent_sales(spark: SparkSession, root: str, as_of: dt.date = RECENT_AS_OF) -> DataFrame:
    """Order lines dated on or after the day before ``as_of``, copied to the raw sales folder.

    The date filter is a literal predicate, so the scan pushes it into the
    source read.
    """
    out = run_folder(spark, "extract_recent_sales")
    recent = incremental.extract_recent(read_table(spark, root, "order_lines"), as_of)
    path = writers.write_table(recent, f"{out}/raw/sales")
    return spark.read.parquet(path).select(*schemas.ORDER_LINE_COLUMNS)


EXTRACT_RECENT_SALES_SQL = "SELECT * FROM order_lines WHERE OrderDate >= DATE '2025-12-30'"


def incremental_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Order lines changed since the stored mark up to the source's current maximum; the mark then advances."""
    out = run_folder(spark, "incremental_sales_load")
    control = writers.write_table(read_table(spark, root, "load_marks"), f"{out}/etl/load_marks")
    source = read_table(spark, root, "order_lines")
    folder, _, _ = incremental.incremental_extract(spark, source, control, "order_lines", f"{out}/bronze/order_lines")
    if folder is None:
        return source.limit(0)
    return spark.read.parquet(folder).select(*schemas.ORDER_LINE_COLUMNS)


INCREMENTAL_SALES_LOAD_SQL = """
WITH last AS (SELECT max(WatermarkValue) AS m FROM load_marks WHERE lower(rtrim(TableName)) = 'order_lines'),
cur AS (SELECT max(ModifiedDate) AS m FROM order_lines)
SELECT * FROM order_lines
WHERE ModifiedDate <= (SELECT m FROM cur)
  AND ((SELECT m FROM last) IS NULL OR ModifiedDate > (SELECT m FROM last))
"""
