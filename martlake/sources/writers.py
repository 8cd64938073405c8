"""Writers for the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` and return the path. Write errors propagate."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_bronze(df: DataFrame, path: str) -> str:
    """Land rows partitioned by ``ingestion_date``; a rerun replaces only the days it writes.

    The session runs with dynamic partition overwrite, so other days survive.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return write_table(df, path, mode="overwrite", partition_by=["ingestion_date"])


EXACT_PREFIX = "_value_"


def write_silver(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> str:
    """Replace the silver snapshot at ``path`` (partitioned as given; metrics are unpartitioned).

    Folder names cannot tell a NULL from an empty string (both become the
    default partition), so each text partition column is also kept, exactly,
    in the data files; ``read_silver`` restores it from there.
    """
    spark = df.sparkSession
    text_parts = [f.name for f in df.schema.fields if f.name in partition_by and f.dataType.typeName() == "string"]
    staged = df.withColumns({f"{EXACT_PREFIX}{c}": F.col(c) for c in text_parts}) if text_parts else df
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        return write_table(staged, path, mode="overwrite", partition_by=partition_by or None, fmt=fmt)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The latest silver snapshot at ``path``, with text partition columns restored exactly."""
    df = spark.read.format(fmt).load(path)
    exact = [c for c in df.columns if c.startswith(EXACT_PREFIX)]
    for c in exact:
        df = df.withColumn(c[len(EXACT_PREFIX):], F.col(c)).drop(c)
    return df


def write_fact_partitioned(
    df: DataFrame, path: str, date_key: str = "DateKey", hash_col: str | None = None, buckets: int = 0, mode: str = "overwrite"
) -> str:
    """Lay a fact out in monthly folders (``MonthKey`` = yyyyMM of the date key).

    With ``hash_col`` the rows of each month are also clustered by that key
    (hash-distributed into files), so joins and aggregations on it read
    co-located rows. A key with very many rows in a month doesn't fall to one
    task: Spark measures the partitions and splits those above
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` into several files.
    """
    staged = df.withColumn("MonthKey", dates.month_key(date_key))
    if hash_col:
        staged = staged.hint("rebalance", *([buckets] if buckets else []), F.col("MonthKey"), F.col(hash_col)).sortWithinPartitions(hash_col)
    return write_table(staged, path, mode=mode, partition_by=["MonthKey"])


def save_as_table(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None, bucket_by: tuple[int, str] | None = None) -> str:
    """Write ``df`` as an external catalog table stored at ``path``; returns the table name."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.format("parquet").mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
    writer.saveAsTable(table)
    return table


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Write rows to a database table over JDBC; errors propagate to the caller."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def count_rows(df: DataFrame) -> int:
    """Row count of a written table (a single scalar reaches the driver)."""
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def bulk_load(df: DataFrame, table: str, staging_path: str) -> int:
    """Stage ``df`` as Parquet, load the catalog ``table`` from the staged files, and return its row count.

    The table must exist with matching columns; rows are appended by position,
    as an insert from staged files does.
    """
    spark = df.sparkSession
    write_table(df, staging_path)
    staged = spark.read.parquet(staging_path)
    staged.write.insertInto(table)
    return verify_load(spark, table)


def verify_load(spark: SparkSession, table: str) -> int:
    """Read a loaded table back and count its rows."""
    return count_rows(spark.table(table))
