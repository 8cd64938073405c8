"""Readers for the raw feeds and the operational source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a feed folder, ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Parquet by glob, or a directory with partition discovery (off when recursive)."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.parquet(path)


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType = schemas.CUSTOMER_CSV, recursive: bool = True, null_value: str = ""
) -> DataFrame:
    """CSV files with a header row and a declared schema; no type inference.

    Columns bind by position and whitespace is kept as delivered. A field
    equal to ``null_value`` is NULL; with a marker such as ``\\N`` an empty
    field stays the empty string.
    Without ``recursive``, folders named ``column=value`` add partition columns.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    return (
        reader.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("nullValue", null_value)
        .csv(path)
    )


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None, glob: str | None = "*.json") -> DataFrame:
    """Whole-file JSON documents (one document or an array per file).

    Without a schema the schema is inferred; each file is parsed by one task.
    """
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A source table over JDBC; later ``where`` predicates are pushed to the database.

    Give ``partition_column`` and bounds to read in parallel slices instead of
    one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def file_path() -> Column:
    """Full path of the file a row was read from."""
    return F.col("_metadata.file_path")


def relative_source(root: str) -> Column:
    """The reading file's path relative to ``root`` (e.g. ``raw/customers/x.csv``)."""
    prefix = root.rstrip("/") + "/"
    path = F.regexp_replace(file_path(), r"^file:(//)?", "")
    plain = prefix.replace("file://", "").replace("file:", "")
    return F.when(F.startswith(path, F.lit(plain)), F.substring(path, len(plain) + 1, 1 << 20)).otherwise(file_path())


def add_audit_columns(df: DataFrame, run_ts: dt.datetime, source: Column | None = None) -> DataFrame:
    """Stamp ``ingestion_date`` (the day of ``run_ts``) and, if given, ``source_file``."""
    out = df.withColumn("ingestion_date", F.lit(run_ts.date()).cast("date"))
    if source is not None:
        out = out.withColumn("source_file", source)
    return out
