"""Bulk copies of raw files into Parquet, with type conversion to a target schema.

These are the copy activities of the ingestion pipeline restated as Spark
jobs: every matching file under a folder (recursively, without partition
discovery) is read, converted to the target types and written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.sources import writers
from martlake.sources.readers import file_path


def convert_to(
    df: DataFrame, target: T.StructType, max_length: dict[str, int] | None = None, file_column: str | None = None
) -> DataFrame:
    """Columns of ``df`` converted to ``target`` by name.

    Text that does not parse as the target type becomes NULL rather than
    failing the copy; strings longer than ``max_length`` are truncated; a
    boolean is never read from a number (only true/false text converts).
    ``file_column`` adds the path of the file that each row was read from.
    """
    max_length = max_length or {}
    out: list[Column] = []
    for field in target.fields:
        if field.name not in df.columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.BooleanType):
            text = F.lower(F.trim(c.cast("string")))
            c = F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
        elif isinstance(field.dataType, T.StringType):
            c = c.cast("string")
            if field.name in max_length:
                c = F.substring(c, 1, max_length[field.name])
        else:
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    if file_column:
        out.append(file_path().alias(file_column))
    return df.select(*out)


def copy_csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    target: T.StructType,
    max_length: dict[str, int] | None = None,
    null_value: str = "",
    multiline: bool = False,
    file_column: str | None = None,
) -> str:
    """Copy every ``*.csv`` under ``src`` (header row, all columns read as text) to Parquet at ``dst``.

    Large files are split among tasks; ``multiline`` reads each by one task, which
    values with line breaks need. With a ``null_value`` such as ``\\N`` empty text stays empty text.
    """
    raw = (
        spark.read.option("header", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("inferSchema", "false")
        .option("nullValue", null_value)
        .option("multiLine", str(multiline).lower())
        .option("escape", '"')
        .csv(src)
    )
    return writers.write_table(convert_to(raw, target, max_length, file_column), dst)


def copy_json_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    target: T.StructType | None = None,
    multiline: bool = True,
    file_column: str | None = None,
) -> str:
    """Copy every ``*.json`` under ``src`` to Parquet at ``dst``, converted to ``target`` when given.

    Then plain values are read as text and converted, and nested ones are read as
    declared, also where documents leave out some of their fields.
    """
    reader = spark.read.option("multiLine", str(multiline).lower()).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if target is not None:
        nested = (T.StructType, T.ArrayType, T.MapType)
        reader = reader.schema(T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, nested) else T.StringType()) for f in target]))
    raw = reader.json(src)
    return writers.write_table(convert_to(raw, target or raw.schema, file_column=file_column), dst)
