"""File-stream ingestion into bronze with a checkpoint.

Files are picked up as they land, stamped with audit columns and appended to a
Parquet sink. The checkpoint records which files were taken, so a stopped and
restarted query takes only files it has not processed, and the file sink's
own log keeps a retried batch from adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files landing under ``source``, read with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source)


def ingest_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    stamp: dict[str, F.Column],
    partition_by: list[str] | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Take every file not yet processed into the Parquet sink, then stop (run until caught up)."""
    stream = file_stream(spark, source, schema, files_per_batch=files_per_batch)
    stamped = stream.withColumns(stamp).withColumn("source_file", F.col("_metadata.file_path"))
    writer = stamped.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_sales_files(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Order-line files into bronze, partitioned by the processing day of their batch."""
    from martlake.schemas import ORDER_LINE

    ingest_files(
        spark, source, ORDER_LINE, sink, checkpoint,
        {"ingestion_date": F.current_date()}, partition_by=["ingestion_date"], files_per_batch=files_per_batch,
    )


def ingest_web_files(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Web event files into bronze, stamped with the processing time of their batch."""
    from martlake.schemas import WEB_EVENT

    ingest_files(
        spark, source, WEB_EVENT, sink, checkpoint,
        {"ingestion_ts": F.localtimestamp()}, files_per_batch=files_per_batch,
    )
