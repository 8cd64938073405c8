"""Daily sales totals maintained from the order-line stream.

A re-sent line (same OrderID and OrderLineNumber) replaces its earlier
version; the winner is the latest ModifiedDate (NULL oldest), then the higher
Quantity, as in silver. Each micro-batch:

1. keeps the batch's best version per line key;
2. looks up the key's current version in a line log (Parquet, partitioned by
   batch and by a hash bucket of the key, so dynamic partition pruning lets
   the lookup read only the buckets the batch touches);
3. where the batch version wins, emits signed deltas: the old version's
   contribution taken out, the new one's put in (only fact-loadable lines
   count, so a NULL-discount winner removes its line);
4. appends the winners to the log under its batch id and folds the deltas
   into the next version of a small daily totals table.

Everything a batch writes is named by its batch id and computed only from
earlier batches, so a batch replayed after a failure rewrites the same
output: no line is lost or counted twice. All work stays in Spark's JVM
operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators.cleansing import sales_version_order
from martlake.operators.facts import FACT_SALES_MAX_LENGTH
from martlake.streaming.ingest import file_stream

KEY = ["OrderID", "OrderLineNumber"]
BUCKETS = 16
TOTALS_SCHEMA = "OrderDate date, LineCount long, TotalQuantity long, TotalSales decimal(28,2)"
MONEY = "decimal(18,2)"


def _winner_order() -> list[Column]:
    """The silver version order of a line; between equal versions the earlier batch stays."""
    return [*sales_version_order(schemas.ORDER_LINE_COLUMNS), F.col("_batch").asc()]


def _counted() -> Column:
    """True when a line version is loadable into the sales fact."""
    ok = F.col("DiscountAmount").isNotNull()
    for c in ("OrderID", "OrderLineNumber", "CustomerKey", "ProductKey", "StoreKey", "EmployeeKey", "Quantity",
              "UnitPrice", "UnitCost", "OrderDate"):
        ok = ok & F.col(c).isNotNull()
    for c, n in FACT_SALES_MAX_LENGTH.items():
        ok = ok & F.coalesce(F.length(c) <= n, F.lit(True))
    return ok


def _sales() -> Column:
    return (F.col("Quantity") * F.col("UnitPrice") - F.col("DiscountAmount")).cast(MONEY)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _latest_totals(spark: SparkSession, commits: str, before: int | None = None) -> str | None:
    log = _read_or_none(spark, commits)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.orderBy(F.col("batch_id").desc()).first()
    return None if row is None else row["path"]


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    return df.where(_counted()).select(
        "OrderDate",
        F.lit(sign).cast("long").alias("LineCount"),
        (F.col("Quantity").cast("long") * sign).alias("TotalQuantity"),
        (_sales() * sign).cast("decimal(28,2)").alias("TotalSales"),
    )


def fold_batch(state_root: str, buckets: int = BUCKETS):
    """A foreachBatch function applying one batch of order lines to the line log and the totals."""
    commits, log_path = f"{state_root}/_commits", f"{state_root}/lines"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = Window.partitionBy(*KEY).orderBy(*_winner_order())
        fresh = batch.withColumns(
            {
                "_batch": F.lit(batch_id).cast("long"),
                "bucket": F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"),
            }
        )
        fresh = fresh.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn").persist()
        log = _read_or_none(spark, log_path)
        if log is not None:
            earlier = log.where(F.col("batch_id") < batch_id).drop("batch_id")
            prior = earlier.join(fresh.select("bucket").distinct(), "bucket", "left_semi")
            prior = prior.join(fresh.select(*KEY), KEY, "left_semi")
            prior = prior.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        else:
            prior = fresh.limit(0)
        both = fresh.withColumn("_new", F.lit(True)).unionByName(prior.withColumn("_new", F.lit(False)))
        ranked = both.withColumn("_rn", F.row_number().over(w))
        winners = ranked.where((F.col("_rn") == 1) & F.col("_new")).drop("_rn", "_new")
        replaced = ranked.where(~F.col("_new")).join(winners.select(*KEY), KEY, "left_semi").drop("_rn", "_new")
        deltas = _contribution(winners, 1).unionByName(_contribution(replaced, -1))
        base_path = _latest_totals(spark, commits, before=batch_id)
        base = spark.read.parquet(base_path) if base_path else spark.createDataFrame([], TOTALS_SCHEMA)
        totals = base.unionByName(deltas).groupBy("OrderDate").agg(
            F.sum("LineCount").cast("long").alias("LineCount"),
            F.sum("TotalQuantity").cast("long").alias("TotalQuantity"),
            F.sum("TotalSales").cast("decimal(28,2)").alias("TotalSales"),
        )
        path = f"{state_root}/totals/batch={batch_id:010d}"
        totals.write.mode("overwrite").parquet(path)
        winners.write.mode("overwrite").partitionBy("bucket").parquet(f"{log_path}/batch_id={batch_id:010d}")
        spark.createDataFrame([(batch_id, path)], "batch_id long, path string").write.mode("append").parquet(commits)
        fresh.unpersist()

    return fold


def run_sales_daily(spark: SparkSession, source: str, state_root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every order-line file not yet taken, then stop."""
    lines = file_stream(spark, source, schemas.ORDER_LINE, files_per_batch=files_per_batch)
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(fold_batch(state_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sales_daily(spark: SparkSession, state_root: str) -> DataFrame:
    """The current daily totals: dates with at least one counted line."""
    path = _latest_totals(spark, f"{state_root}/_commits")
    totals = spark.read.parquet(path) if path else spark.createDataFrame([], TOTALS_SCHEMA)
    return totals.where(F.col("LineCount") != 0)
