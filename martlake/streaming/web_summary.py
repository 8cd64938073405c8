"""The daily web analytics summary maintained from the page-event stream.

An event counts once, in the version of its first delivery (earliest
ArrivalTimestamp, as in the web fact), however late or out of order its
deliveries come. Each micro-batch:

1. keeps the batch's first version per EventID;
2. looks up the version already counted in an event log (Parquet, partitioned
   by batch and by a hash bucket of EventID, so dynamic partition pruning
   reads only the buckets the batch touches), for redelivered events only;
3. where the batch version comes first, adds its session-grain sums and
   subtracts those of the version it replaces;
4. writes the winners to the log and the signed session sums to a partials
   table, both under its batch id.

Every summary column is a sum or count over session groups, so summing the
partials gives the exact summary whatever the batching, and a batch replayed
after a failure rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import facts, views
from martlake.streaming.ingest import file_stream

BUCKETS = 16
SUMS = ["PageViews", "TimeOnPageSum", "TimeOnPageCount", "Bounces", "Conversions", "AddToCarts", "Checkouts", "Events"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _session_sums(events: DataFrame, sign: int) -> DataFrame:
    """Signed session-grain sums of loadable events (over-long values are quarantined, not counted)."""
    valid, _ = facts.split_by_rules(events, [], facts.FACT_WEB_MAX_LENGTH)
    fact = valid.withColumn("DateKey", (F.year("EventTimestamp") * 10000 + F.month("EventTimestamp") * 100 + F.dayofmonth("EventTimestamp")).cast("int"))
    grain = _grain_with_events(fact)
    return grain.select("DateKey", *views.WEB_GROUP, "SessionID", *[(F.col(c) * sign).cast("bigint").alias(c) for c in SUMS])


def _grain_with_events(fact: DataFrame) -> DataFrame:
    def flag(c: str):
        return F.coalesce(F.sum(F.col(c).cast("int")), F.lit(0))

    return fact.groupBy("DateKey", *views.WEB_GROUP, "SessionID").agg(
        F.coalesce(F.sum("PageViews"), F.lit(0)).alias("PageViews"),
        F.coalesce(F.sum("TimeOnPage"), F.lit(0)).alias("TimeOnPageSum"),
        F.count("TimeOnPage").alias("TimeOnPageCount"),
        flag("BounceFlag").alias("Bounces"),
        flag("ConversionFlag").alias("Conversions"),
        flag("AddToCartFlag").alias("AddToCarts"),
        flag("CheckoutFlag").alias("Checkouts"),
        F.count(F.lit(1)).alias("Events"),
    )


def fold_batch(state_root: str, buckets: int = BUCKETS):
    """A foreachBatch function applying one batch of page events to the event log and the partials."""
    log_path, partials = f"{state_root}/events", f"{state_root}/partials"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        order = [*facts.event_version_order(schemas.WEB_EVENT_COLUMNS), F.col("_batch").asc()]
        w = Window.partitionBy("EventID").orderBy(*order)
        fresh = batch.withColumns(
            {"_batch": F.lit(batch_id).cast("long"), "bucket": F.pmod(F.xxhash64("EventID"), F.lit(buckets)).cast("int")}
        )
        fresh = fresh.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn").persist()
        log = _read_or_none(spark, log_path)
        winners, signed, held = fresh, _session_sums(fresh, 1), [fresh]
        if log is not None:
            # only events that were counted before are compared with their earlier version
            earlier = log.where(F.col("batch_id") < batch_id).drop("batch_id")
            earlier = earlier.join(fresh.select("bucket").distinct(), "bucket", "left_semi")
            again = earlier.select("EventID").join(fresh.select("EventID"), "EventID", "left_semi").distinct().persist()
            again.count()  # with its size known, a small table of keys is sent to the events and these stay in place
            prior = earlier.join(again, "EventID", "left_semi").withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
            both = fresh.join(again, "EventID", "left_semi").withColumn("_new", F.lit(True)).unionByName(prior.withColumn("_new", F.lit(False)))
            ranked = both.withColumn("_rn", F.row_number().over(w)).persist()
            stale = ranked.where((F.col("_rn") > 1) & F.col("_new")).select("EventID")
            winners = fresh.join(stale, "EventID", "left_anti")
            replaced = ranked.where((F.col("_rn") > 1) & ~F.col("_new")).drop("_rn", "_new")
            signed = _session_sums(winners, 1).unionByName(_session_sums(replaced, -1))
            held += [again, ranked]
        part = signed.groupBy("DateKey", *views.WEB_GROUP, "SessionID").agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMS])
        part.write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id:010d}")
        winners.write.mode("overwrite").partitionBy("bucket").parquet(f"{log_path}/batch_id={batch_id:010d}")
        for table in held:
            table.unpersist()

    return fold


def run_web_summary(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Process every web event file not yet taken, then stop."""
    events = file_stream(spark, source, schemas.WEB_EVENT, files_per_batch=files_per_batch)
    query = (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(fold_batch(state_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_web_summary(spark: SparkSession, state_root: str, calendar: DataFrame) -> DataFrame:
    """The web analytics summary from all batches' signed session partials."""
    parts = _read_or_none(spark, f"{state_root}/partials")
    if parts is None:
        return views.web_summary_from_sessions(spark.createDataFrame([], "DateKey int").limit(0), calendar)
    sessions = (
        parts.drop("batch_id")
        .groupBy("DateKey", *views.WEB_GROUP, "SessionID")
        .agg(*[F.sum(c).alias(c) for c in SUMS])
        .where(F.col("Events") > 0)
    )
    return views.web_summary_from_sessions(sessions, calendar)
