"""Customer purchase metrics, the activity fact upsert and RFM scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import segments
from martlake.operators.ranking import global_positions, tile_of

MONEY = "decimal(18,2)"

ACTIVITY_METRICS = [
    "FirstPurchaseDateKey", "LastPurchaseDateKey", "TotalOrders", "TotalQuantity", "TotalSalesAmount",
    "TotalDiscountAmount", "AverageOrderValue", "LifetimeValue", "DaysSinceLastPurchase",
    "CustomerLifetimeDays",
]
ACTIVITY_COLUMNS = ["CustomerKey", "ActivityDateKey", *ACTIVITY_METRICS]
SCORE_COLUMNS = ["RecencyScore", "FrequencyScore", "MonetaryScore", "RFMScore"]


def silver_customer_metrics(silver_sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Per CustomerKey: line count, revenue, first/last order, day counts and threshold segment."""
    agg = silver_sales.groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("net_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.avg(F.col("net_revenue").cast("double")).alias("avg_order_value"),
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
    )
    asof = F.lit(as_of)
    return agg.withColumns(
        {
            "customer_lifetime_days": F.datediff(asof, "first_order_date"),
            "days_since_last_order": F.datediff(asof, "last_order_date"),
        }
    ).withColumn(
        "customer_segment",
        segments.threshold_segment("days_since_last_order", "total_orders", "total_revenue"),
    )


def segment_distribution(metrics: DataFrame) -> DataFrame:
    """Customers per threshold segment."""
    return metrics.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))


def customer_activity(fact: DataFrame, start: dt.date | None, end: dt.date | None, as_of: dt.date) -> DataFrame:
    """Eleven purchase metrics per CustomerKey over OrderDate in [start, end]; None means unbounded.

    The date bounds are also applied to DateKey, and to MonthKey when the fact
    carries its month partition column, so whole month folders are pruned.
    """
    lines = fact
    monthly = "MonthKey" in fact.columns
    if start is not None:
        lines = lines.where((F.col("OrderDate") >= F.lit(start)) & (F.col("DateKey") >= int(start.strftime("%Y%m%d"))))
        if monthly:
            lines = lines.where(F.col("MonthKey") >= int(start.strftime("%Y%m")))
    if end is not None:
        lines = lines.where((F.col("OrderDate") <= F.lit(end)) & (F.col("DateKey") <= int(end.strftime("%Y%m%d"))))
        if monthly:
            lines = lines.where(F.col("MonthKey") <= int(end.strftime("%Y%m")))
    asof = F.lit(as_of)
    agg = lines.groupBy("CustomerKey").agg(
        F.min("DateKey").alias("FirstPurchaseDateKey"),
        F.max("DateKey").alias("LastPurchaseDateKey"),
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        F.sum("SalesAmount").cast(MONEY).alias("TotalSalesAmount"),
        F.sum("DiscountAmount").cast(MONEY).alias("TotalDiscountAmount"),
        F.sum((F.col("SalesAmount") * 100).cast("bigint")).alias("_cents"),
        F.count("SalesAmount").alias("_lines"),
        F.sum("NetProfitAmount").cast(MONEY).alias("LifetimeValue"),
        F.max("OrderDate").alias("_last"),
        F.min("OrderDate").alias("_first"),
    )
    # in whole numbers: a decimal average would be rounded twice
    mean = F.expr("if(_cents < 0, -1, 1) * ((2 * abs(_cents) + _lines) div (2 * nullif(_lines, 0))) / 100").cast(MONEY)
    return agg.withColumn("AverageOrderValue", mean).select(
        "CustomerKey",
        F.lit(int(as_of.strftime("%Y%m%d"))).alias("ActivityDateKey"),
        "FirstPurchaseDateKey", "LastPurchaseDateKey", "TotalOrders", "TotalQuantity",
        "TotalSalesAmount", "TotalDiscountAmount", "AverageOrderValue", "LifetimeValue",
        F.datediff(asof, "_last").alias("DaysSinceLastPurchase"),
        F.datediff(asof, "_first").alias("CustomerLifetimeDays"),
    )


def with_empty_scores(activity: DataFrame) -> DataFrame:
    """Activity rows with NULL RFM scores, as newly inserted rows have."""
    return activity.withColumns(
        {
            "RecencyScore": F.lit(None).cast("int"),
            "FrequencyScore": F.lit(None).cast("int"),
            "MonetaryScore": F.lit(None).cast("int"),
            "RFMScore": F.lit(None).cast("string"),
        }
    )


def merge_customer_activity(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` metrics into ``target`` on CustomerKey; the whole next state.

    Matched keys take the source's ten metrics and keep their ActivityDateKey
    and scores; source-only keys are inserted with NULL scores; target-only
    keys are untouched.
    """
    t = target.select(*ACTIVITY_COLUMNS, *SCORE_COLUMNS).withColumn("_in_target", F.lit(True))
    s = source.select(*ACTIVITY_COLUMNS).withColumn("_in_source", F.lit(True))
    j = t.alias("t").join(s.alias("s"), "CustomerKey", "full_outer")
    from_source = F.col("_in_source").isNotNull()
    in_target = F.col("_in_target").isNotNull()
    cols = [F.col("CustomerKey")]
    cols.append(F.when(in_target, F.col("t.ActivityDateKey")).otherwise(F.col("s.ActivityDateKey")).alias("ActivityDateKey"))
    for m in ACTIVITY_METRICS:
        cols.append(F.when(from_source, F.col(f"s.{m}")).otherwise(F.col(f"t.{m}")).alias(m))
    for c in SCORE_COLUMNS:
        cols.append(F.col(f"t.{c}").alias(c))
    return j.select(*cols)


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 best) and the three-digit RFM code.

    Recency orders days since the last purchase descending, frequency and
    monetary order ascending; ties go by CustomerKey. Each ordering is a
    distributed global numbering, never a single-task window.
    """
    from martlake.session import checkpoint_dir

    checkpoint_dir(activity.sparkSession)
    # Materialize the metrics once; the three orderings then read the same rows.
    base = activity.select("CustomerKey", "DaysSinceLastPurchase", "TotalOrders", "TotalSalesAmount").checkpoint(eager=True)
    key = F.col("CustomerKey").asc()
    orders = {
        "RecencyScore": [F.col("DaysSinceLastPurchase").desc_nulls_last(), key],
        "FrequencyScore": [F.col("TotalOrders").asc_nulls_first(), key],
        "MonetaryScore": [F.col("TotalSalesAmount").asc_nulls_first(), key],
    }
    scored = None
    for score, order in orders.items():
        pos = global_positions(base, order, name="_pos")
        tiles = pos.select("CustomerKey", tile_of("_pos", "_total").alias(score))
        scored = tiles if scored is None else scored.join(tiles, "CustomerKey")
    return scored.withColumn(
        "RFMScore",
        F.concat(
            F.col("RecencyScore").cast("string"),
            F.col("FrequencyScore").cast("string"),
            F.col("MonetaryScore").cast("string"),
        ),
    ).select("CustomerKey", "RecencyScore", "FrequencyScore", "MonetaryScore", "RFMScore")


def apply_scores(activity: DataFrame, scores: DataFrame) -> DataFrame:
    """Write scores back onto the activity rows (rows without a score keep theirs)."""
    s = scores.select("CustomerKey", *[F.col(c).alias(f"_new_{c}") for c in SCORE_COLUMNS])
    joined = activity.join(s, "CustomerKey", "left")
    return joined.withColumns({c: F.coalesce(F.col(f"_new_{c}"), F.col(c)) for c in SCORE_COLUMNS}).drop(
        *[f"_new_{c}" for c in SCORE_COLUMNS]
    )


def rfm_segments(scores: DataFrame, repair: bool = False) -> DataFrame:
    """CustomerKey, RFMScore and its named segment."""
    return scores.select("CustomerKey", "RFMScore", segments.rfm_segment("RFMScore", repair).alias("CustomerSegmentRFM"))


def date_key_literal(d: dt.date) -> int:
    """The yyyyMMdd key of a Python date."""
    return int(d.strftime("%Y%m%d"))

