"""Customer jobs: silver metrics, the activity fact, RFM scoring and customer analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import activity, measures, views
from martlake.operators.identity import group_by_shared_values
from martlake.plans.model import EVENT_ORDER_SQL, Model, with_model
from martlake.session import run_folder
from martlake.sources import writers

WINDOW_START = dt.date(2025, 12, 2)
WINDOW_END = dt.date(2025, 12, 31)


def silver_customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: line count, revenue, first and last order, recency and threshold segment; written to silver."""
    m = Model(spark, root)
    out = run_folder(spark, "silver_customer_metrics")
    path = writers.write_silver(m.customer_metrics, f"{out}/silver/customer_metrics", partition_by=[])
    return writers.read_silver(spark, path)


SILVER_CUSTOMER_METRICS_SQL = with_model(
    """SELECT CustomerKey, count(*) AS total_orders, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue,
  avg(CAST(net_revenue AS DOUBLE)) AS avg_order_value, min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date,
  CAST(date_diff('day', min(OrderDate), DATE '2026-01-01') AS INTEGER) AS customer_lifetime_days,
  CAST(date_diff('day', max(OrderDate), DATE '2026-01-01') AS INTEGER) AS days_since_last_order,
  any_value(cs.CustomerSegment) AS customer_segment
FROM silver_sales JOIN customer_segments cs USING (CustomerKey) GROUP BY CustomerKey"""
)


def customer_segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of customers in each threshold segment."""
    return activity.segment_distribution(Model(spark, root).customer_metrics)


CUSTOMER_SEGMENT_DISTRIBUTION_SQL = with_model(
    "SELECT CustomerSegment AS customer_segment, count(*) AS customer_count FROM customer_segments GROUP BY CustomerSegment"
)


def customer_activity_window(spark: SparkSession, root: str) -> DataFrame:
    """Purchase metrics per customer over the last 30 days before the run."""
    m = Model(spark, root)
    return activity.customer_activity(m.fact_sales, WINDOW_START, WINDOW_END, m.as_of)


def activity_sql(where: str, as_of: str) -> str:
    """Reference SQL for the activity metrics over fact lines matching ``where``."""
    key = as_of.replace("-", "")
    return f"""SELECT CustomerKey, {key} AS ActivityDateKey, min(DateKey) AS FirstPurchaseDateKey, max(DateKey) AS LastPurchaseDateKey,
  count(DISTINCT OrderID) AS TotalOrders, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
  CAST(sum(SalesAmount) AS DECIMAL(18,2)) AS TotalSalesAmount, CAST(sum(DiscountAmount) AS DECIMAL(18,2)) AS TotalDiscountAmount,
  CAST(CAST(sign(sum(SalesAmount)) * ((2 * abs(CAST(sum(SalesAmount) * 100 AS HUGEINT)) + count(SalesAmount)) // (2 * count(SalesAmount))) AS DECIMAL(20,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS AverageOrderValue, CAST(sum(NetProfitAmount) AS DECIMAL(18,2)) AS LifetimeValue,
  CAST(date_diff('day', max(OrderDate), DATE '{as_of}') AS INTEGER) AS DaysSinceLastPurchase,
  CAST(date_diff('day', min(OrderDate), DATE '{as_of}') AS INTEGER) AS CustomerLifetimeDays
FROM fact WHERE {where} GROUP BY CustomerKey"""


CUSTOMER_ACTIVITY_WINDOW_SQL = with_model(
    activity_sql("OrderDate BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'", "2026-01-01")
)


def merge_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the second half of 2025 into an activity fact holding the first half; the new state is written anew."""
    m = Model(spark, root)
    out = run_folder(spark, "merge_customer_activity")
    target = activity.with_empty_scores(
        activity.customer_activity(m.fact_sales, dt.date(2025, 1, 1), dt.date(2025, 6, 30), dt.date(2025, 7, 1))
    )
    source = activity.customer_activity(m.fact_sales, dt.date(2025, 7, 1), dt.date(2025, 12, 31), m.as_of)
    before = writers.write_table(target, f"{out}/fact/customer_activity/v=0")
    merged = activity.merge_customer_activity(spark.read.parquet(before), source)
    after = writers.write_table(merged, f"{out}/fact/customer_activity/v=1")
    return spark.read.parquet(after)


MERGE_CUSTOMER_ACTIVITY_SQL = with_model(
    f""", t AS ({activity_sql("OrderDate BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'", "2025-07-01")})
, s AS ({activity_sql("OrderDate BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'", "2026-01-01")})
SELECT coalesce(t.CustomerKey, s.CustomerKey) AS CustomerKey,
  CASE WHEN t.CustomerKey IS NOT NULL THEN t.ActivityDateKey ELSE s.ActivityDateKey END AS ActivityDateKey,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.FirstPurchaseDateKey ELSE t.FirstPurchaseDateKey END AS FirstPurchaseDateKey,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.LastPurchaseDateKey ELSE t.LastPurchaseDateKey END AS LastPurchaseDateKey,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.TotalOrders ELSE t.TotalOrders END AS TotalOrders,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.TotalQuantity ELSE t.TotalQuantity END AS TotalQuantity,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.TotalSalesAmount ELSE t.TotalSalesAmount END AS TotalSalesAmount,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.TotalDiscountAmount ELSE t.TotalDiscountAmount END AS TotalDiscountAmount,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.AverageOrderValue ELSE t.AverageOrderValue END AS AverageOrderValue,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.LifetimeValue ELSE t.LifetimeValue END AS LifetimeValue,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.DaysSinceLastPurchase ELSE t.DaysSinceLastPurchase END AS DaysSinceLastPurchase,
  CASE WHEN s.CustomerKey IS NOT NULL THEN s.CustomerLifetimeDays ELSE t.CustomerLifetimeDays END AS CustomerLifetimeDays,
  CAST(NULL AS INTEGER) AS RecencyScore, CAST(NULL AS INTEGER) AS FrequencyScore, CAST(NULL AS INTEGER) AS MonetaryScore,
  CAST(NULL AS VARCHAR) AS RFMScore
FROM t FULL OUTER JOIN s ON t.CustomerKey = s.CustomerKey"""
)


def scored_activity(m: Model) -> tuple[DataFrame, DataFrame]:
    """(lifetime activity with RFM scores applied, the scores)."""
    lifetime = activity.with_empty_scores(m.lifetime_activity())
    scores = activity.rfm_scores(lifetime)
    return activity.apply_scores(lifetime, scores), scores


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """RFM quintiles over lifetime activity, written back onto the activity fact."""
    m = Model(spark, root)
    out = run_folder(spark, "rfm_scores")
    scored, _ = scored_activity(m)
    path = writers.write_table(scored, f"{out}/fact/customer_activity")
    return spark.read.parquet(path).select(*["CustomerKey", "RecencyScore", "FrequencyScore", "MonetaryScore", "RFMScore"])


RFM_SQL = """
, lifetime AS ({activity})
, scores AS (
  SELECT CustomerKey,
    CAST(ntile(5) OVER (ORDER BY DaysSinceLastPurchase DESC NULLS LAST, CustomerKey) AS INTEGER) AS RecencyScore,
    CAST(ntile(5) OVER (ORDER BY TotalOrders ASC NULLS FIRST, CustomerKey) AS INTEGER) AS FrequencyScore,
    CAST(ntile(5) OVER (ORDER BY TotalSalesAmount ASC NULLS FIRST, CustomerKey) AS INTEGER) AS MonetaryScore
  FROM lifetime
)
, scored AS (SELECT *, CAST(RecencyScore AS VARCHAR) || CAST(FrequencyScore AS VARCHAR) || CAST(MonetaryScore AS VARCHAR) AS RFMScore FROM scores)
""".replace("{activity}", activity_sql("true", "2026-01-01"))

RFM_SCORES_SQL = with_model(RFM_SQL + "SELECT CustomerKey, RecencyScore, FrequencyScore, MonetaryScore, RFMScore FROM scored")


def _segment_case_sql(repair: bool) -> str:
    from martlake.functions.segments import RFM_SEGMENT_CODES, RFM_SLIPPED_CODES

    parts = []
    for name, codes in RFM_SEGMENT_CODES.items():
        listed = codes + (RFM_SLIPPED_CODES.get(name, []) if repair else [])
        parts.append(f"WHEN RFMScore IN ({', '.join(repr(c) for c in listed)}) THEN '{name}'")
    return "CASE " + " ".join(parts) + " ELSE 'Unclassified' END"


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's RFM code and its named segment, as the segment table is written."""
    _, scores = scored_activity(Model(spark, root))
    return activity.rfm_segments(scores, repair=False)


RFM_SEGMENTS_SQL = with_model(RFM_SQL + f"SELECT CustomerKey, RFMScore, {_segment_case_sql(False)} AS CustomerSegmentRFM FROM scored")


def rfm_segments_repaired(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's RFM code and its named segment with every one of the 125 codes mapped."""
    _, scores = scored_activity(Model(spark, root))
    return activity.rfm_segments(scores, repair=True)


RFM_SEGMENTS_REPAIRED_SQL = with_model(RFM_SQL + f"SELECT CustomerKey, RFMScore, {_segment_case_sql(True)} AS CustomerSegmentRFM FROM scored")


def customer_analytics_view(m: Model) -> DataFrame:
    """Customers with lifetime activity, RFM scores and segment."""
    scored, _ = scored_activity(m)
    return views.customer_analytics(m.customers, scored, m.calendar)


def customer_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Current customers with their lifetime activity, RFM scores and segment, and first and last purchase dates."""
    return customer_analytics_view(Model(spark, root))


CUSTOMER_ANALYTICS_SQL = with_model(
    RFM_SQL
    + f""", ca AS (
  SELECT c.CustomerID, c.CustomerName, c.CustomerType, c.CustomerSegment, c.City, c.State, c.Country, c.Region,
    l.TotalOrders, l.TotalQuantity, l.TotalSalesAmount, l.TotalDiscountAmount, l.AverageOrderValue, l.LifetimeValue,
    l.DaysSinceLastPurchase, l.CustomerLifetimeDays, s.RecencyScore, s.FrequencyScore, s.MonetaryScore, s.RFMScore,
    {_segment_case_sql(False).replace("RFMScore", "s.RFMScore")} AS CustomerSegmentRFM,
    c1.FullDate AS FirstPurchaseDate, c2.FullDate AS LastPurchaseDate
  FROM customers c JOIN lifetime l ON c.CustomerKey = l.CustomerKey JOIN scored s ON s.CustomerKey = l.CustomerKey
  LEFT JOIN calendar c1 ON c1.DateKey = l.FirstPurchaseDateKey LEFT JOIN calendar c2 ON c2.DateKey = l.LastPurchaseDateKey
)
"""
)


def total_customers_by_rfm_segment(spark: SparkSession, root: str) -> DataFrame:
    """Customers per RFM segment, Unclassified included."""
    return measures.total_customers(customer_analytics(spark, root), ["CustomerSegmentRFM"])


TOTAL_CUSTOMERS_BY_RFM_SEGMENT_SQL = CUSTOMER_ANALYTICS_SQL + (
    "SELECT CustomerSegmentRFM, count(*) AS TotalCustomers FROM ca GROUP BY CustomerSegmentRFM"
)
CUSTOMER_ANALYTICS_SQL = CUSTOMER_ANALYTICS_SQL + "SELECT * FROM ca"


def average_ltv_by_rfm_segment(spark: SparkSession, root: str) -> DataFrame:
    """Mean lifetime value per RFM segment."""
    return measures.average_ltv(customer_analytics(spark, root), ["CustomerSegmentRFM"])


AVERAGE_LTV_BY_RFM_SEGMENT_SQL = CUSTOMER_ANALYTICS_SQL.replace(
    "SELECT * FROM ca", "SELECT CustomerSegmentRFM, avg(CAST(LifetimeValue AS DOUBLE)) AS AverageLTV FROM ca GROUP BY CustomerSegmentRFM"
)


def active_customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought within 90 days of the run, per customer region."""
    return measures.active_customers(customer_analytics(spark, root), ["Region"], days=90)


ACTIVE_CUSTOMERS_BY_REGION_SQL = CUSTOMER_ANALYTICS_SQL.replace(
    "SELECT * FROM ca", "SELECT Region, count(*) FILTER (WHERE DaysSinceLastPurchase <= 90) AS ActiveCustomers FROM ca GROUP BY Region"
)


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value summed per customer ID over the whole customer view."""
    return measures.customer_ltv(customer_analytics(spark, root))


CUSTOMER_LTV_SQL = CUSTOMER_ANALYTICS_SQL.replace(
    "SELECT * FROM ca", "SELECT CustomerID, CAST(sum(LifetimeValue) AS DECIMAL(28,2)) AS CustomerLTV FROM ca GROUP BY CustomerID"
)


def customer_web_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per signed-in web customer: sessions, page views and conversions next to lifetime orders and sales."""
    m = Model(spark, root)
    web = m.web.where(F.col("CustomerKey").isNotNull()).groupBy("CustomerKey").agg(
        F.count_distinct("SessionID").alias("Sessions"),
        F.sum("PageViews").cast("bigint").alias("PageViews"),
        F.count_if(F.coalesce(F.col("ConversionFlag"), F.lit(False))).alias("Conversions"),
    )
    life = m.lifetime_activity().select("CustomerKey", "TotalOrders", "TotalSalesAmount")
    return web.join(life, "CustomerKey", "left")


CUSTOMER_WEB_ENGAGEMENT_SQL = with_model(
    """, web AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EventID ORDER BY {EVENT_ORDER_SQL}) AS rn FROM web_events)
  WHERE rn = 1 AND coalesce(length(PageURL) <= 500, true) AND coalesce(length(SessionID) <= 100, true))
, w AS (SELECT CustomerKey, count(DISTINCT SessionID) AS Sessions, CAST(sum(PageViews) AS BIGINT) AS PageViews,
   count(*) FILTER (WHERE ConversionFlag) AS Conversions FROM web WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey)
, l AS (SELECT CustomerKey, count(DISTINCT OrderID) AS TotalOrders, CAST(sum(SalesAmount) AS DECIMAL(18,2)) AS TotalSalesAmount
   FROM fact GROUP BY CustomerKey)
SELECT w.*, l.TotalOrders, l.TotalSalesAmount FROM w LEFT JOIN l USING (CustomerKey)""".replace("{EVENT_ORDER_SQL}", EVENT_ORDER_SQL)
)


def rfm_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers per (segment at mid-2025, segment at the run) from RFM scored on all purchases up to each date.

    A customer first seen after mid-2025 has a NULL earlier segment.
    """
    m = Model(spark, root)

    def segments_as_of(end: dt.date, as_of: dt.date, name: str) -> DataFrame:
        lifetime = activity.customer_activity(m.fact_sales, None, end, as_of)
        return activity.rfm_segments(activity.rfm_scores(lifetime)).select(
            "CustomerKey", F.col("CustomerSegmentRFM").alias(name)
        )

    before = segments_as_of(dt.date(2025, 6, 30), dt.date(2025, 7, 1), "SegmentBefore")
    after = segments_as_of(dt.date(2025, 12, 31), m.as_of, "SegmentAfter")
    return before.join(after, "CustomerKey", "full_outer").groupBy("SegmentBefore", "SegmentAfter").agg(
        F.count(F.lit(1)).alias("Customers")
    )


def _migration_sql() -> str:
    def scored(name: str, end: str, as_of: str) -> str:
        base = activity_sql(f"OrderDate <= DATE '{end}'", as_of)
        return f""", {name}_life AS ({base})
, {name} AS (
  SELECT CustomerKey, {_segment_case_sql(False)} AS seg FROM (
    SELECT CustomerKey,
      CAST(ntile(5) OVER (ORDER BY DaysSinceLastPurchase DESC NULLS LAST, CustomerKey) AS VARCHAR)
      || CAST(ntile(5) OVER (ORDER BY TotalOrders ASC NULLS FIRST, CustomerKey) AS VARCHAR)
      || CAST(ntile(5) OVER (ORDER BY TotalSalesAmount ASC NULLS FIRST, CustomerKey) AS VARCHAR) AS RFMScore
    FROM {name}_life))
"""

    return with_model(
        scored("before_seg", "2025-06-30", "2025-07-01")
        + scored("after_seg", "2025-12-31", "2026-01-01")
        + """SELECT b.seg AS SegmentBefore, a.seg AS SegmentAfter, count(*) AS Customers
FROM before_seg b FULL OUTER JOIN after_seg a ON a.CustomerKey = b.CustomerKey GROUP BY ALL"""
    )


RFM_SEGMENT_MIGRATION_SQL = _migration_sql()


# --- one person, several registrations -----------------------------------------------


def match_people(registrations: DataFrame) -> DataFrame:
    """Which registrations belong to the same person, so that reports count people once.

    Registrations are linked by a valid e-mail or phone that they share, directly or through
    others. Names play no part: they are neither unique nor spelt alike everywhere.
    """
    contacts = {"email": F.when(F.col("email_valid"), F.col("Email")), "phone": F.when(F.col("phone_valid"), F.col("Phone"))}
    people = group_by_shared_values(registrations, "RegistrationID", contacts)
    return people.select("RegistrationID", F.col("group").alias("PersonID"), F.col("members").alias("Registrations"))
