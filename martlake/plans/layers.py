"""Layer jobs: silver tables, staging rows, fact loads with quarantine, and layer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates
from martlake.operators import facts, measures, quality
from martlake.plans.model import EVENT_ORDER_SQL, Model, with_model
from martlake.session import run_folder
from martlake.sources import writers
from martlake.sources.readers import read_table

MONEY = "decimal(18,2)"

# --- silver ----------------------------------------------------------------------


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, standardized and validated customers, written partitioned by Country and Region."""
    m = Model(spark, root)
    out = run_folder(spark, "silver_customers")
    path = writers.write_silver(m.silver_customers, f"{out}/silver/customers", partition_by=["Country", "Region"])
    return writers.read_silver(spark, path).select(*m.silver_customers.columns)


SILVER_CUSTOMERS_SQL = with_model(
    """SELECT CustomerID, CustomerName, CustomerType, Email, Phone, City, State, Country, Region, file_date,
  coalesce(regexp_full_match(Email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'), false) AS email_valid,
  coalesce(length(Phone) >= 10, false) AS phone_valid,
  CAST(50 * (CAST(coalesce(regexp_full_match(Email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'), false) AS INTEGER)
    + CAST(coalesce(length(Phone) >= 10, false) AS INTEGER)) AS INTEGER) AS data_quality_score,
  DATE '2026-01-02' AS transformation_date
FROM silver_customers"""
)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, standardized products with margin and price band, written partitioned by Category."""
    m = Model(spark, root)
    out = run_folder(spark, "silver_products")
    path = writers.write_silver(m.silver_products, f"{out}/silver/products", partition_by=["Category"])
    return writers.read_silver(spark, path).select(*m.silver_products.columns)


SILVER_PRODUCTS_SQL = with_model(
    """SELECT p.ProductID, p.ProductName, d.ProductDescription, p.Category, p.SubCategory, p.Brand, d.SKU,
  p.UnitPrice, p.StandardCost, p.ListPrice, p.exported_at,
  CASE WHEN p.UnitPrice > 0 THEN (p.UnitPrice - p.StandardCost) / p.UnitPrice * 100 ELSE 0 END AS profit_margin,
  CASE WHEN p.UnitPrice < 50 THEN 'Budget' WHEN p.UnitPrice < 200 THEN 'Standard' WHEN p.UnitPrice < 500 THEN 'Premium'
       ELSE 'Luxury' END AS price_category
FROM products p JOIN (SELECT DISTINCT ProductID, ProductDescription, SKU, exported_at FROM product_docs) d
  ON d.ProductID = p.ProductID AND d.exported_at = p.exported_at"""
)


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated order lines with date parts, revenue, cost, profit and flags, written by order year and month."""
    m = Model(spark, root)
    out = run_folder(spark, "silver_sales")
    path = writers.write_silver(m.silver_sales, f"{out}/silver/sales", partition_by=["order_year", "order_month"])
    return writers.read_silver(spark, path).select(*m.silver_sales.columns)


SILVER_SALES_SQL = with_model(
    """SELECT *,
  CAST(net_revenue - total_cost AS DECIMAL(18,2)) AS gross_profit,
  CASE WHEN net_revenue > 0 THEN CAST(CAST(net_revenue - total_cost AS DECIMAL(18,2)) AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 ELSE 0 END AS profit_margin_pct,
  order_day_of_week IN (1, 7) AS is_weekend,
  coalesce(net_revenue > 1000, false) AS is_high_value,
  coalesce(DiscountAmount > 0, false) AS has_discount
FROM silver_sales"""
)


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid e-mails and phones among silver customers; high-value and discounted silver sales lines."""
    m = Model(spark, root)
    return quality.quality_report(m.silver_customers, m.silver_sales)


SILVER_QUALITY_REPORT_SQL = with_model(
    """SELECT (SELECT count(*) FROM silver_customers) AS customer_rows_total,
  (SELECT count(*) FROM silver_customers WHERE regexp_full_match(Email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')) AS valid_emails,
  (SELECT count(*) FROM silver_customers WHERE length(Phone) >= 10) AS valid_phones,
  (SELECT count(*) FROM silver_sales) AS sales_lines_total,
  (SELECT count(*) FROM silver_sales WHERE net_revenue > 1000) AS high_value_lines,
  (SELECT count(*) FROM silver_sales WHERE DiscountAmount > 0) AS discounted_lines"""
)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of customers, products and sales after ingestion, transformation and load."""
    m = Model(spark, root)
    return quality.layer_row_counts(
        [
            ("customers", "bronze", m.table("customer_rows")),
            ("customers", "silver", m.silver_customers),
            ("products", "bronze", m.table("product_docs")),
            ("products", "silver", m.silver_products),
            ("sales", "bronze", m.table("order_lines")),
            ("sales", "silver", m.silver_sales),
            ("sales", "gold", m.fact_sales),
        ]
    )


LAYER_ROW_COUNTS_SQL = with_model(
    """SELECT 'customers' AS dataset, 'bronze' AS layer, (SELECT count(*) FROM customer_rows) AS row_count
UNION ALL SELECT 'customers', 'silver', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'products', 'bronze', (SELECT count(*) FROM product_docs)
UNION ALL SELECT 'products', 'silver', (SELECT count(*) FROM products)
UNION ALL SELECT 'sales', 'bronze', (SELECT count(*) FROM order_lines)
UNION ALL SELECT 'sales', 'silver', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'sales', 'gold', (SELECT count(*) FROM fact)"""
)


# --- staging ---------------------------------------------------------------------


def staged_customers(silver: DataFrame, as_of) -> DataFrame:
    """Silver customers as open dimension versions from ``as_of``, with a NULL segment."""
    return silver.select(
        "CustomerID", "CustomerName", "CustomerType", "Email", "Phone", "City", "State", "Country", "Region",
        F.lit(None).cast("string").alias("CustomerSegment"),
        F.lit(as_of).alias("EffectiveDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(True).alias("IsCurrent"),
    )


def staged_products(silver: DataFrame, as_of) -> DataFrame:
    """Silver products as open dimension versions from ``as_of``, prices in cents."""
    return silver.select(
        "ProductID", "ProductName", "ProductDescription", "Category", "SubCategory", "Brand", "SKU",
        *[F.round(F.col(c).cast("decimal(38,10)"), 2).cast(MONEY).alias(c) for c in ("UnitPrice", "StandardCost", "ListPrice")],
        F.lit(as_of).alias("EffectiveDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(True).alias("IsCurrent"),
    )


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows for the customer dimension; the staging table is overwritten."""
    m = Model(spark, root)
    out = run_folder(spark, "stage_customers")
    path = writers.write_table(staged_customers(m.silver_customers, m.as_of), f"{out}/staging/customers")
    return spark.read.parquet(path)


STAGE_CUSTOMERS_SQL = with_model(
    """SELECT CustomerID, CustomerName, CustomerType, Email, Phone, City, State, Country, Region,
  CAST(NULL AS VARCHAR) AS CustomerSegment, DATE '2026-01-01' AS EffectiveDate, CAST(NULL AS DATE) AS EndDate, true AS IsCurrent
FROM silver_customers"""
)


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows for the product dimension; the staging table is overwritten."""
    m = Model(spark, root)
    out = run_folder(spark, "stage_products")
    path = writers.write_table(staged_products(m.silver_products, m.as_of), f"{out}/staging/products")
    return spark.read.parquet(path)


STAGE_PRODUCTS_SQL = with_model(
    """SELECT p.ProductID, p.ProductName, d.ProductDescription, p.Category, p.SubCategory, p.Brand, d.SKU,
  CAST(round(CAST(p.UnitPrice AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS UnitPrice,
  CAST(round(CAST(p.StandardCost AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS StandardCost,
  CAST(round(CAST(p.ListPrice AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS ListPrice,
  DATE '2026-01-01' AS EffectiveDate, CAST(NULL AS DATE) AS EndDate, true AS IsCurrent
FROM products p JOIN (SELECT DISTINCT ProductID, ProductDescription, SKU, exported_at FROM product_docs) d
  ON d.ProductID = p.ProductID AND d.exported_at = p.exported_at"""
)


# --- sales fact ------------------------------------------------------------------

FACT_SQL_COLUMNS = ", ".join(facts.FACT_SALES_COLUMNS)


def load_sales_fact(spark: SparkSession, silver: DataFrame, warehouse: str, run_ts) -> dict[str, str]:
    """Stage, conform and append sales lines to the fact at ``warehouse``; returns the paths written.

    Lines already in the fact (by OrderID, OrderLineNumber) are skipped, so a
    rerun on the same input adds nothing. Write errors propagate.
    """
    projected = facts.build_fact_sales(silver)
    staging = writers.write_table(projected, f"{warehouse}/staging/fact_sales")
    valid, rejected = facts.conform_fact_sales(spark.read.parquet(staging))
    quarantine = writers.write_table(rejected.select("OrderID", "OrderLineNumber", "reject_reason"), f"{warehouse}/quarantine/fact_sales")
    fact_path = f"{warehouse}/fact/sales"
    existing = _existing(spark, fact_path, valid)
    new_lines = facts.append_new_lines(existing, valid, ["OrderID", "OrderLineNumber"])
    stamped = new_lines.withColumn("CreatedDate", dates.wall_clock(run_ts))
    writers.write_fact_partitioned(stamped, fact_path, hash_col="CustomerKey", mode="append")
    return {"staging": staging, "quarantine": quarantine, "fact": fact_path}


def _existing(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows already at ``path``, or an empty frame shaped like ``like`` on a first load."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return like.limit(0)
        raise


def load_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Load silver sales into the sales fact (twice, to show a rerun adds nothing) and read it back."""
    m = Model(spark, root)
    out = run_folder(spark, "load_fact_sales")
    paths = load_sales_fact(spark, m.silver_sales, out, m.run_ts)
    load_sales_fact(spark, m.silver_sales, out, m.run_ts)
    fact = spark.read.parquet(paths["fact"])
    writers.count_rows(fact)
    return fact.select(*facts.FACT_SALES_COLUMNS)


LOAD_FACT_SALES_SQL = with_model(f"SELECT {FACT_SQL_COLUMNS} FROM fact")


def conform_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines that break the fact's insert rules, with the first rule broken; written to quarantine."""
    m = Model(spark, root)
    out = run_folder(spark, "conform_fact_sales")
    _, rejected = facts.conform_fact_sales(facts.build_fact_sales(m.silver_sales))
    path = writers.write_table(rejected.select("OrderID", "OrderLineNumber", "reject_reason"), f"{out}/quarantine/fact_sales")
    return spark.read.parquet(path)


def _reject_case_sql() -> str:
    parts = [f"WHEN {c} IS NULL THEN '{c} is NULL'" for c in facts.FACT_SALES_REQUIRED]
    parts += [f"WHEN length({c}) > {n} THEN '{c} too long'" for c, n in facts.FACT_SALES_MAX_LENGTH.items()]
    return "CASE " + " ".join(parts) + " END"


CONFORM_FACT_SALES_SQL = with_model(
    f"SELECT OrderID, OrderLineNumber, reject_reason FROM (SELECT *, {_reject_case_sql()} AS reject_reason FROM fact_projected) "
    "WHERE reject_reason IS NOT NULL"
)


def recompute_sales_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The four fact amounts rederived from quantity, price, cost, discount and tax (net of tax)."""
    fact = facts.recompute_fact_amounts(Model(spark, root).fact_sales)
    return fact.select("OrderID", "OrderLineNumber", "SalesAmount", "CostAmount", "GrossProfitAmount", "NetProfitAmount")


RECOMPUTE_SALES_AMOUNTS_SQL = with_model(
    """SELECT OrderID, OrderLineNumber, CAST(Quantity * UnitPrice - DiscountAmount AS DECIMAL(18,2)) AS SalesAmount,
  CAST(Quantity * UnitCost AS DECIMAL(18,2)) AS CostAmount,
  CAST(Quantity * UnitPrice - DiscountAmount - Quantity * UnitCost AS DECIMAL(18,2)) AS GrossProfitAmount,
  CAST(Quantity * UnitPrice - DiscountAmount - Quantity * UnitCost - TaxAmount AS DECIMAL(18,2)) AS NetProfitAmount
FROM fact"""
)


def sales_daily_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Daily quantity and sales per date, customer and product, saved as a catalog table."""
    m = Model(spark, root)
    out = run_folder(spark, "sales_daily_aggregate")
    table = writers.save_as_table(measures.sales_daily(m.fact_sales), "sales_daily", f"{out}/agg/sales_daily")
    return spark.table(table)


SALES_DAILY_AGGREGATE_SQL = with_model(
    """SELECT DateKey, CustomerKey, ProductKey, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, sum(SalesAmount) AS TotalSales
FROM fact GROUP BY DateKey, CustomerKey, ProductKey"""
)


def write_fact_sales_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact in monthly folders clustered by CustomerKey and report rows per range partition."""
    m = Model(spark, root)
    out = run_folder(spark, "write_fact_sales_partitioned")
    path = writers.write_fact_partitioned(m.fact_sales, f"{out}/fact/sales", hash_col="CustomerKey")
    written = spark.read.parquet(path)
    return written.groupBy(facts.partition_number("DateKey").alias("partition_number")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


WRITE_FACT_SALES_PARTITIONED_SQL = with_model(
    """SELECT CAST(least(greatest((DateKey // 10000 - 2023) * 12 + (DateKey // 100) % 100 - 1 + 2, 1), 37) AS INTEGER) AS partition_number,
  count(*) AS row_count FROM fact GROUP BY ALL"""
)


# --- inventory and web facts -----------------------------------------------------


def build_fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stock snapshots loaded into the inventory fact by month; rows without a unit cost quarantined."""
    out = run_folder(spark, "build_fact_inventory")
    fact, rejected = facts.build_fact_inventory(read_table(spark, root, "stock_snapshots"))
    writers.write_table(rejected, f"{out}/quarantine/inventory")
    path = writers.write_fact_partitioned(fact, f"{out}/fact/inventory", hash_col="ProductKey")
    return spark.read.parquet(path).select(*facts.FACT_INVENTORY_COLUMNS)


BUILD_FACT_INVENTORY_SQL = """
SELECT CAST(year(SnapshotDate) * 10000 + month(SnapshotDate) * 100 + day(SnapshotDate) AS INTEGER) AS DateKey,
  SnapshotDate, ProductKey, StoreKey, QuantityOnHand, QuantityOnOrder, QuantityReserved,
  CAST(QuantityOnHand - QuantityReserved AS INTEGER) AS QuantityAvailable, ReorderPoint, SafetyStockLevel,
  DaysOfSupply, UnitCost, CAST(QuantityOnHand * UnitCost AS DECIMAL(18,2)) AS InventoryValue
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE UnitCost IS NOT NULL
"""


def build_fact_web_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Page events loaded into the web fact by month, one per EventID; over-long events quarantined."""
    out = run_folder(spark, "build_fact_web_analytics")
    fact, rejected = facts.build_fact_web_analytics(read_table(spark, root, "web_events"))
    writers.write_table(rejected, f"{out}/quarantine/web")
    path = writers.write_fact_partitioned(fact, f"{out}/fact/web", hash_col="SessionID")
    return spark.read.parquet(path).select(*facts.FACT_WEB_COLUMNS)


BUILD_FACT_WEB_ANALYTICS_SQL = """
SELECT EventID, CAST(year(EventTimestamp) * 10000 + month(EventTimestamp) * 100 + day(EventTimestamp) AS INTEGER) AS DateKey,
  EventTimestamp, SessionID, CustomerKey, ProductKey, PageURL, PageCategory, DeviceType, Browser, OperatingSystem,
  ReferralSource, PageViews, TimeOnPage, BounceFlag, ConversionFlag, AddToCartFlag, CheckoutFlag
FROM (SELECT *, row_number() OVER (PARTITION BY EventID ORDER BY {EVENT_ORDER_SQL}) AS rn FROM web_events)
WHERE rn = 1 AND coalesce(length(PageURL) <= 500, true) AND coalesce(length(SessionID) <= 100, true)
""".replace("{EVENT_ORDER_SQL}", EVENT_ORDER_SQL)

