"""Reporting jobs over the star schema: views, BI measures and analyses.

Each job takes a session and a folder of raw feeds and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions import segments
from martlake.operators import measures, views
from martlake.plans.model import EVENT_ORDER_SQL, Model, with_model


def _model(spark: SparkSession, root: str) -> Model:
    return Model(spark, root)


# --- views -----------------------------------------------------------------------


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded sales line with its calendar, customer, product, store, employee and promotion."""
    return _model(spark, root).sales_summary()


SALES_SUMMARY_SQL = with_model(
    "SELECT * EXCLUDE (MonthOfYear) FROM sales_summary"
)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, cost, profit and margin per product with its rank in the quarter."""
    m = _model(spark, root)
    return views.product_performance(m.fact_sales, m.products, m.calendar)


PRODUCT_PERFORMANCE_SQL = with_model(
    """
, agg AS (
  SELECT p.ProductID, p.ProductName, p.Category, p.SubCategory, p.Brand, cal.Year, cal.Quarter, cal.MonthName,
    count(DISTINCT f.OrderID) AS TotalOrders, CAST(sum(f.Quantity) AS BIGINT) AS TotalQuantitySold,
    sum(f.SalesAmount) AS TotalSalesAmount, sum(f.CostAmount) AS TotalCostAmount,
    sum(f.GrossProfitAmount) AS TotalGrossProfit, sum(f.NetProfitAmount) AS TotalNetProfit,
    avg(CAST(f.UnitPrice AS DOUBLE)) AS AverageUnitPrice
  FROM fact f JOIN products p ON f.ProductKey = p.ProductKey JOIN calendar cal ON f.DateKey = cal.DateKey
  GROUP BY ALL
)
SELECT *,
  CASE WHEN TotalSalesAmount > 0 THEN CAST(TotalGrossProfit AS DOUBLE) / CAST(TotalSalesAmount AS DOUBLE) * 100 ELSE 0 END
    AS GrossProfitMarginPercent,
  CAST(rank() OVER (PARTITION BY Year, Quarter ORDER BY TotalSalesAmount DESC) AS INTEGER) AS SalesRank
FROM agg
"""
)


def top_products_per_quarter(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The best-selling product-months of each quarter (ties share a rank, so a quarter may hold more)."""
    perf = product_performance(spark, root)
    return perf.where(F.col("SalesRank") <= top).select(
        "ProductID", "ProductName", "Category", "Year", "Quarter", "MonthName", "TotalSalesAmount",
        "GrossProfitMarginPercent", "SalesRank",
    )


TOP_PRODUCTS_PER_QUARTER_SQL = (
    "SELECT ProductID, ProductName, Category, Year, Quarter, MonthName, TotalSalesAmount, "
    "GrossProfitMarginPercent, SalesRank FROM (" + PRODUCT_PERFORMANCE_SQL + ") WHERE SalesRank <= 10"
)


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, distinct customers, quantities, sales, profit and margin per store."""
    m = _model(spark, root)
    return views.store_performance(m.fact_sales, m.stores, m.calendar)


STORE_PERFORMANCE_SQL = with_model(
    """
, agg AS (
  SELECT s.StoreID, s.StoreName, s.StoreType, s.City, s.State, s.Region, cal.Year, cal.Quarter, cal.MonthName,
    count(DISTINCT f.OrderID) AS TotalOrders, count(DISTINCT f.CustomerKey) AS UniqueCustomers,
    CAST(sum(f.Quantity) AS BIGINT) AS TotalQuantitySold, sum(f.SalesAmount) AS TotalSalesAmount,
    sum(f.GrossProfitAmount) AS TotalGrossProfit, sum(f.NetProfitAmount) AS TotalNetProfit,
    avg(CAST(f.SalesAmount AS DOUBLE)) AS AverageOrderValue
  FROM fact f JOIN store_master s ON f.StoreKey = s.StoreKey JOIN calendar cal ON f.DateKey = cal.DateKey
  GROUP BY ALL
)
SELECT *,
  CASE WHEN TotalSalesAmount > 0 THEN CAST(TotalGrossProfit AS DOUBLE) / CAST(TotalSalesAmount AS DOUBLE) * 100 ELSE 0 END
    AS GrossProfitMarginPercent
FROM agg
"""
)


def inventory_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every stock snapshot with product and store attributes, value and stock status."""
    m = _model(spark, root)
    return views.inventory_analysis(m.inventory, m.products, m.stores, m.calendar)


INVENTORY_FACT_SQL = """
inventory AS (
  SELECT CAST(year(SnapshotDate) * 10000 + month(SnapshotDate) * 100 + day(SnapshotDate) AS INTEGER) AS DateKey,
    SnapshotDate, ProductKey, StoreKey, QuantityOnHand, QuantityOnOrder, QuantityReserved,
    CAST(QuantityOnHand - QuantityReserved AS INTEGER) AS QuantityAvailable, ReorderPoint, SafetyStockLevel,
    DaysOfSupply, UnitCost, CAST(QuantityOnHand * UnitCost AS DECIMAL(18,2)) AS InventoryValue
  FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE UnitCost IS NOT NULL
)
"""

STOCK_STATUS_SQL = """CASE WHEN QuantityOnHand <= ReorderPoint THEN 'Reorder Required'
    WHEN QuantityOnHand <= SafetyStockLevel THEN 'Below Safety Stock'
    WHEN DaysOfSupply < 7 THEN 'Low Stock' WHEN DaysOfSupply > 90 THEN 'Overstock' ELSE 'Normal' END"""

INVENTORY_ANALYSIS_SQL = with_model(
    f"""
, {INVENTORY_FACT_SQL.strip()}
SELECT p.ProductID, p.ProductName, p.Category, p.SubCategory, s.StoreName, s.Region, i.SnapshotDate,
  i.QuantityOnHand, i.QuantityOnOrder, i.QuantityReserved, i.QuantityAvailable, i.UnitCost, i.InventoryValue,
  i.ReorderPoint, i.SafetyStockLevel, i.DaysOfSupply, {STOCK_STATUS_SQL} AS StockStatus
FROM inventory i JOIN products p ON i.ProductKey = p.ProductKey JOIN store_master s ON i.StoreKey = s.StoreKey
JOIN calendar cal ON i.DateKey = cal.DateKey
"""
)


def inventory_reorder_list(spark: SparkSession, root: str) -> DataFrame:
    """Product-store pairs whose latest snapshot is at or under the reorder point."""
    inv = _model(spark, root).inventory
    latest = inv.groupBy("ProductKey", "StoreKey").agg(F.max("SnapshotDate").alias("SnapshotDate"))
    rows = inv.join(latest, ["ProductKey", "StoreKey", "SnapshotDate"], "left_semi")
    status = segments.stock_status("QuantityOnHand", "ReorderPoint", "SafetyStockLevel", "DaysOfSupply")
    return rows.where(status == "Reorder Required").select(
        "ProductKey", "StoreKey", "SnapshotDate", "QuantityOnHand", "QuantityOnOrder", "ReorderPoint"
    )


INVENTORY_REORDER_LIST_SQL = f"""
WITH {INVENTORY_FACT_SQL.strip()}
SELECT ProductKey, StoreKey, SnapshotDate, QuantityOnHand, QuantityOnOrder, ReorderPoint
FROM inventory i
WHERE SnapshotDate = (SELECT max(SnapshotDate) FROM inventory j WHERE j.ProductKey = i.ProductKey AND j.StoreKey = i.StoreKey)
  AND QuantityOnHand <= ReorderPoint
"""


WEB_FACT_SQL = """
web AS (
  SELECT *, CAST(year(EventTimestamp) * 10000 + month(EventTimestamp) * 100 + day(EventTimestamp) AS INTEGER) AS DateKey
  FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (ArrivalTimestamp), row_number() OVER (PARTITION BY EventID ORDER BY {EVENT_ORDER_SQL}) AS rn
    FROM web_events) WHERE rn = 1)
  WHERE coalesce(length(PageURL) <= 500, true) AND coalesce(length(SessionID) <= 100, true)
)
""".replace("{EVENT_ORDER_SQL}", EVENT_ORDER_SQL)


def web_analytics_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily web sessions, page views, time on page, flags and rates per page category, device, browser, referrer."""
    m = _model(spark, root)
    return views.web_analytics_summary(m.web, m.calendar)


WEB_ANALYTICS_SUMMARY_SQL = with_model(
    f"""
, {WEB_FACT_SQL.strip()}
, agg AS (
  SELECT cal.FullDate AS EventDate, cal.Year, cal.MonthName, w.PageCategory, w.DeviceType, w.Browser, w.ReferralSource,
    count(DISTINCT w.SessionID) AS TotalSessions, CAST(sum(w.PageViews) AS BIGINT) AS TotalPageViews,
    CASE WHEN count(w.TimeOnPage) > 0 THEN CAST(trunc(sum(w.TimeOnPage) / count(w.TimeOnPage)) AS BIGINT) END AS AverageTimeOnPage,
    count(*) FILTER (WHERE w.BounceFlag) AS TotalBounces, count(*) FILTER (WHERE w.ConversionFlag) AS TotalConversions,
    count(*) FILTER (WHERE w.AddToCartFlag) AS TotalAddToCarts, count(*) FILTER (WHERE w.CheckoutFlag) AS TotalCheckouts
  FROM web w JOIN calendar cal ON w.DateKey = cal.DateKey
  GROUP BY ALL
)
SELECT *, CAST(TotalBounces AS DOUBLE) / TotalSessions * 100 AS BounceRate,
  CAST(TotalConversions AS DOUBLE) / TotalSessions * 100 AS ConversionRate
FROM agg
"""
)


def web_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching product view, cart, checkout and conversion, per device type."""
    return measures.conversion_funnel(_model(spark, root).web)


WEB_CONVERSION_FUNNEL_SQL = f"""
WITH {WEB_FACT_SQL.strip()}
, s AS (
  SELECT DeviceType, SessionID,
    bool_or(coalesce(PageCategory = 'Product', false)) AS pv, bool_or(coalesce(AddToCartFlag, false)) AS cart,
    bool_or(coalesce(CheckoutFlag, false)) AS chk, bool_or(coalesce(ConversionFlag, false)) AS conv
  FROM web GROUP BY DeviceType, SessionID
)
SELECT DeviceType, count(*) AS Sessions, count(*) FILTER (WHERE pv) AS ProductViewSessions,
  count(*) FILTER (WHERE cart) AS CartSessions, count(*) FILTER (WHERE chk) AS CheckoutSessions,
  count(*) FILTER (WHERE conv) AS ConversionSessions
FROM s GROUP BY DeviceType
"""


# --- measures over the sales view ------------------------------------------------


def total_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per calendar month that has sales."""
    return measures.total_sales(_model(spark, root).sales_summary(), ["Year", "MonthName"])


TOTAL_SALES_BY_MONTH_SQL = with_model(
    "SELECT Year, MonthName, sum(SalesAmount) AS TotalSales FROM sales_summary GROUP BY Year, MonthName"
)


def total_quantity_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity per product category."""
    return measures.total_quantity(_model(spark, root).sales_summary(), ["ProductCategory"])


TOTAL_QUANTITY_BY_CATEGORY_SQL = with_model(
    "SELECT ProductCategory, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity FROM sales_summary GROUP BY ProductCategory"
)


def average_order_value_by_store_region(spark: SparkSession, root: str) -> DataFrame:
    """Total sales over line count per store region."""
    return measures.average_order_value(_model(spark, root).sales_summary(), ["StoreRegion"])


AVERAGE_ORDER_VALUE_BY_STORE_REGION_SQL = with_model(
    "SELECT StoreRegion, CAST(sum(SalesAmount) AS DOUBLE) / count(*) AS AverageOrderValue FROM sales_summary GROUP BY StoreRegion"
)


def gross_profit_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Summed gross profit over summed sales, as a fraction, per product category."""
    return measures.gross_profit_margin(_model(spark, root).sales_summary(), ["ProductCategory"])


GROSS_PROFIT_MARGIN_BY_CATEGORY_SQL = with_model(
    """SELECT ProductCategory,
  CASE WHEN sum(SalesAmount) <> 0 THEN CAST(sum(GrossProfitAmount) AS DOUBLE) / CAST(sum(SalesAmount) AS DOUBLE) END AS GrossProfitMargin
FROM sales_summary GROUP BY ProductCategory"""
)


def promotion_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders, sales, discount and gross margin per promotion; no promotion is its own group."""
    ss = _model(spark, root).sales_summary()
    agg = ss.groupBy("PromotionName", "PromotionType").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("OrderID").alias("Orders"),
        F.sum("SalesAmount").alias("TotalSales"),
        F.sum("DiscountAmount").alias("TotalDiscount"),
        F.sum("GrossProfitAmount").alias("_gp"),
    )
    return agg.withColumn("GrossProfitMargin", segments.fraction_of("_gp", "TotalSales")).drop("_gp")


PROMOTION_EFFECTIVENESS_SQL = with_model(
    """SELECT PromotionName, PromotionType, count(*) AS Lines, count(DISTINCT OrderID) AS Orders,
  sum(SalesAmount) AS TotalSales, sum(DiscountAmount) AS TotalDiscount,
  CASE WHEN sum(SalesAmount) <> 0 THEN CAST(sum(GrossProfitAmount) AS DOUBLE) / CAST(sum(SalesAmount) AS DOUBLE) END AS GrossProfitMargin
FROM sales_summary GROUP BY PromotionName, PromotionType"""
)


def customer_segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines, sales and gross profit per threshold customer segment and year, with the share of the year."""
    ss = _model(spark, root).sales_summary()
    agg = ss.groupBy("CustomerSegment", "Year").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("SalesAmount").alias("TotalSales"),
        F.sum("GrossProfitAmount").alias("TotalGrossProfit"),
    )
    year_total = F.sum("TotalSales").over(Window.partitionBy("Year"))
    return agg.withColumn("ShareOfYear", segments.fraction_of(F.col("TotalSales"), year_total))


CUSTOMER_SEGMENT_REVENUE_SQL = with_model(
    """, agg AS (SELECT CustomerSegment, Year, count(*) AS Lines, sum(SalesAmount) AS TotalSales,
  sum(GrossProfitAmount) AS TotalGrossProfit FROM sales_summary GROUP BY CustomerSegment, Year)
SELECT *, CASE WHEN sum(TotalSales) OVER (PARTITION BY Year) <> 0
  THEN CAST(TotalSales AS DOUBLE) / CAST(sum(TotalSales) OVER (PARTITION BY Year) AS DOUBLE) END AS ShareOfYear
FROM agg"""
)


def yoy_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales against the same month a year earlier, for every month of the calendar."""
    m = _model(spark, root)
    ss = m.sales_summary(extra_columns=["MonthOfYear"])
    periods = [{"Year": y, "MonthOfYear": mo} for y, mo in m.calendar_months()]
    return measures.yoy_growth(ss, periods, ["Year", "MonthOfYear"], by=[])


YOY_SALES_GROWTH_SQL = with_model(
    """, months AS (SELECT DISTINCT Year, MonthOfYear FROM calendar)
, sums AS (SELECT Year, MonthOfYear, sum(SalesAmount) AS s FROM sales_summary GROUP BY Year, MonthOfYear)
SELECT m.Year, m.MonthOfYear, c.s AS CurrentSales, p.s AS PriorSales,
  CASE WHEN p.s IS NULL OR p.s = 0 THEN NULL WHEN c.s IS NULL THEN -1.0
       ELSE CAST(c.s - p.s AS DOUBLE) / CAST(p.s AS DOUBLE) END AS YoYGrowth
FROM months m LEFT JOIN sums c ON c.Year = m.Year AND c.MonthOfYear = m.MonthOfYear
LEFT JOIN sums p ON p.Year = m.Year - 1 AND p.MonthOfYear = m.MonthOfYear
  AND EXISTS (SELECT 1 FROM months x WHERE x.Year = m.Year - 1 AND x.MonthOfYear = m.MonthOfYear)"""
)


def store_region_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per store region with growth against the previous year."""
    m = _model(spark, root)
    periods = [{"Year": y} for y in sorted({y for y, _ in m.calendar_months()})]
    return measures.yoy_growth(m.sales_summary(), periods, ["Year"], by=["StoreRegion"])


STORE_REGION_YOY_GROWTH_SQL = with_model(
    """, years AS (SELECT DISTINCT Year FROM calendar)
, regions AS (SELECT DISTINCT StoreRegion FROM sales_summary)
, sums AS (SELECT StoreRegion, Year, sum(SalesAmount) AS s FROM sales_summary GROUP BY StoreRegion, Year)
SELECT r.StoreRegion, y.Year, c.s AS CurrentSales, p.s AS PriorSales,
  CASE WHEN p.s IS NULL OR p.s = 0 THEN NULL WHEN c.s IS NULL THEN -1.0
       ELSE CAST(c.s - p.s AS DOUBLE) / CAST(p.s AS DOUBLE) END AS YoYGrowth
FROM regions r CROSS JOIN years y
LEFT JOIN sums c ON c.StoreRegion IS NOT DISTINCT FROM r.StoreRegion AND c.Year = y.Year
LEFT JOIN sums p ON p.StoreRegion IS NOT DISTINCT FROM r.StoreRegion AND p.Year = y.Year - 1
  AND y.Year - 1 IN (SELECT Year FROM years)"""
)


def sales_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of daily sales totals over the three whole months ending at each month end."""
    m = _model(spark, root)
    return measures.moving_average_by_month(m.sales_summary(), m.calendar_months(), months=3)


SALES_MOVING_AVERAGE_SQL = with_model(
    """, daily AS (SELECT SalesDate, sum(SalesAmount) AS total FROM sales_summary GROUP BY SalesDate)
, anchors AS (SELECT Year, MonthOfYear, max(FullDate) AS d FROM calendar GROUP BY Year, MonthOfYear)
SELECT a.Year, a.MonthOfYear,
  (SELECT avg(CAST(total AS DOUBLE)) FROM daily
   WHERE SalesDate > last_day(a.d - INTERVAL 3 MONTH) AND SalesDate <= a.d) AS MovingAverage3M
FROM anchors a"""
)


def region_row_filter(spark: SparkSession, root: str, user: str = "north", region_column: str = "StoreRegion") -> DataFrame:
    """The sales view as a regional user sees it: only lines whose region is named like the user."""
    return measures.region_row_filter(_model(spark, root).sales_summary(), region_column, user)


REGION_ROW_FILTER_SQL = with_model(
    "SELECT * EXCLUDE (MonthOfYear) FROM sales_summary WHERE lower(rtrim(StoreRegion)) = 'north'"
)


def cross_filter_sales_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days left visible by a filter of sales lines over 1000, with the count of such lines."""
    m = _model(spark, root)
    return measures.cross_filter_dates(m.fact_sales, m.calendar, F.col("SalesAmount") > 1000)


CROSS_FILTER_SALES_DATES_SQL = with_model(
    """SELECT cal.DateKey, cal.FullDate, count(*) AS high_value_lines
FROM fact f JOIN calendar cal ON f.OrderDate = cal.FullDate WHERE f.SalesAmount > 1000
GROUP BY cal.DateKey, cal.FullDate"""
)


def sales_daily_rows(model: Model) -> DataFrame:
    """Daily quantity and sales per (DateKey, CustomerKey, ProductKey)."""
    return measures.sales_daily(model.fact_sales)


SALES_DAILY_AGGREGATE_SQL = with_model(
    """SELECT DateKey, CustomerKey, ProductKey, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, sum(SalesAmount) AS TotalSales
FROM fact GROUP BY DateKey, CustomerKey, ProductKey"""
)



# --- further analyses ------------------------------------------------------------


def sales_by_fiscal_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Lines, sales and gross margin per fiscal year and quarter (the year starts in July)."""
    m = _model(spark, root)
    cal = m.calendar.select("DateKey", "FiscalYear", "FiscalQuarter")
    agg = m.fact_sales.join(cal, "DateKey").groupBy("FiscalYear", "FiscalQuarter").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("SalesAmount").alias("TotalSales"),
        F.sum("GrossProfitAmount").alias("_gp"),
    )
    return agg.withColumn("GrossProfitMargin", segments.fraction_of("_gp", "TotalSales")).drop("_gp")


SALES_BY_FISCAL_QUARTER_SQL = with_model(
    """, fc AS (SELECT DateKey, CAST(year(FullDate + INTERVAL 6 MONTH) AS INTEGER) AS FiscalYear,
   CAST(quarter(FullDate + INTERVAL 6 MONTH) AS INTEGER) AS FiscalQuarter FROM calendar)
SELECT FiscalYear, FiscalQuarter, count(*) AS Lines, sum(SalesAmount) AS TotalSales,
  CASE WHEN sum(SalesAmount) <> 0 THEN CAST(sum(GrossProfitAmount) AS DOUBLE) / CAST(sum(SalesAmount) AS DOUBLE) END AS GrossProfitMargin
FROM fact JOIN fc USING (DateKey) GROUP BY FiscalYear, FiscalQuarter"""
)


def employee_department_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders, sales and gross profit per employee department and year, over the sales view."""
    ss = _model(spark, root).sales_summary()
    return ss.groupBy("EmployeeDepartment", "Year").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("OrderID").alias("Orders"),
        F.sum("SalesAmount").alias("TotalSales"),
        F.sum("GrossProfitAmount").alias("TotalGrossProfit"),
    )


EMPLOYEE_DEPARTMENT_SALES_SQL = with_model(
    """SELECT EmployeeDepartment, Year, count(*) AS Lines, count(DISTINCT OrderID) AS Orders, sum(SalesAmount) AS TotalSales,
  sum(GrossProfitAmount) AS TotalGrossProfit FROM sales_summary GROUP BY EmployeeDepartment, Year"""
)


def stock_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows, distinct product-store pairs and stock value per stock status and store region."""
    inv = inventory_analysis(spark, root)
    return inv.groupBy("Region", "StockStatus").agg(
        F.count(F.lit(1)).alias("Snapshots"),
        F.count_distinct("ProductID", "StoreName").alias("ProductStores"),
        F.sum("InventoryValue").alias("TotalInventoryValue"),
    )


STOCK_STATUS_SUMMARY_SQL = (
    "SELECT Region, StockStatus, count(*) AS Snapshots, count(DISTINCT (ProductID, StoreName)) AS ProductStores, "
    "sum(InventoryValue) AS TotalInventoryValue FROM (" + INVENTORY_ANALYSIS_SQL + ") GROUP BY Region, StockStatus"
)


def fiscal_year_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store region and fiscal year (July start) against the previous fiscal year.

    The first and last fiscal years of the calendar are partial (they hold
    only the calendar's months), so their growth compares part years.
    """
    m = _model(spark, root)
    ss = m.sales_summary(extra_columns=["FiscalYear"])
    years = sorted({y + (1 if mo >= 7 else 0) for y, mo in m.calendar_months()})
    return measures.yoy_growth(ss, [{"FiscalYear": y} for y in years], ["FiscalYear"], by=["StoreRegion"], year_col="FiscalYear")


FISCAL_YEAR_SALES_GROWTH_SQL = with_model(
    """, fy AS (SELECT DateKey, CAST(year(FullDate + INTERVAL 6 MONTH) AS INTEGER) AS FiscalYear FROM calendar)
, years AS (SELECT DISTINCT FiscalYear FROM fy)
, lines AS (SELECT s.StoreRegion, fy.FiscalYear, s.SalesAmount FROM sales_summary s
   JOIN fy ON fy.DateKey = CAST(year(s.SalesDate) * 10000 + month(s.SalesDate) * 100 + day(s.SalesDate) AS INTEGER))
, regions AS (SELECT DISTINCT StoreRegion FROM lines)
, sums AS (SELECT StoreRegion, FiscalYear, sum(SalesAmount) AS s FROM lines GROUP BY StoreRegion, FiscalYear)
SELECT r.StoreRegion, y.FiscalYear, c.s AS CurrentSales, p.s AS PriorSales,
  CASE WHEN p.s IS NULL OR p.s = 0 THEN NULL WHEN c.s IS NULL THEN -1.0
       ELSE CAST(c.s - p.s AS DOUBLE) / CAST(p.s AS DOUBLE) END AS YoYGrowth
FROM regions r CROSS JOIN years y
LEFT JOIN sums c ON c.StoreRegion IS NOT DISTINCT FROM r.StoreRegion AND c.FiscalYear = y.FiscalYear
LEFT JOIN sums p ON p.StoreRegion IS NOT DISTINCT FROM r.StoreRegion AND p.FiscalYear = y.FiscalYear - 1
  AND y.FiscalYear - 1 IN (SELECT FiscalYear FROM years)"""
)
