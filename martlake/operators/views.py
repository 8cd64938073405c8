"""Reporting views over the star schema.

Dimensions are joined on their keys and left to Spark's join selection: the
calendar is broadcast by construction, the small master tables fall under
the broadcast size threshold from their file statistics, and large
dimensions go through a shuffle join whose skewed keys adaptive execution
splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import segments
from martlake.operators.facts import line_margins

SALES_SUMMARY_COLUMNS = [
    "SalesDate", "Year", "Quarter", "MonthName", "WeekOfYear", "CustomerName", "CustomerType",
    "CustomerSegment", "CustomerRegion", "ProductName", "ProductCategory", "ProductSubCategory", "Brand",
    "StoreName", "StoreType", "StoreRegion", "EmployeeName", "EmployeeDepartment", "PromotionName",
    "PromotionType", "OrderID", "OrderLineNumber", "Quantity", "UnitPrice", "SalesAmount", "DiscountAmount",
    "TaxAmount", "CostAmount", "GrossProfitAmount", "NetProfitAmount", "GrossProfitMarginPercent",
    "NetProfitMarginPercent",
]


def sales_summary(
    fact: DataFrame,
    calendar: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    employees: DataFrame,
    promotions: DataFrame,
    extra_columns: list[str] | None = None,
    hot_customers: list | None = None,
) -> DataFrame:
    """Every fact line with calendar, customer, product, store, employee and promotion attributes.

    Inner joins on the five required keys drop orphan lines; the promotion is
    optional. The version a line points to is shown, whether current or not.
    With ``hot_customers`` the lines of those keys meet their customer rows by
    broadcast and the rest by the ordinary join (see ``operators.skew``).
    """
    from martlake.operators.skew import split_hot_join

    extra_columns = extra_columns or []
    base_cal = ["Year", "Quarter", "MonthName", "WeekOfYear"]
    cal = calendar.select(
        "DateKey", F.col("FullDate").alias("SalesDate"), *base_cal,
        *[c for c in extra_columns if c in calendar.columns and c not in base_cal and c != "DateKey"],
    )
    cust = customers.select(
        "CustomerKey", "CustomerName", "CustomerType", "CustomerSegment", F.col("Region").alias("CustomerRegion")
    )
    prod = products.select(
        "ProductKey", "ProductName", F.col("Category").alias("ProductCategory"),
        F.col("SubCategory").alias("ProductSubCategory"), "Brand",
    )
    store = stores.select("StoreKey", "StoreName", "StoreType", F.col("Region").alias("StoreRegion"))
    emp = employees.select("EmployeeKey", F.col("FullName").alias("EmployeeName"), F.col("Department").alias("EmployeeDepartment"))
    promo = promotions.select("PromotionKey", "PromotionName", "PromotionType")
    joined = (
        split_hot_join(fact.join(cal, "DateKey"), cust, "CustomerKey", hot_customers or [])
        .join(prod, "ProductKey")
        .join(store, "StoreKey")
        .join(emp, "EmployeeKey")
        .join(promo, "PromotionKey", "left")
    )
    keep = [c for c in extra_columns if c not in SALES_SUMMARY_COLUMNS]
    return line_margins(joined).select(*SALES_SUMMARY_COLUMNS, *keep)


def current_rows(dim: DataFrame) -> DataFrame:
    """The open version of each member of a versioned dimension."""
    return dim.where(F.col("IsCurrent"))


CUSTOMER_ANALYTICS_COLUMNS = [
    "CustomerID", "CustomerName", "CustomerType", "CustomerSegment", "City", "State", "Country", "Region",
    "TotalOrders", "TotalQuantity", "TotalSalesAmount", "TotalDiscountAmount", "AverageOrderValue",
    "LifetimeValue", "DaysSinceLastPurchase", "CustomerLifetimeDays", "RecencyScore", "FrequencyScore",
    "MonetaryScore", "RFMScore", "CustomerSegmentRFM", "FirstPurchaseDate", "LastPurchaseDate",
]


def customer_analytics(customers: DataFrame, activity: DataFrame, calendar: DataFrame, repair: bool = False) -> DataFrame:
    """Customers with activity, RFM segment and first and last purchase dates from the calendar."""
    first = calendar.select(F.col("DateKey").alias("FirstPurchaseDateKey"), F.col("FullDate").alias("FirstPurchaseDate"))
    last = calendar.select(F.col("DateKey").alias("LastPurchaseDateKey"), F.col("FullDate").alias("LastPurchaseDate"))
    j = (
        customers.join(activity, "CustomerKey")
        .join(first, "FirstPurchaseDateKey", "left")
        .join(last, "LastPurchaseDateKey", "left")
        .withColumn("CustomerSegmentRFM", segments.rfm_segment("RFMScore", repair))
    )
    return j.select(*CUSTOMER_ANALYTICS_COLUMNS)


INVENTORY_ANALYSIS_COLUMNS = [
    "ProductID", "ProductName", "Category", "SubCategory", "StoreName", "Region", "SnapshotDate",
    "QuantityOnHand", "QuantityOnOrder", "QuantityReserved", "QuantityAvailable", "UnitCost",
    "InventoryValue", "ReorderPoint", "SafetyStockLevel", "DaysOfSupply", "StockStatus",
]


def inventory_analysis(inventory: DataFrame, products: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every snapshot row with product and store attributes and a stock status."""
    prod = products.select("ProductKey", "ProductID", "ProductName", "Category", "SubCategory")
    store = stores.select("StoreKey", "StoreName", "Region")
    cal = calendar.select("DateKey")
    j = inventory.join(prod, "ProductKey").join(store, "StoreKey").join(cal, "DateKey")
    j = j.withColumn(
        "StockStatus", segments.stock_status("QuantityOnHand", "ReorderPoint", "SafetyStockLevel", "DaysOfSupply")
    )
    return j.select(*INVENTORY_ANALYSIS_COLUMNS)


def monthly_sales(fact: DataFrame, calendar: DataFrame, dim: DataFrame, dim_key: str, group_cols: list[str], aggs: list) -> DataFrame:
    """Fact lines joined to a dimension and the calendar, aggregated per dimension member and month."""
    cal = calendar.select("DateKey", "Year", "Quarter", "MonthName")
    j = fact.join(dim, dim_key).join(cal, "DateKey")
    return j.groupBy(*group_cols, "Year", "Quarter", "MonthName").agg(*aggs)


def product_performance(fact: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly orders, quantities, amounts, margin and quarterly sales rank per product.

    Lines are counted under their product key and only the totals meet the
    product's texts. Keys that share all texts, such as versions that differ in
    price, are one product here; their lines are counted together.
    """
    from pyspark.sql import Window

    texts, month = ["ProductID", "ProductName", "Category", "SubCategory", "Brand"], ["Year", "Quarter", "MonthName"]
    measures = [
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantitySold"),
        F.sum("SalesAmount").alias("TotalSalesAmount"),
        F.sum("CostAmount").alias("TotalCostAmount"),
        F.sum("GrossProfitAmount").alias("TotalGrossProfit"),
        F.sum("NetProfitAmount").alias("TotalNetProfit"),
        F.avg(F.col("UnitPrice").cast("double")).alias("AverageUnitPrice"),
    ]
    prod = products.select("ProductKey", *texts).withColumn("_keys", F.count(F.lit(1)).over(Window.partitionBy(*texts)))
    lines = fact.select(
        "ProductKey", "DateKey", "OrderID", "Quantity", "SalesAmount", "CostAmount", "GrossProfitAmount", "NetProfitAmount", "UnitPrice"
    ).join(calendar.select("DateKey", *month), "DateKey").drop("DateKey")
    # whole lines take less room in the shuffle than the sums of single lines
    totals = lines.repartition("ProductKey", *month).groupBy("ProductKey", *month).agg(*measures)
    columns = [*texts, *month, "TotalOrders", "TotalQuantitySold", "TotalSalesAmount", "TotalCostAmount", "TotalGrossProfit", "TotalNetProfit", "AverageUnitPrice"]
    agg = totals.join(prod.where("_keys = 1"), "ProductKey").select(*columns)
    shared = prod.where("_keys > 1")
    if not shared.isEmpty():
        agg = agg.unionByName(lines.join(shared, "ProductKey").groupBy(*texts, *month).agg(*measures).select(*columns))
    rank_window = Window.partitionBy("Year", "Quarter").orderBy(F.col("TotalSalesAmount").desc_nulls_last())
    return agg.withColumns(
        {
            "GrossProfitMarginPercent": segments.pct_of("TotalGrossProfit", "TotalSalesAmount"),
            "SalesRank": F.rank().over(rank_window),
        }
    )


def store_performance(fact: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly orders, distinct customers, quantities, amounts and margin per store."""
    store = stores.select("StoreKey", "StoreID", "StoreName", "StoreType", "City", "State", "Region")
    agg = monthly_sales(
        fact, calendar, store, "StoreKey",
        ["StoreID", "StoreName", "StoreType", "City", "State", "Region"],
        [
            F.count_distinct("OrderID").alias("TotalOrders"),
            F.count_distinct("CustomerKey").alias("UniqueCustomers"),
            F.sum("Quantity").cast("bigint").alias("TotalQuantitySold"),
            F.sum("SalesAmount").alias("TotalSalesAmount"),
            F.sum("GrossProfitAmount").alias("TotalGrossProfit"),
            F.sum("NetProfitAmount").alias("TotalNetProfit"),
            F.avg(F.col("SalesAmount").cast("double")).alias("AverageOrderValue"),
        ],
    )
    return agg.withColumn("GrossProfitMarginPercent", segments.pct_of("TotalGrossProfit", "TotalSalesAmount"))


WEB_GROUP = ["PageCategory", "DeviceType", "Browser", "ReferralSource"]


def web_session_grain(web: DataFrame) -> DataFrame:
    """Web fact rolled up to (DateKey, page category, device, browser, referrer, session).

    Every column of the summary is a sum or count over these rows, so the
    summary can be maintained from them incrementally.
    """
    def flag(c: str):
        return F.sum(F.col(c).cast("int"))

    return web.groupBy("DateKey", *WEB_GROUP, "SessionID").agg(
        F.sum("PageViews").cast("bigint").alias("PageViews"),
        F.sum("TimeOnPage").cast("bigint").alias("TimeOnPageSum"),
        F.count("TimeOnPage").alias("TimeOnPageCount"),
        F.coalesce(flag("BounceFlag"), F.lit(0)).cast("bigint").alias("Bounces"),
        F.coalesce(flag("ConversionFlag"), F.lit(0)).cast("bigint").alias("Conversions"),
        F.coalesce(flag("AddToCartFlag"), F.lit(0)).cast("bigint").alias("AddToCarts"),
        F.coalesce(flag("CheckoutFlag"), F.lit(0)).cast("bigint").alias("Checkouts"),
    )


WEB_SUMMARY_COLUMNS = [
    "EventDate", "Year", "MonthName", *WEB_GROUP, "TotalSessions", "TotalPageViews", "AverageTimeOnPage",
    "TotalBounces", "TotalConversions", "TotalAddToCarts", "TotalCheckouts", "BounceRate", "ConversionRate",
]


def web_summary_from_sessions(sessions: DataFrame, calendar: DataFrame) -> DataFrame:
    """The daily web summary from session-grain rows (see ``web_session_grain``)."""
    cal = calendar.select("DateKey", F.col("FullDate").alias("EventDate"), "Year", "MonthName")
    agg = sessions.join(cal, "DateKey").groupBy("EventDate", "Year", "MonthName", *WEB_GROUP).agg(
        F.count(F.lit(1)).alias("TotalSessions"),
        F.sum("PageViews").cast("bigint").alias("TotalPageViews"),
        F.sum("TimeOnPageSum").alias("_time_sum"),
        F.sum("TimeOnPageCount").alias("_time_count"),
        F.sum("Bounces").cast("bigint").alias("TotalBounces"),
        F.sum("Conversions").cast("bigint").alias("TotalConversions"),
        F.sum("AddToCarts").cast("bigint").alias("TotalAddToCarts"),
        F.sum("Checkouts").cast("bigint").alias("TotalCheckouts"),
    )
    sessions_d = F.col("TotalSessions").cast("double")
    return agg.withColumns(
        {
            "AverageTimeOnPage": F.when(F.col("_time_count") > 0, F.expr("_time_sum div _time_count")).cast("bigint"),
            "BounceRate": F.col("TotalBounces") / sessions_d * 100.0,
            "ConversionRate": F.col("TotalConversions") / sessions_d * 100.0,
        }
    ).select(*WEB_SUMMARY_COLUMNS)


def web_analytics_summary(web: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily sessions, page views, time on page, flag totals and rates per page category, device, browser, referrer."""
    return web_summary_from_sessions(web_session_grain(web), calendar)
