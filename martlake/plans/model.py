"""The warehouse model over one folder of raw feeds.

``Model`` wires the raw tables of a feed folder through silver into the fact
lines and the view dimensions that the reports share. Everything is lazy; a
report only pays for the tables its plan touches, and Catalyst prunes the
columns it does not read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import text
from martlake.operators import activity, calendar, cleansing, facts
from martlake.sources.readers import read_table

# Business clock of the nightly run: data through 2025-12-31, the run date and
# its timestamp, and the calendar the reports cover.
AS_OF = dt.date(2026, 1, 1)
RUN_TS = dt.datetime(2026, 1, 2, 0, 0, 0)
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


@dataclass
class Model:
    """Raw feeds of ``root`` and the layers and view dimensions built from them."""

    spark: SparkSession
    root: str
    as_of: dt.date = AS_OF
    run_ts: dt.datetime = RUN_TS
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    split_hot_customers: bool = False
    _tables: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    # --- silver ------------------------------------------------------------------
    @cached_property
    def silver_sales(self) -> DataFrame:
        return cleansing.silver_sales(self.table("order_lines"))

    @cached_property
    def silver_customers(self) -> DataFrame:
        return cleansing.silver_customers(self.table("customer_rows"), self.run_ts.date())

    @cached_property
    def silver_products(self) -> DataFrame:
        return cleansing.silver_products(self.table("product_docs"))

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return activity.silver_customer_metrics(self.silver_sales, self.as_of)

    # --- gold --------------------------------------------------------------------
    @cached_property
    def fact_sales(self) -> DataFrame:
        """The loadable sales fact lines."""
        return facts.fact_lines(self.silver_sales)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.date_dimension(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def customers(self) -> DataFrame:
        """Silver customers keyed by the digits of CustomerID, with their threshold segment."""
        seg = self.customer_metrics.select("CustomerKey", F.col("customer_segment").alias("CustomerSegment"))
        keyed = self.silver_customers.withColumn("CustomerKey", text.key_digits("CustomerID"))
        return keyed.join(seg, "CustomerKey", "left")

    @cached_property
    def products(self) -> DataFrame:
        """Silver products keyed by the digits of ProductID."""
        return self.silver_products.withColumn("ProductKey", text.key_digits("ProductID"))

    @property
    def stores(self) -> DataFrame:
        return self.table("store_master")

    @property
    def employees(self) -> DataFrame:
        return self.table("staff_master")

    @property
    def promotions(self) -> DataFrame:
        return self.table("promo_master")

    @cached_property
    def inventory(self) -> DataFrame:
        fact, _ = facts.build_fact_inventory(self.table("stock_snapshots"))
        return fact

    @cached_property
    def web(self) -> DataFrame:
        fact, _ = facts.build_fact_web_analytics(self.table("web_events"))
        return fact

    def sales_summary(self, extra_columns: list[str] | None = None) -> DataFrame:
        from martlake.operators.views import sales_summary

        hot = None
        if self.split_hot_customers:
            from martlake.operators.skew import hot_keys

            hot = hot_keys(self.fact_sales, "CustomerKey")
        return sales_summary(
            self.fact_sales, self.calendar, self.customers, self.products, self.stores,
            self.employees, self.promotions, extra_columns, hot,
        )

    def calendar_months(self) -> list[tuple[int, int]]:
        """(year, month) of every month the calendar covers, from its bounds."""
        out, y, mo = [], self.calendar_start.year, self.calendar_start.month
        while (y, mo) <= (self.calendar_end.year, self.calendar_end.month):
            out.append((y, mo))
            y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
        return out

    def lifetime_activity(self) -> DataFrame:
        """Activity metrics over all fact lines as of the run."""
        return activity.customer_activity(self.fact_sales, None, None, self.as_of)


# Reference SQL (DuckDB) for the model's layers, over the raw tables as views
# named like the tables. Reports append their own SELECT to these CTEs.
TITLE_WORDS_SQL = "array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"


def _title(x: str) -> str:
    return TITLE_WORDS_SQL.format(x=x)



def silver_customers_cte(name: str = "silver_customers", where: str = "true") -> str:
    """Reference SQL CTE: customers of ``customer_rows`` matching ``where``, deduplicated and cleaned."""
    return f"""{name} AS (
  SELECT CustomerID, trim(CustomerName) AS CustomerName, CustomerType,
    lower(trim(Email)) AS Email, regexp_replace(Phone, '[^0-9]', '', 'g') AS Phone,
    {_title("trim(City)")} AS City,
    upper(trim(State)) AS State, upper(trim(Country)) AS Country,
    {_title("trim(Region)")} AS Region, file_date
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT * REPLACE (trim(CustomerID) AS CustomerID),
        row_number() OVER (PARTITION BY trim(CustomerID)
          ORDER BY file_date DESC NULLS LAST, CustomerName ASC NULLS FIRST, CustomerType ASC NULLS FIRST,
                   Email ASC NULLS FIRST, Phone ASC NULLS FIRST, City ASC NULLS FIRST, State ASC NULLS FIRST,
                   Country ASC NULLS FIRST, Region ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
      FROM customer_rows WHERE {where}) WHERE rn = 1)
)"""


SILVER_CUSTOMERS_CTE = silver_customers_cte()


MODEL_CTES_SQL = f"""
silver_sales_base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY OrderID, OrderLineNumber
      ORDER BY ModifiedDate DESC NULLS LAST, Quantity DESC NULLS LAST, CustomerKey ASC NULLS FIRST,
               ProductKey ASC NULLS FIRST, StoreKey ASC NULLS FIRST, EmployeeKey ASC NULLS FIRST,
               PromotionKey ASC NULLS FIRST, UnitPrice ASC NULLS FIRST, UnitCost ASC NULLS FIRST,
               DiscountAmount ASC NULLS FIRST, TaxAmount ASC NULLS FIRST, OrderDate ASC NULLS FIRST,
               ShipDate ASC NULLS FIRST, PaymentMethod ASC NULLS FIRST, ShippingMethod ASC NULLS FIRST) AS rn
    FROM order_lines) WHERE rn = 1
),
silver_sales AS (
  SELECT *,
    CAST(gross_revenue - DiscountAmount AS DECIMAL(18,2)) AS net_revenue
  FROM (SELECT *,
          CAST(year(OrderDate) AS INTEGER) AS order_year,
          CAST(month(OrderDate) AS INTEGER) AS order_month,
          CAST(quarter(OrderDate) AS INTEGER) AS order_quarter,
          CAST(dayofweek(OrderDate) + 1 AS INTEGER) AS order_day_of_week,
          dayname(OrderDate) AS order_day_name,
          CAST(Quantity * UnitPrice AS DECIMAL(18,2)) AS gross_revenue,
          CAST(Quantity * UnitCost AS DECIMAL(18,2)) AS total_cost
        FROM silver_sales_base)
),
fact_projected AS (
  SELECT OrderID, OrderLineNumber,
    CAST(year(OrderDate) * 10000 + month(OrderDate) * 100 + day(OrderDate) AS INTEGER) AS DateKey,
    CustomerKey, ProductKey, StoreKey, EmployeeKey, PromotionKey, Quantity, UnitPrice, UnitCost,
    DiscountAmount, TaxAmount,
    net_revenue AS SalesAmount, total_cost AS CostAmount,
    CAST(net_revenue - total_cost AS DECIMAL(18,2)) AS GrossProfitAmount,
    CAST(net_revenue - total_cost AS DECIMAL(18,2)) AS NetProfitAmount,
    OrderDate, ShipDate, PaymentMethod, ShippingMethod
  FROM silver_sales
),
fact AS (
  SELECT * FROM fact_projected
  WHERE OrderID IS NOT NULL AND OrderLineNumber IS NOT NULL AND DateKey IS NOT NULL
    AND CustomerKey IS NOT NULL AND ProductKey IS NOT NULL AND StoreKey IS NOT NULL
    AND EmployeeKey IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
    AND UnitCost IS NOT NULL AND SalesAmount IS NOT NULL AND CostAmount IS NOT NULL
    AND GrossProfitAmount IS NOT NULL AND NetProfitAmount IS NOT NULL AND OrderDate IS NOT NULL
    AND coalesce(length(OrderID) <= 50, true) AND coalesce(length(PaymentMethod) <= 50, true)
    AND coalesce(length(ShippingMethod) <= 50, true)
),
calendar AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey,
    d AS FullDate, CAST(year(d) AS INTEGER) AS Year, CAST(quarter(d) AS INTEGER) AS Quarter,
    monthname(d) AS MonthName, CAST(month(d) AS INTEGER) AS MonthOfYear,
    CAST(floor((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) / 7) + 1 AS INTEGER) AS WeekOfYear
  FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(g))
),
{SILVER_CUSTOMERS_CTE},
customer_metrics AS (
  SELECT CustomerKey, count(*) AS total_orders, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue,
    date_diff('day', max(OrderDate), DATE '2026-01-01') AS days_since_last_order
  FROM silver_sales GROUP BY CustomerKey
),
customer_segments AS (
  SELECT CustomerKey, CASE
    WHEN days_since_last_order < 90 AND total_orders >= 10 AND total_revenue > 5000 THEN 'Champion'
    WHEN days_since_last_order < 90 AND total_orders >= 5 THEN 'Loyal'
    WHEN days_since_last_order < 180 AND total_revenue > 2000 THEN 'Potential Loyalist'
    WHEN days_since_last_order < 90 AND total_orders < 5 THEN 'Recent'
    WHEN days_since_last_order >= 180 AND days_since_last_order < 365 THEN 'At Risk'
    WHEN days_since_last_order >= 365 THEN 'Lost'
    ELSE 'New' END AS CustomerSegment
  FROM customer_metrics
),
customers AS (
  SELECT c.*, s.CustomerSegment
  FROM (SELECT *, TRY_CAST(regexp_replace(CustomerID, '[^0-9]', '', 'g') AS BIGINT) AS CustomerKey
        FROM silver_customers) c
  LEFT JOIN customer_segments s USING (CustomerKey)
),
products AS (
  SELECT ProductID, trim(ProductName) AS ProductName,
    {_title("trim(Category)")} AS Category, {_title("trim(SubCategory)")} AS SubCategory,
    {_title("trim(Brand)")} AS Brand, UnitPrice, StandardCost, ListPrice, exported_at,
    TRY_CAST(regexp_replace(ProductID, '[^0-9]', '', 'g') AS BIGINT) AS ProductKey
  FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY exported_at DESC NULLS LAST, source_file DESC) AS rn
    FROM product_docs) WHERE rn = 1)
),
sales_summary AS (
  SELECT cal.FullDate AS SalesDate, cal.Year, cal.Quarter, cal.MonthName, cal.WeekOfYear, cal.MonthOfYear,
    c.CustomerName, c.CustomerType, c.CustomerSegment, c.Region AS CustomerRegion,
    p.ProductName, p.Category AS ProductCategory, p.SubCategory AS ProductSubCategory, p.Brand,
    s.StoreName, s.StoreType, s.Region AS StoreRegion,
    e.FullName AS EmployeeName, e.Department AS EmployeeDepartment,
    pr.PromotionName, pr.PromotionType,
    f.OrderID, f.OrderLineNumber, f.Quantity, f.UnitPrice, f.SalesAmount, f.DiscountAmount, f.TaxAmount,
    f.CostAmount, f.GrossProfitAmount, f.NetProfitAmount,
    CASE WHEN f.SalesAmount > 0 THEN CAST(f.GrossProfitAmount AS DOUBLE) / CAST(f.SalesAmount AS DOUBLE) * 100 ELSE 0 END AS GrossProfitMarginPercent,
    CASE WHEN f.SalesAmount > 0 THEN CAST(f.NetProfitAmount AS DOUBLE) / CAST(f.SalesAmount AS DOUBLE) * 100 ELSE 0 END AS NetProfitMarginPercent
  FROM fact f
  JOIN calendar cal ON f.DateKey = cal.DateKey
  JOIN customers c ON f.CustomerKey = c.CustomerKey
  JOIN products p ON f.ProductKey = p.ProductKey
  JOIN store_master s ON f.StoreKey = s.StoreKey
  JOIN staff_master e ON f.EmployeeKey = e.EmployeeKey
  LEFT JOIN promo_master pr ON f.PromotionKey = pr.PromotionKey
)
"""


# Version order of a web event: first delivery, then every other column.
EVENT_ORDER_SQL = (
    "ArrivalTimestamp ASC NULLS LAST, EventTimestamp ASC NULLS FIRST, SessionID ASC NULLS FIRST, "
    "CustomerKey ASC NULLS FIRST, ProductKey ASC NULLS FIRST, PageURL ASC NULLS FIRST, PageCategory ASC NULLS FIRST, "
    "DeviceType ASC NULLS FIRST, Browser ASC NULLS FIRST, OperatingSystem ASC NULLS FIRST, ReferralSource ASC NULLS FIRST, "
    "TimeOnPage ASC NULLS FIRST, PageViews ASC NULLS FIRST, BounceFlag ASC NULLS FIRST, ConversionFlag ASC NULLS FIRST, "
    "AddToCartFlag ASC NULLS FIRST, CheckoutFlag ASC NULLS FIRST"
)


def with_model(select_sql: str) -> str:
    """A complete reference query: the model CTEs followed by ``select_sql``."""
    return f"WITH {MODEL_CTES_SQL.strip()}\n{select_sql.strip()}\n"


@dataclass
class WarehouseModel(Model):
    """The model over a warehouse the nightly load has written: silver, the sales fact and the
    dimensions are read from their tables instead of being rebuilt from the raw feeds.

    ``root`` still names the raw feeds for the tables the nightly load does not
    build (stock snapshots, web events). Month filters on the fact prune its
    monthly folders.
    """

    warehouse: str = ""

    def _read(self, rel: str) -> DataFrame:
        from martlake.sources.writers import read_silver

        return read_silver(self.spark, f"{self.warehouse.rstrip('/')}/{rel}")

    @cached_property
    def silver_sales(self) -> DataFrame:
        return self._read("silver/sales")

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._read("silver/customers")

    @cached_property
    def silver_products(self) -> DataFrame:
        return self._read("silver/products")

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return self._read("silver/customer_metrics")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._read("fact/sales").select(*facts.FACT_SALES_COLUMNS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read("dim/date")

    @property
    def stores(self) -> DataFrame:
        return self._read("dim/store")

    @property
    def employees(self) -> DataFrame:
        return self._read("dim/employee")

    @property
    def promotions(self) -> DataFrame:
        return self._read("dim/promotion")
