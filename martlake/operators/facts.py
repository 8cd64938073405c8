"""Fact rows: projection from silver, insert rules, quarantine and idempotent appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions import dates

MONEY = "decimal(18,2)"

FACT_SALES_COLUMNS = [
    "OrderID", "OrderLineNumber", "DateKey", "CustomerKey", "ProductKey", "StoreKey", "EmployeeKey",
    "PromotionKey", "Quantity", "UnitPrice", "UnitCost", "DiscountAmount", "TaxAmount", "SalesAmount",
    "CostAmount", "GrossProfitAmount", "NetProfitAmount", "OrderDate", "ShipDate", "PaymentMethod",
    "ShippingMethod",
]

# Insert rules of the sales fact: required columns in table order, then the
# declared maximum lengths of its strings.
FACT_SALES_REQUIRED = [
    "OrderID", "OrderLineNumber", "DateKey", "CustomerKey", "ProductKey", "StoreKey", "EmployeeKey",
    "Quantity", "UnitPrice", "UnitCost", "SalesAmount", "CostAmount", "GrossProfitAmount",
    "NetProfitAmount", "OrderDate",
]
FACT_SALES_MAX_LENGTH = {"OrderID": 50, "PaymentMethod": 50, "ShippingMethod": 50}


def build_fact_sales(silver: DataFrame) -> DataFrame:
    """Project silver sales into fact columns; gross and net profit are both net revenue minus cost."""
    return silver.select(
        "OrderID",
        "OrderLineNumber",
        dates.date_key("OrderDate").alias("DateKey"),
        "CustomerKey", "ProductKey", "StoreKey", "EmployeeKey", "PromotionKey", "Quantity",
        "UnitPrice", "UnitCost", "DiscountAmount", "TaxAmount",
        F.col("net_revenue").cast(MONEY).alias("SalesAmount"),
        F.col("total_cost").cast(MONEY).alias("CostAmount"),
        F.col("gross_profit").cast(MONEY).alias("GrossProfitAmount"),
        F.col("gross_profit").cast(MONEY).alias("NetProfitAmount"),
        "OrderDate", "ShipDate", "PaymentMethod", "ShippingMethod",
    )


def reject_reason(required: list[str], max_length: dict[str, int]) -> Column:
    """The first broken insert rule as '<column> is NULL' or '<column> too long'; NULL when none."""
    rules = [(F.col(c).isNull(), f"{c} is NULL") for c in required]
    rules += [(F.length(F.col(c)) > n, f"{c} too long") for c, n in max_length.items()]
    first_test, first_reason = rules[0]
    expr = F.when(first_test, first_reason)
    return reduce(lambda acc, r: acc.when(r[0], r[1]), rules[1:], expr)


def split_by_rules(df: DataFrame, required: list[str], max_length: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reject_reason``) under the insert rules."""
    tagged = df.withColumn("reject_reason", reject_reason(required, max_length))
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def conform_fact_sales(fact_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split projected sales into loadable lines (defaults filled) and quarantined lines."""
    valid, rejected = split_by_rules(fact_rows, FACT_SALES_REQUIRED, FACT_SALES_MAX_LENGTH)
    return valid.select(*FACT_SALES_COLUMNS), rejected


def fact_lines(silver: DataFrame) -> DataFrame:
    """The loadable sales fact lines of a silver sales table."""
    valid, _ = conform_fact_sales(build_fact_sales(silver))
    return valid


def recompute_fact_amounts(fact: DataFrame) -> DataFrame:
    """Rederive the four amounts; net profit also subtracts tax (NULL tax gives NULL)."""
    sales = (F.col("Quantity") * F.col("UnitPrice") - F.col("DiscountAmount")).cast(MONEY)
    cost = (F.col("Quantity") * F.col("UnitCost")).cast(MONEY)
    return fact.withColumns({"SalesAmount": sales, "CostAmount": cost}).withColumn(
        "GrossProfitAmount", (F.col("SalesAmount") - F.col("CostAmount")).cast(MONEY)
    ).withColumn("NetProfitAmount", (F.col("GrossProfitAmount") - F.col("TaxAmount")).cast(MONEY))


def line_margins(fact: DataFrame) -> DataFrame:
    """Gross and net profit as a percent of SalesAmount when it is positive, else 0."""
    s = F.col("SalesAmount")
    return fact.withColumns(
        {
            "GrossProfitMarginPercent": F.when(s > 0, F.col("GrossProfitAmount").cast("double") / s.cast("double") * 100.0).otherwise(0.0),
            "NetProfitMarginPercent": F.when(s > 0, F.col("NetProfitAmount").cast("double") / s.cast("double") * 100.0).otherwise(0.0),
        }
    )


def append_new_lines(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The lines of ``batch`` whose key is not in ``existing``; appending them makes reruns harmless."""
    return batch.join(existing.select(*keys).distinct(), keys, "left_anti")


# --- month partitions ------------------------------------------------------------

# Monthly range partitions of the facts: first days 2023-01 .. 2025-12.
PARTITION_FIRST_MONTH = (2023, 1)
PARTITION_BOUNDARIES = 36


def partition_number(date_key_col: Column | str) -> Column:
    """Range partition of a yyyyMMdd key: 1 before the first boundary, k for month k-1, 37 from the last."""
    k = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    y0, m0 = PARTITION_FIRST_MONTH
    month_index = (F.floor(k / 10000) - y0) * 12 + (F.floor(k / 100) % 100 - m0)
    return (F.least(F.greatest(month_index + 2, F.lit(1)), F.lit(PARTITION_BOUNDARIES + 1))).cast("int")


# --- inventory and web facts -----------------------------------------------------

FACT_INVENTORY_COLUMNS = [
    "DateKey", "SnapshotDate", "ProductKey", "StoreKey", "QuantityOnHand", "QuantityOnOrder",
    "QuantityReserved", "QuantityAvailable", "ReorderPoint", "SafetyStockLevel", "DaysOfSupply",
    "UnitCost", "InventoryValue",
]


def build_fact_inventory(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(inventory fact rows, quarantined rows without a unit cost) from stock snapshots.

    Exact repeats collapse to one; differing rows with the same grain all stay.
    """
    distinct_rows = snapshots.dropDuplicates()
    valid, rejected = split_by_rules(distinct_rows, ["UnitCost"], {})
    fact = valid.withColumns(
        {
            "DateKey": dates.date_key("SnapshotDate"),
            "QuantityAvailable": (F.col("QuantityOnHand") - F.col("QuantityReserved")).cast("int"),
            "InventoryValue": (F.col("QuantityOnHand") * F.col("UnitCost")).cast(MONEY),
        }
    ).select(*FACT_INVENTORY_COLUMNS)
    return fact, rejected


FACT_WEB_COLUMNS = [
    "EventID", "DateKey", "EventTimestamp", "SessionID", "CustomerKey", "ProductKey", "PageURL",
    "PageCategory", "DeviceType", "Browser", "OperatingSystem", "ReferralSource", "PageViews",
    "TimeOnPage", "BounceFlag", "ConversionFlag", "AddToCartFlag", "CheckoutFlag",
]
FACT_WEB_MAX_LENGTH = {"SessionID": 100, "PageURL": 500}


def event_version_order(columns: list[str]) -> list[Column]:
    """First delivery first: earliest ArrivalTimestamp, then every other column ascending (a total order)."""
    rest = [c for c in columns if c not in ("EventID", "ArrivalTimestamp") and not c.startswith("_")]
    return [F.col("ArrivalTimestamp").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]]


def build_fact_web_analytics(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(web fact rows, quarantined over-long events): one row per EventID, keyed by event date.

    A redelivered event keeps its first delivery; ArrivalTimestamp is dropped.
    """
    from martlake.operators.cleansing import dedupe_by_key

    order = event_version_order(events.columns) if "ArrivalTimestamp" in events.columns else [
        F.col(c).asc_nulls_first() for c in events.columns if c != "EventID"
    ]
    one_per_event = dedupe_by_key(events, ["EventID"], order).drop("ArrivalTimestamp")
    valid, rejected = split_by_rules(one_per_event, [], FACT_WEB_MAX_LENGTH)
    fact = valid.withColumn("DateKey", dates.date_key(F.to_date("EventTimestamp"))).select(*FACT_WEB_COLUMNS)
    return fact, rejected
