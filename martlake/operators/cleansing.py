"""Bronze to silver: deduplication, standardization, validation and enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import dates, segments, text


def dedupe_by_key(df: DataFrame, keys: list[str | Column], order_by: list[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by``, which must be a total order.

    Written as ``row_number() == 1`` so Spark plans a partial group limit before
    the shuffle, dropping most duplicates map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# --- customers -------------------------------------------------------------------


def dedupe_customers(rows: DataFrame) -> DataFrame:
    """One row per trimmed CustomerID: the one from the latest file."""
    keyed = rows.withColumn("CustomerID", F.trim("CustomerID"))
    tie_break = [F.col(c).asc_nulls_first() for c in rows.columns if c not in ("CustomerID", "file_date")]
    return dedupe_by_key(keyed, ["CustomerID"], [F.col("file_date").desc_nulls_last(), *tie_break])


def standardize_customers(df: DataFrame) -> DataFrame:
    """Trim names; lower-case e-mail; digits-only phone; title-case city and region; upper-case state and country."""
    return df.withColumns(
        {
            "CustomerName": F.trim("CustomerName"),
            "Email": F.lower(F.trim("Email")),
            "Phone": text.digits_only("Phone"),
            "City": text.title_words(F.trim("City")),
            "Region": text.title_words(F.trim("Region")),
            "State": F.upper(F.trim("State")),
            "Country": F.upper(F.trim("Country")),
        }
    )


def validate_contacts(df: DataFrame) -> DataFrame:
    """``email_valid`` by the e-mail rule, ``phone_valid`` for 10 or more digits, and a 0/50/100 score."""
    return df.withColumns(
        {
            "email_valid": text.is_valid_email("Email"),
            "phone_valid": F.coalesce(F.length("Phone") >= 10, F.lit(False)),
        }
    ).withColumn(
        "data_quality_score",
        (F.col("email_valid").cast("int") + F.col("phone_valid").cast("int")) * 50,
    )


SILVER_CUSTOMER_COLUMNS = [
    "CustomerID", "CustomerName", "CustomerType", "Email", "Phone", "City", "State",
    "Country", "Region", "file_date", "email_valid", "phone_valid", "data_quality_score",
    "transformation_date",
]


def silver_customers(rows: DataFrame, transformed_on: dt.date) -> DataFrame:
    """Deduplicated, standardized and validated customers."""
    df = validate_contacts(standardize_customers(dedupe_customers(rows)))
    return df.withColumn("transformation_date", F.lit(transformed_on)).select(*SILVER_CUSTOMER_COLUMNS)


# --- products --------------------------------------------------------------------


def dedupe_products(docs: DataFrame) -> DataFrame:
    """One document per ProductID: the latest export (ties are exact copies)."""
    return dedupe_by_key(docs, ["ProductID"], [F.col("exported_at").desc_nulls_last(), F.col("source_file").desc()])


def standardize_products(df: DataFrame) -> DataFrame:
    """Trim the name; trim and title-case category, subcategory and brand."""
    return df.withColumns(
        {
            "ProductName": F.trim("ProductName"),
            "Category": text.title_words(F.trim("Category")),
            "SubCategory": text.title_words(F.trim("SubCategory")),
            "Brand": text.title_words(F.trim("Brand")),
        }
    )


def product_margin(df: DataFrame) -> DataFrame:
    """``profit_margin`` = (price - cost) / price x 100 when price > 0, else 0."""
    price, cost = F.col("UnitPrice"), F.col("StandardCost")
    return df.withColumn(
        "profit_margin",
        F.when(price > 0, (price - cost) / price * 100.0).otherwise(F.lit(0.0)),
    )


def price_category(df: DataFrame) -> DataFrame:
    """``price_category`` band of UnitPrice."""
    return df.withColumn("price_category", segments.price_band("UnitPrice"))


SILVER_PRODUCT_COLUMNS = [
    "ProductID", "ProductName", "ProductDescription", "Category", "SubCategory", "Brand", "SKU",
    "UnitPrice", "StandardCost", "ListPrice", "exported_at", "profit_margin", "price_category",
]


def silver_products(docs: DataFrame) -> DataFrame:
    """Deduplicated, standardized products with margin and price band."""
    return price_category(product_margin(standardize_products(dedupe_products(docs)))).select(
        *SILVER_PRODUCT_COLUMNS
    )


# --- sales -----------------------------------------------------------------------


SALES_KEY = ["OrderID", "OrderLineNumber"]


def sales_version_order(columns: list[str]) -> list[Column]:
    """Winner first: latest ModifiedDate (NULL oldest), higher Quantity, then every other column ascending.

    The trailing columns make the order total, so two differing versions of a
    line never tie and the survivor does not depend on partitioning.
    """
    rest = [c for c in columns if c not in (*SALES_KEY, "ModifiedDate", "Quantity") and not c.startswith("_")]
    return [
        F.col("ModifiedDate").desc_nulls_last(),
        F.col("Quantity").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in rest],
    ]


def dedupe_sales(lines: DataFrame) -> DataFrame:
    """One line per (OrderID, OrderLineNumber): latest ModifiedDate (NULL oldest), then higher Quantity."""
    return dedupe_by_key(lines, SALES_KEY, sales_version_order(lines.columns))


def sales_date_parts(df: DataFrame, date_col: str = "OrderDate") -> DataFrame:
    """Year, month, quarter, day of week (Sunday 1) and day name of the order date."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "order_year": F.year(d),
            "order_month": F.month(d),
            "order_quarter": F.quarter(d),
            "order_day_of_week": F.dayofweek(d),
            "order_day_name": dates.day_name(d),
        }
    )


def sales_measures(df: DataFrame) -> DataFrame:
    """Gross and net revenue, total cost, gross profit and margin percent, in exact decimals."""
    money = "decimal(18,2)"
    gross = (F.col("Quantity") * F.col("UnitPrice")).cast(money)
    net = (gross - F.col("DiscountAmount")).cast(money)
    cost = (F.col("Quantity") * F.col("UnitCost")).cast(money)
    return (
        df.withColumns({"gross_revenue": gross, "net_revenue": net, "total_cost": cost})
        .withColumn("gross_profit", (F.col("net_revenue") - F.col("total_cost")).cast(money))
        .withColumn("profit_margin_pct", segments.pct_of("gross_profit", "net_revenue"))
    )


def sales_flags(df: DataFrame) -> DataFrame:
    """Weekend, high value (net revenue over 1000) and discounted flags; NULL gives false."""
    return df.withColumns(
        {
            "is_weekend": F.col("order_day_of_week").isin(1, 7),
            "is_high_value": F.coalesce(F.col("net_revenue") > 1000, F.lit(False)),
            "has_discount": F.coalesce(F.col("DiscountAmount") > 0, F.lit(False)),
        }
    )


def silver_sales(lines: DataFrame) -> DataFrame:
    """Deduplicated order lines with date parts, revenue, cost, profit and flags."""
    return sales_flags(sales_measures(sales_date_parts(dedupe_sales(lines))))
