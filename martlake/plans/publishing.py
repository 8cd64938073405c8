"""Copies of customers, sales and web events for analysts, who can join them but not tell who is who."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import masking, text
from martlake.operators.facts import FACT_SALES_COLUMNS, FACT_WEB_COLUMNS
from martlake.plans.model import Model
from martlake.session import run_folder
from martlake.sources import writers

TOKEN = "CustomerToken"


def publish_masked(model: Model, folder: str, secret: str) -> dict[str, str]:
    """Write masked `customers`, `sales` and `web` under `folder`; returns their paths.

    A token takes the place of the customer in all three. Customers keep only their type, region and
    masked contacts. Sales and web events keep all else; events of unknown visitors have no token.
    """
    token = masking.keyed_token(model.spark, F.col("CustomerKey"), secret).alias(TOKEN)
    customers = model.silver_customers.withColumn("CustomerKey", text.key_digits("CustomerID")).select(
        token, "CustomerType", "Region",
        F.when(F.col("email_valid"), masking.masked_email(F.col("Email"))).alias("EmailMasked"),
        F.when(F.col("phone_valid"), masking.masked_phone(F.col("Phone"))).alias("PhoneMasked"),
    )
    sales = model.fact_sales.select(token, *(c for c in FACT_SALES_COLUMNS if c != "CustomerKey"))
    web = model.web.select(token, *(c for c in FACT_WEB_COLUMNS if c != "CustomerKey"))
    return {name: writers.write_table(df, f"{folder}/{name}") for name, df in (("customers", customers), ("sales", sales), ("web", web))}


def customers_in_copies(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row for each customer that occurs in any masked copy, with their lines, sales and web events."""
    none = F.lit(None).cast("string")
    about = ["CustomerType", "Region", "EmailMasked", "PhoneMasked"]
    nobody = [none.alias(c) for c in about]
    count = lambda a, b: [F.lit(a).alias("lines"), F.lit(b).alias("events")]
    nothing = F.lit(0).cast("decimal(18,2)").alias("sales")
    rows = (
        spark.read.parquet(paths["customers"]).select(TOKEN, *about, *count(0, 0), nothing)
        .union(spark.read.parquet(paths["sales"]).select(TOKEN, *nobody, *count(1, 0), F.col("SalesAmount")))
        .union(spark.read.parquet(paths["web"]).where(F.col(TOKEN).isNotNull()).select(TOKEN, *nobody, *count(0, 1), nothing))
    )
    return rows.groupBy(TOKEN).agg(
        *(F.max(c).alias(c) for c in about), F.sum("lines").alias("SalesLines"),
        F.sum("sales").cast("decimal(28,2)").alias("TotalSales"), F.sum("events").alias("WebEvents"),
    )


def publish_masked_data(spark: SparkSession, root: str, secret: str = "test-secret") -> DataFrame:
    """Publish the masked copies and sum up what they tell about each customer.

    The default secret is for trying this out only: whoever knows the secret can tell the customers.
    """
    return customers_in_copies(spark, publish_masked(Model(spark, root), run_folder(spark, "publish_masked_data"), secret))
