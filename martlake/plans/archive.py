"""Keep the active facts small: months past the retention period move to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.plans.model import AS_OF, Model, with_model
from martlake.session import run_folder
from martlake.sources.tiers import TieredFact

RETENTION_MONTHS = 24


def archive_facts(facts: list[TieredFact], run_date: dt.date, months: int = RETENTION_MONTHS) -> int:
    """Archive what is older than `months` whole months before the month of `run_date`; returns the number of rows moved."""
    first = run_date.year * 12 + run_date.month - 1 - months
    return sum(fact.archive(dt.date(first // 12, first % 12 + 1, 1)) for fact in facts)


def tier_totals(fact: TieredFact, name: str, measure: str) -> DataFrame:
    """Rows and the sum of `measure` for each tier and month of a fact that holds rows."""
    return fact.read().groupBy(F.lit(name).alias("fact_table"), "tier", F.to_date(F.concat("MonthKey", F.lit("01")), "yyyyMMdd").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(measure).cast("decimal(28,2)").alias("control_total")
    )


def archive_old_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load the three facts, archive their old months, and sum up both tiers."""
    m, out = Model(spark, root), run_folder(spark, "archive_old_facts")
    totals = None
    for name, rows, measure in (
        ("FactSales", m.fact_sales, "SalesAmount"), ("FactInventory", m.inventory, "InventoryValue"), ("FactWebAnalytics", m.web, "PageViews"),
    ):
        fact = TieredFact(spark, f"{out}/{name}")
        fact.load(rows)
        archive_facts([fact], AS_OF)
        if fact.read() is not None:
            one = tier_totals(fact, name, measure)
            totals = one if totals is None else totals.union(one)
    empty = "fact_table string, tier string, month date, row_count long, control_total decimal(28,2)"
    return spark.createDataFrame([], empty) if totals is None else totals


def _archive_sql() -> str:
    from martlake.plans.layers import BUILD_FACT_INVENTORY_SQL, BUILD_FACT_WEB_ANALYTICS_SQL

    facts = {"FactSales": ("fact", "SalesAmount"), "FactInventory": ("inventory", "InventoryValue"), "FactWebAnalytics": ("web", "PageViews")}
    parts = [
        f"SELECT '{name}' AS fact_table, CASE WHEN DateKey < 20240101 THEN 'archive' ELSE 'active' END AS tier, "
        f"make_date(DateKey // 10000, DateKey // 100 % 100, 1) AS month, count(*) AS row_count, CAST(sum({measure}) AS DECIMAL(28,2)) AS control_total "
        f"FROM {table} GROUP BY ALL"
        for name, (table, measure) in facts.items()
    ]
    return with_model(f", inventory AS ({BUILD_FACT_INVENTORY_SQL.strip()}), web AS ({BUILD_FACT_WEB_ANALYTICS_SQL.strip()})\n" + "\nUNION ALL ".join(parts))


ARCHIVE_OLD_FACTS_SQL = _archive_sql()
