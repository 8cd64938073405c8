"""Warehouse jobs: create the star schema, refresh statistics, and the full nightly load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates, text
from martlake.operators import activity, calendar, cleansing, facts, quality
from martlake.operators.scd import scd2_apply
from martlake.plans import history, layers
from martlake.plans.model import AS_OF, CALENDAR_END, CALENDAR_START, RUN_TS, Model
from martlake.session import run_folder
from martlake.sources import warehouse, writers
from martlake.sources.readers import add_audit_columns, file_path, read_table


def _conformed(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df`` in the column order and types of a catalog table; columns it lacks get the table's defaults."""
    cols = []
    for field in table.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in ("CreatedDate", "ModifiedDate"):
            cols.append(dates.wall_clock(RUN_TS).cast(field.dataType).alias(field.name))
        elif field.name == "IsCurrent":
            cols.append(F.lit(True).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespaces and the ten star-schema tables, then bulk-load the calendar, the master dimensions
    and the sales fact from the feeds of ``root``; returns the catalog listing with each table's row count."""
    from martlake.operators.ranking import assign_surrogate_keys

    out = run_folder(spark, "create_warehouse")
    listing = warehouse.create_warehouse(spark, f"{out}/warehouse")
    m = Model(spark, root)
    loads = {
        "dim.DimDate": m.calendar,
        "dim.DimStore": m.stores.withColumn("EffectiveDate", F.col("OpenDate")),
        "dim.DimEmployee": m.employees.withColumn("EffectiveDate", F.col("HireDate")),
        "dim.DimPromotion": m.promotions,
        "fact.FactSales": assign_surrogate_keys(
            m.fact_sales.withColumn("MonthKey", (F.col("DateKey") / 100).cast("int")), "SalesKey", 0,
            [F.col("OrderID").asc(), F.col("OrderLineNumber").asc()],
        ),
    }
    counts = []
    for table, df in loads.items():
        n = warehouse.load_table(_conformed(df, spark.table(table)), table, f"{out}/staging/{table}")
        counts.append((table.split(".")[0], table.split(".")[1], n))
    loaded = spark.createDataFrame(counts, "namespace string, table_name string, row_count long")
    return listing.join(loaded, ["namespace", "table_name"], "left").withColumn(
        "row_count", F.coalesce("row_count", F.lit(0).cast("long"))
    )


def refresh_table_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Store the sales fact as a catalog table, refresh its statistics and return its column profile."""
    out = run_folder(spark, "refresh_table_statistics")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fact LOCATION '{out}/warehouse/fact'")
    fact = Model(spark, root).fact_sales
    table = writers.save_as_table(fact, "fact.FactSales", f"{out}/warehouse/fact/FactSales")
    warehouse.analyze_table(spark, table)
    return warehouse.column_profile(spark.table(table))


def _stats_sql() -> str:
    from martlake.plans.model import with_model

    cols = facts.FACT_SALES_COLUMNS
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(DISTINCT {c}) AS distinct_count, CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM fact"
        )
    return with_model("\nUNION ALL ".join(parts))


REFRESH_TABLE_STATISTICS_SQL = _stats_sql()


# --- the nightly load --------------------------------------------------------------


def run_nightly(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    root: str,
    as_of: dt.date = AS_OF,
    run_ts: dt.datetime = RUN_TS,
    activity_days: int = 30,
) -> DataFrame:
    """The full nightly load into the warehouse at ``root``; returns rows per dataset and layer.

    ``feeds`` holds the delivered customer rows, product documents, order
    lines and the store, staff and promotion masters. Steps, each written
    before the next reads it: bronze landing with profiles; silver customers,
    products, sales and metrics; dimensions (seeded with the keys the sales
    carry, then versioned by Type 2 rules); the sales fact (lines already
    loaded are skipped); the activity fact merged over the last
    ``activity_days`` days; RFM scores written back; statistics refreshed.
    Rerunning the same night changes nothing.
    """
    counts: list[tuple[str, str, DataFrame]] = []

    # bronze
    bronze = {}
    for name, key in (("customer_rows", ["CustomerID"]), ("product_docs", ["ProductID"]), ("order_lines", ["OrderID", "OrderLineNumber"])):
        df = feeds[name]
        writers.write_table(quality.null_profile(df, name), f"{root}/etl/profile/null/table={name}")
        writers.write_table(quality.duplicate_count(df, key, name), f"{root}/etl/profile/duplicates/table={name}")
        writers.write_table(quality.preview(df, [F.col(k).asc_nulls_first() for k in key], 5), f"{root}/etl/profile/preview/table={name}")
        stamped = add_audit_columns(df, run_ts, None if "source_file" in df.columns else file_path())
        writers.write_bronze(stamped, f"{root}/bronze/{name}")
        bronze[name] = spark.read.parquet(f"{root}/bronze/{name}").where(F.col("ingestion_date") == F.lit(run_ts.date()))
        counts.append((name, "bronze", bronze[name]))

    # silver
    silver_c = writers.read_silver(spark, writers.write_silver(
        cleansing.silver_customers(bronze["customer_rows"].drop("ingestion_date"), run_ts.date()), f"{root}/silver/customers", ["Country", "Region"]))
    silver_p = writers.read_silver(spark, writers.write_silver(
        cleansing.silver_products(bronze["product_docs"].drop("ingestion_date")), f"{root}/silver/products", ["Category"]))
    silver_s = writers.read_silver(spark, writers.write_silver(
        cleansing.silver_sales(bronze["order_lines"].drop("ingestion_date", "source_file")), f"{root}/silver/sales", ["order_year", "order_month"]))
    metrics = writers.read_silver(spark, writers.write_silver(
        activity.silver_customer_metrics(silver_s, as_of), f"{root}/silver/customer_metrics", []))
    counts += [("customers", "silver", silver_c), ("products", "silver", silver_p), ("sales", "silver", silver_s)]

    # dimensions
    staged = layers.staged_customers(silver_c, as_of)
    seg = metrics.select("CustomerKey", F.col("customer_segment").alias("_seg"))
    staged = staged.withColumn("CustomerKey", text.key_digits("CustomerID")).join(seg, "CustomerKey", "left").withColumn(
        "CustomerSegment", F.col("_seg")).drop("_seg", "CustomerKey")
    staged = history.accepted_customers(staged)
    dim_c = _versioned(spark, f"{root}/dim/customer", staged, history.CUSTOMER_SPEC, as_of,
                       lambda s: history.open_versions(s, F.lit(as_of), text.key_digits("CustomerID"), "CustomerKey",
                                                       history.CUSTOMER_DIM_COLUMNS[:10] + ["CustomerSegment"] + history.CUSTOMER_DIM_COLUMNS[10:]))
    counts.append(("customers", "dimension", dim_c))
    cal_path = f"{root}/dim/date"
    writers.write_table(calendar.date_dimension(spark, CALENDAR_START, CALENDAR_END), cal_path)
    writers.write_table(feeds["store_master"], f"{root}/dim/store")
    writers.write_table(feeds["staff_master"], f"{root}/dim/employee")
    writers.write_table(feeds["promo_master"], f"{root}/dim/promotion")

    # sales fact
    paths = layers.load_sales_fact(spark, silver_s, root, run_ts)
    fact = spark.read.parquet(paths["fact"])
    counts.append(("sales", "gold", fact))

    # customer activity: merge the recent window, then score
    source = activity.customer_activity(fact, as_of - dt.timedelta(days=activity_days), as_of - dt.timedelta(days=1), as_of)
    target = _latest(spark, f"{root}/fact/customer_activity")
    target = target if target is not None else activity.with_empty_scores(source.limit(0))
    merged = activity.merge_customer_activity(target, source)
    scored = activity.apply_scores(merged, activity.rfm_scores(merged))
    act = _write_version(spark, f"{root}/fact/customer_activity", scored)
    counts.append(("customer_activity", "gold", act))

    # statistics
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fact LOCATION '{root}/catalog/fact'")
    spark.sql("DROP TABLE IF EXISTS fact.FactSales")
    spark.catalog.createTable("fact.FactSales", path=paths["fact"], source="parquet")
    spark.sql("ALTER TABLE fact.FactSales RECOVER PARTITIONS")
    warehouse.analyze_table(spark, "fact.FactSales")
    return quality.layer_row_counts([(d, layer, df) for d, layer, df in counts])


def _latest(spark: SparkSession, base: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        versions = spark.read.parquet(f"{base}/_versions")
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    row = versions.orderBy(F.col("v").desc()).first()
    return spark.read.parquet(row["path"])


def _write_version(spark: SparkSession, base: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version of the table at ``base`` (never over the one being read)."""
    from pyspark.errors import AnalysisException

    try:
        v = spark.read.parquet(f"{base}/_versions").agg(F.max("v")).first()[0] + 1
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        v = 0
    path = writers.write_table(df, f"{base}/v={v:06d}")
    writers.write_table(spark.createDataFrame([(v, path)], "v int, path string"), f"{base}/_versions", mode="append")
    return spark.read.parquet(path)


def _versioned(spark, base, staged, spec, as_of, seed):
    current = _latest(spark, base)
    nxt = seed(staged) if current is None else scd2_apply(current, staged, spec, as_of)
    return _write_version(spark, base, nxt)


def nightly_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly load over the feeds of ``root`` into a new warehouse; returns rows per dataset and layer."""
    out = run_folder(spark, "nightly_warehouse_load")
    return run_nightly(spark, nightly_feeds(spark, root), f"{out}/warehouse")


def nightly_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The feeds the nightly load reads, from a folder of raw tables."""
    names = ["customer_rows", "product_docs", "order_lines", "store_master", "staff_master", "promo_master"]
    return {n: read_table(spark, root, n) for n in names}
