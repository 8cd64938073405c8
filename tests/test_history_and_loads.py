"""Type 2 dimensions, replay, incremental marks and idempotent loads, on rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile
from martlake.sources import incremental, writers

DIM_SCHEMA = (
    "CustomerKey bigint, CustomerID string, CustomerName string, CustomerType string, Email string, Phone string, "
    "City string, State string, Country string, Region string, EffectiveDate date, EndDate date, IsCurrent boolean"
)
BATCH_SCHEMA = "CustomerID string, CustomerName string, CustomerType string, Email string, Phone string, City string, State string, Country string, Region string"
D0 = dt.date(2023, 1, 1)


def _dim(spark):
    return spark.createDataFrame(
        [
            (1, "C1", "Ann", "Individual", "a@x.io", "1", "Oslo", "OS", "NO", "North", D0, None, True),
            (2, "C2", "Bob", "Business", "b@x.io", "2", "Rome", "RM", "IT", "South", D0, None, True),
            (3, "C3", "Cy", "Business", "", "3", "Lima", "LM", "PE", "West", D0, None, True),
            (4, "C4", "Di", "Business", "d@x.io", "4", "Kyiv", "KV", "UA", "East", D0, dt.date(2023, 6, 30), False),
            (5, "C5", "Ed", "Business", "e@x.io", "5", "Riga", "RG", "LV", "East", D0, None, True),
        ],
        DIM_SCHEMA,
    )


def _batch(spark):
    return spark.createDataFrame(
        [
            ("C1", "Ann", "Individual", "a@x.io", "1", "Bergen", "OS", "NO", "North"),   # moved city
            ("C2", "BOB ", "business", "B@X.IO", "2", "Rome", "RM", "IT", "South"),    # case and trailing space only
            ("C3", "Cy", "Business", None, "3", "Lima", "LM", "PE", "West"),           # empty string became NULL
            ("C4", "Di", "Business", "d@x.io", "4", "Lviv", "LV", "UA", "East"),        # only an expired row
            ("C6", "Flo", "Individual", "f@x.io", "6", "Pisa", "PI", "IT", "South"),    # new customer
        ],
        BATCH_SCHEMA,
    )


def test_incremental_slice_bounds(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0, s) for s in (10, 11, 20, 21)] + [None]
    src = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "id int, ModifiedDate timestamp_ntz")
    got = incremental.incremental_slice(src, "ModifiedDate", ts[0], ts[2])
    assert sorted(r.id for r in got.collect()) == [1, 2]


def test_incremental_extract_advances_mark_and_retry_copies_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="marks-")
    control = writers.write_table(
        spark.createDataFrame([("Order_Lines ", dt.datetime(2024, 1, 1, 0, 0, 10)), ("order_lines", None)], incremental.CONTROL_SCHEMA),
        f"{root}/marks",
    )
    src = spark.createDataFrame([(i, dt.datetime(2024, 1, 1, 0, 0, s)) for i, s in enumerate((5, 10, 15, 20))], "id int, ModifiedDate timestamp_ntz")
    folder, last, new = incremental.incremental_extract(spark, src, control, "order_lines", f"{root}/bronze")
    assert last == dt.datetime(2024, 1, 1, 0, 0, 10) and new == dt.datetime(2024, 1, 1, 0, 0, 20)
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == [2, 3]
    again, _, _ = incremental.incremental_extract(spark, src, control, "order_lines", f"{root}/bronze")
    assert again is None


def test_recent_extract_filter_reaches_the_scan(spark, data_root, capsys):
    src = spark.read.parquet(str(data_root / "sf0.01" / "order_lines.parquet"))
    incremental.extract_recent(src, dt.date(2025, 12, 31)).explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(OrderDate), GreaterThanOrEqual(OrderDate,2025-12-30)]" in plan


def test_report_plans_stay_in_the_jvm(spark, data_root, capsys):
    from martlake.plans import reports

    reports.sales_summary(spark, str(data_root / "sf0.01")).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan




def test_bronze_rerun_replaces_only_its_day(spark):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="bronze-") + "/bronze"
    day1 = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "v int, ingestion_date date")
    day2 = spark.createDataFrame([(2, dt.date(2024, 1, 2))], "v int, ingestion_date date")
    writers.write_bronze(day1, root)
    writers.write_bronze(day2, root)
    writers.write_bronze(day2.withColumn("v", F.lit(3)), root)
    got = sorted((r.v, r.ingestion_date) for r in spark.read.parquet(root).collect())
    assert got == [(1, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 2))]


def test_activity_merge_rerun_changes_nothing(spark, data_root):
    from martlake.operators import activity
    from martlake.plans.model import Model

    m = Model(spark, str(data_root / "sf0.01"))
    target = activity.with_empty_scores(activity.customer_activity(m.fact_sales, dt.date(2025, 1, 1), dt.date(2025, 6, 30), dt.date(2025, 7, 1)))
    source = activity.customer_activity(m.fact_sales, dt.date(2025, 7, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1))
    path = writers.write_table(activity.merge_customer_activity(target, source), tempfile.mkdtemp(prefix="act-") + "/v1")
    once = spark.read.parquet(path)
    twice = activity.merge_customer_activity(once, source)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_fact_load_rerun_adds_nothing(spark, data_root):
    from martlake.plans import layers
    from martlake.plans.model import RUN_TS, Model

    m = Model(spark, str(data_root / "sf0.001"))
    root = tempfile.mkdtemp(prefix="fact-")
    paths = layers.load_sales_fact(spark, m.silver_sales, root, RUN_TS)
    first = spark.read.parquet(paths["fact"]).count()
    layers.load_sales_fact(spark, m.silver_sales, root, RUN_TS)
    assert spark.read.parquet(paths["fact"]).count() == first == m.fact_sales.count()


def test_nightly_load_rerun_adds_nothing(spark, data_root):
    from martlake.plans import warehouse_jobs

    feeds = warehouse_jobs.nightly_feeds(spark, str(data_root / "sf0.001"))
    root = tempfile.mkdtemp(prefix="nightly-") + "/warehouse"
    first = {(r.dataset, r.layer): r.row_count for r in warehouse_jobs.run_nightly(spark, feeds, root).collect()}
    second = {(r.dataset, r.layer): r.row_count for r in warehouse_jobs.run_nightly(spark, feeds, root).collect()}
    assert first == second
    assert first[("sales", "gold")] > 0 and first[("customers", "dimension")] > 0
    assert spark.read.parquet(f"{root}/fact/customer_activity/_versions").count() == 2


def test_reports_over_a_loaded_warehouse_equal_reports_over_raw_feeds(spark, data_root):
    from martlake.operators import views
    from martlake.plans import warehouse_jobs
    from martlake.plans.model import Model, WarehouseModel
    from tests.oracle import same_frames

    root = str(data_root / "sf0.001")
    wh = tempfile.mkdtemp(prefix="nightly-") + "/warehouse"
    warehouse_jobs.run_nightly(spark, warehouse_jobs.nightly_feeds(spark, root), wh)
    raw, loaded = Model(spark, root), WarehouseModel(spark, root, warehouse=wh)
    for a, b in (
        (raw.sales_summary(), loaded.sales_summary()),
        (views.product_performance(raw.fact_sales, raw.products, raw.calendar),
         views.product_performance(loaded.fact_sales, loaded.products, loaded.calendar)),
    ):
        assert same_frames(a, b)


def test_activity_window_prunes_month_folders(spark, data_root, capsys):
    from martlake.operators import activity
    from martlake.plans.model import Model

    root = tempfile.mkdtemp(prefix="monthly-") + "/fact"
    writers.write_fact_partitioned(Model(spark, str(data_root / "sf0.001")).fact_sales, root)
    activity.customer_activity(spark.read.parquet(root), dt.date(2025, 12, 2), dt.date(2025, 12, 31), dt.date(2026, 1, 1)).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(MonthKey" in plan and "(MonthKey#" in plan
