"""Copies, readers and the synthetic generator, on files written by the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T
from martlake.sources import copy, generate, readers, writers


def test_copy_csv_converts_types_truncates_and_rejects_numeric_booleans(spark):
    src = Path(tempfile.mkdtemp(prefix="copy-"))
    (src / "a" / "b").mkdir(parents=True)
    (src / "a" / "b" / "part.csv").write_text("id,name,amount,flag\n1,abcdef,12.50,true\nx,gh,oops,1\n")
    (src / "a" / "ignored.txt").write_text("id\n9\n")
    target = T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)), T.StructField("flag", T.BooleanType()),
    ])
    dst = copy.copy_csv_to_parquet(spark, str(src), str(src / "out"), target, {"name": 3})
    rows = sorted(spark.read.parquet(dst).collect(), key=lambda r: r.name)
    assert [(r.id, r.name, r.amount, r.flag) for r in rows] == [(1, "abc", 12.5, True), (None, "gh", None, None)]


def test_generated_sales_are_repeatable_and_in_range(spark):
    a = generate.generate_sales(spark, 500, seed=7)
    b = generate.generate_sales(spark, 500, seed=7, partitions=5)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(
        F.min("Quantity"), F.max("Quantity"), F.min("UnitPrice"), F.max("UnitPrice"), F.min("OrderDate"), F.max("OrderDate"),
        F.avg(F.col("PromotionKey").isNotNull().cast("int")), F.countDistinct("OrderID"),
    ).first()
    assert 1 <= stats[0] and stats[1] <= 10 and 50 <= stats[2] and stats[3] <= 1049
    assert stats[4] >= dt.date(2023, 1, 1) and stats[5] <= dt.date(2023, 12, 31)
    assert 0.2 < stats[6] < 0.4 and stats[7] == 500
    assert a.where(F.col("DateKey") != F.date_format("OrderDate", "yyyyMMdd").cast("int")).count() == 0


def test_copy_json_to_parquet_converts_to_target(spark):
    src = Path(tempfile.mkdtemp(prefix="jcopy-"))
    (src / "x").mkdir()
    (src / "x" / "a.json").write_text('[{"id": "7", "price": 2.5}, {"id": "n/a", "price": null}]')
    target = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("price", T.DoubleType())])
    dst = copy.copy_json_to_parquet(spark, str(src), str(src / "out"), target)
    assert sorted(spark.read.parquet(dst).collect(), key=lambda r: (r.id is None, r.id)) == [(7, 2.5), (None, None)]


def test_a_hot_key_of_a_month_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 400_000, 1, 16).selectExpr("20240115 as DateKey", "if(id % 10 < 9, 1, id) as CustomerKey", "uuid() as note")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "2MB")
    try:
        path = writers.write_fact_partitioned(rows, str(tmp_path / "fact"), hash_col="CustomerKey")
    finally:
        spark.conf.unset(size)
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count_if(F.col("CustomerKey") == 1).alias("hot"), F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in files) == 400_000
    assert sum(r["hot"] > 0 for r in files) >= 4 and max(r["hot"] for r in files) < 120_000
