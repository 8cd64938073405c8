"""What reaches Python workers and shuffles: batches of bounded size, and only rows that may be wanted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from martlake.llm.key_filter import split_by_keys
from martlake.llm.workers import BATCH_BYTES, held, make_room, ship_package


def test_long_texts_reach_workers_in_small_batches(spark):
    ship_package(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), F.lit(1000)).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 4 * BATCH_BYTES and max(found) < 1.1 * BATCH_BYTES


def test_rows_without_a_wanted_key_are_set_apart(spark):
    rows = spark.range(20_000).select("id", F.lit("own").alias("_block")).unionByName(spark.createDataFrame([(None, "own")], "id long, _block string"))
    near, apart = split_by_keys(rows, spark.range(0, 20_000, 10), "id")
    assert near.columns == apart.columns == rows.columns
    assert near.where("id % 10 = 0").count() == 2000 and apart.where("id % 10 = 0").isEmpty()
    assert near.count() + apart.count() == 20_001 and near.count() < 4000
    assert split_by_keys(rows, spark.range(0), "id")[1].count() == 20_001


def test_a_worker_holds_what_one_step_needs():
    first = held(bytearray, 5)
    assert held(bytearray, 5) is first
    held(bytearray, 6)
    assert held(bytearray, 5) is not first
    again = held(bytearray, 5)
    make_room()
    assert held(bytearray, 5) is not again
