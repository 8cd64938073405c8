"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder named
by the session's ``spark.checkpoint.dir``, which a cluster points at shared
storage. Only a local session without that setting gets a fresh temporary
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution
# (runtime coalescing, skew splitting, broadcast conversion) and cost-based
# join reordering once statistics exist. A task that writes a single partition
# folder keeps one open file and need not sort its rows first.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.maxConcurrentOutputFileWriters": "1",
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the job settings; for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(master)
        .appName("martlake")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**JOB_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only when unset on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="martlake-checkpoint-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    apply_job_conf(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_dir(spark)}/martlake-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
