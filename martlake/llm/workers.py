"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import gc
import tempfile
import zipfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

import martlake

#: Rows reach a Python worker in batches of about this size; idle workers keep the memory of their largest one.
BATCH_BYTES = 4 << 20


@lru_cache(maxsize=8)
def _ship(application: str) -> None:
    root = Path(martlake.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="martlake-package-")) / "martlake.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    SparkContext.getOrCreate().addPyFile(str(archive))


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application, and keep what workers hold at once small.

    Functions that run in Python workers import it there; a cluster need not have it installed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _ship(spark.sparkContext.applicationId)


_held: dict[tuple, Any] = {}


def held(make: Callable, *given: Any) -> Any:
    """`make(*given)`, which this Python worker holds for its next tasks until another step makes room."""
    if (make, *given) not in _held:
        make_room()
        _held[make, *given] = make(*given)
    return _held[make, *given]


def make_room() -> None:
    """Let go of what earlier steps hold in this worker; Spark gives workers to the tasks of one step after another."""
    if _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
