"""A fact in two tiers: active months, and an archive of old ones.

Rows lie in month folders below `tier=active` and `tier=archive`. A small file for each change
lists the folders that count; a reader takes the latest list. So a month moves from one tier
to the other in one step, and a run that breaks off before it leaves everything as it was.
Folders that are no longer listed are never read; storage can drop them once no reader is left.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources import writers

_LISTED = "number long, tier string, month int, folder string"


class TieredFact:
    """The fact at `root`; its rows have a DateKey (yyyyMMdd), whose month decides their tier."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _folders(self) -> tuple[int, list[tuple[str, int, str]]]:
        """The number of the last change, and (tier, month, folder) of all folders that count."""
        try:
            lists = self.spark.read.schema(_LISTED).parquet(f"{self.root}/changes")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, []
        number = lists.agg(F.max("number")).first()[0]
        if number is None:
            return 0, []
        listed = lists.where((F.col("number") == number) & F.col("folder").isNotNull())
        return number, [(r["tier"], r["month"], r["folder"]) for r in listed.collect()]  # a few for each month

    def _commit(self, number: int, folders: list[tuple[str, int, str]]) -> None:
        rows = [(number, *folder) for folder in folders] or [(number, None, None, None)]
        writers.write_table(self.spark.createDataFrame(rows, _LISTED).coalesce(1), f"{self.root}/changes", mode="append")

    def _write(self, rows: DataFrame, tier: str) -> list[tuple[str, int, str]]:
        """Write rows to new month folders of a tier, which count once they are committed."""
        base = f"{self.root}/tier={tier}/load={uuid.uuid4().hex}"
        writers.write_fact_partitioned(rows, base, mode="errorifexists")
        try:
            months = self.spark.read.parquet(base).select("MonthKey").distinct().collect()
        except AnalysisException as empty:
            if empty.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no rows, no month folders
                raise
            return []
        return [(tier, r["MonthKey"], f"{base}/MonthKey={r['MonthKey']}") for r in months]

    def _read(self, folders: list[tuple[str, int, str]]) -> DataFrame:
        return self.spark.read.option("basePath", self.root).parquet(*(folder for _, _, folder in folders)).drop("load")

    def load(self, rows: DataFrame) -> None:
        """Add rows to the active tier, whatever their month."""
        number, folders = self._folders()
        self._commit(number + 1, folders + self._write(rows, "active"))

    def archive(self, before: dt.date) -> int:
        """Move all active months that end before or at `before` to the archive; returns how many rows moved.

        The archived rows are read back and compared with the active ones, month by month, before these stop to
        count. Rows of an archived month that were loaded since the last run join it.
        """
        number, folders = self._folders()
        old = [f for f in folders if f[0] == "active" and f[1] < before.year * 100 + before.month]
        if not old:
            return 0
        rows = self._read(old).drop("tier", "MonthKey")
        moved = self._write(rows, "archive")
        held, kept = self._contents(old, rows.columns), self._contents(moved, rows.columns)
        if held != kept:
            raise RuntimeError(f"archived months differ from the active ones: {sorted(set(held.items()) ^ set(kept.items()))}")
        self._commit(number + 1, [f for f in folders if f not in old] + moved)
        return sum(count for count, _ in held.values())

    def _contents(self, folders: list[tuple[str, int, str]], columns: list[str]) -> dict[int, tuple]:
        """For each month its number of rows and the sum of their hashes, which no order of rows changes."""
        check = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        return {r[0]: (r[1], r[2]) for r in self._read(folders).groupBy("MonthKey").agg(F.count(F.lit(1)), check).collect()}

    def read(self) -> DataFrame | None:
        """Both tiers as one table, with `tier` and MonthKey; a filter on them skips the other folders. None without rows."""
        _, folders = self._folders()
        return self._read(folders) if folders else None
