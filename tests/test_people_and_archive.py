"""People behind registrations, masked copies, demand forecasts, the archive and file copies, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from martlake.functions import masking
from martlake.operators.identity import group_by_shared_values
from martlake.plans import archive, forecast, publishing
from martlake.plans.model import Model
from martlake.sources.tiers import TieredFact


def _groups(records: list[tuple]) -> dict[str, tuple[str, int]]:
    """The smallest key and the size of each record's group, found by merging sets."""
    groups = {key: {key} for key, *_ in records}
    for place in (1, 2):
        first: dict = {}
        for record in records:
            if record[place] is not None:
                joined = groups[record[0]] | groups[first.setdefault(record[place], record[0])]
                groups.update(dict.fromkeys(joined, joined))
    return {key: (min(group), len(group)) for key, group in groups.items()}


def test_records_are_grouped_through_any_chain_of_shared_values(spark):
    draw = random.Random(4)
    chain = [(f"c{i:03}", f"{i // 2}@x", f"5{(i + 1) // 2}") for i in range(150)]
    loose = [(f"r{i:03}", draw.choice([None, f"m{draw.randrange(60)}"]), draw.choice([None, f"p{draw.randrange(60)}"])) for i in range(120)]
    common = [(f"z{i:03}", None, "same for all") for i in range(100)]
    records = [*chain, *loose, *common, ("alone", None, None), ("twice", "a", None), ("twice", "b", None), ("u", "b", "a")]
    draw.shuffle(records)
    rows = spark.createDataFrame(records, "id string, email string, phone string")
    found = group_by_shared_values(rows, "id", {"email": F.col("email"), "phone": F.col("phone")}).collect()
    assert {r["id"]: (r["group"], r["members"]) for r in found} == _groups(records) and len(found) == len(records) - 1
    assert group_by_shared_values(rows.limit(0), "id", {"email": F.col("email")}).count() == 0


@pytest.mark.parametrize("secret", ["made up for this test", "x" * 100])
def test_tokens_are_hmacs_and_the_secret_stays_out_of_the_plan(spark, secret):
    rows = spark.createDataFrame([(1,), (98765,), (None,)], "n long")
    tokens = rows.select("n", masking.keyed_token(spark, F.col("n"), secret).alias("token"))
    expected = {n: n and hmac.new(secret.encode(), str(n).encode(), hashlib.sha256).hexdigest() for n in (1, 98765, None)}
    assert {r["n"]: r["token"] for r in tokens.collect()} == expected
    plan = tokens._jdf.queryExecution().toString()
    pad = bytes(b ^ 0x36 for b in secret[:8].encode())
    assert secret not in plan and pad.hex().upper() not in plan.upper()


def test_masked_copies_hold_no_customer(spark, data_root, tmp_path):
    model = Model(spark, str(data_root / "sf0.001"))
    paths = publishing.publish_masked(model, str(tmp_path), "made up for this test")
    copies = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert copies["customers"].columns == ["CustomerToken", "CustomerType", "Region", "EmailMasked", "PhoneMasked"]
    assert not {"CustomerKey", "CustomerID"} & {c for df in copies.values() for c in df.columns}
    assert copies["sales"].count() == model.fact_sales.count() and copies["web"].count() == model.web.count()
    assert copies["web"].where("CustomerToken is null").count() == model.web.where("CustomerKey is null").count() > 0
    summed = publishing.customers_in_copies(spark, paths)
    lines = model.fact_sales.groupBy("CustomerKey").count().withColumn("t", masking.keyed_token(spark, F.col("CustomerKey"), "made up for this test"))
    assert lines.join(summed, (F.col("t") == F.col("CustomerToken")) & (F.col("count") == F.col("SalesLines"))).count() == lines.count()


def test_forecast_follows_season_growth_and_share(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 10) for m in range(36)]
    sold = [(p, d, units * (3 if d.month == 12 else 1) * (2 if d >= dt.date(2024, 10, 1) else 1)) for d in months for p, units in ((1, 10), (2, 30))]
    rows = spark.createDataFrame([*sold, (3, months[0], -5), (4, dt.date(2025, 10, 1), 99)], "ProductKey long, OrderDate date, Quantity int")
    found = {(r[0], r[1].month): r[2] for r in forecast.expected_units(rows, dt.date(2025, 9, 30)).collect()}
    assert {p for p, _ in found} == {1, 2, 3} and {m for _, m in found} == {10, 11, 12} and found[3, 12] == 0
    assert found[2, 11] == pytest.approx(3 * found[1, 11]) and found[1, 12] == pytest.approx(3 * found[1, 11])
    assert found[1, 11] == pytest.approx(10 * 2 * 2, rel=0.02)  # twice as much as a year before, which had doubled too
    assert forecast.expected_units(rows.limit(0), dt.date(2025, 9, 30)).count() == 0


def test_forecast_beats_last_year(spark, data_root):
    root = str(data_root / "sf0.1")
    real = Model(spark, root).fact_sales.groupBy("ProductKey", F.trunc("OrderDate", "month").alias("Month")).agg(F.sum("Quantity").alias("real"))
    last = real.select("ProductKey", F.add_months("Month", 12).alias("Month"), F.col("real").alias("last"))
    both = forecast.forecast_product_demand(spark, root).join(real, ["ProductKey", "Month"], "left").join(last, ["ProductKey", "Month"], "left").fillna(0)
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("real")))
    ours, theirs, total = both.agg(off("ForecastUnits"), off("last"), F.sum("ForecastUnits") / F.sum("real")).first()
    assert ours <= 0.85 * theirs and 0.8 <= total <= 1.2


def _held(fact: TieredFact) -> list[tuple]:
    return sorted((r["tier"], r["DateKey"], r["n"]) for r in fact.read().collect())


def test_archived_months_move_once(spark, tmp_path, monkeypatch):
    rows = lambda *values: spark.createDataFrame(values, "DateKey int, n int")
    fact = TieredFact(spark, str(tmp_path / "fact"))
    assert fact.read() is None and archive.archive_facts([fact], dt.date(2026, 1, 1)) == 0
    fact.load(rows((20230630, 1), (20230630, 1), (20231231, 2), (20240101, 3)))

    def broken(*_):
        raise OSError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(TieredFact, "_commit", broken)
        with pytest.raises(OSError, match="made up"):
            fact.archive(dt.date(2024, 1, 1))
    active = [("active", 20230630, 1), ("active", 20230630, 1), ("active", 20231231, 2), ("active", 20240101, 3)]
    assert _held(fact) == active

    assert archive.archive_facts([fact], dt.date(2025, 7, 1)) == 2
    assert archive.archive_facts([fact], dt.date(2026, 1, 1)) == 1
    assert archive.archive_facts([fact], dt.date(2026, 1, 31)) == 0
    fact.load(rows((20230601, 4)))
    fact.load(rows().limit(0))
    assert ("active", 20230601, 4) in _held(fact)
    assert archive.archive_facts([fact], dt.date(2026, 1, 1)) == 1
    old = [("archive", 20230601, 4), ("archive", 20230630, 1), ("archive", 20230630, 1), ("archive", 20231231, 2)]
    assert _held(fact) == [("active", 20240101, 3), *old]


def test_rows_that_change_on_the_way_stay_active(spark, tmp_path, monkeypatch):
    fact = TieredFact(spark, str(tmp_path / "fact"))
    fact.load(spark.createDataFrame([(20230630, 1), (20230630, 2)], "DateKey int, n int"))
    write = TieredFact._write
    monkeypatch.setattr(TieredFact, "_write", lambda self, rows, tier: write(self, rows.where("n > 1"), tier))
    with pytest.raises(RuntimeError, match="archived months differ"):
        fact.archive(dt.date(2024, 1, 1))
    assert [r[0] for r in _held(fact)] == ["active", "active"]
