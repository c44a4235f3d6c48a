"""Sequences of panels with more members than fit a broadcast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import cohort, util
from cohortcast.plans.sequence_sets import build_sequence_table
from cohortcast.spec import DEFAULT_CATEGORIES


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    """60 customers with 12 rows, one with very many different rows and one with
    very many copies of 12 rows."""
    root = str(tmp_path_factory.mktemp("panel"))
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=30 * i) for i in range(24)]
    calendar = [("history" if i < 12 else "outcome", i % 12 + 1, d) for i, d in enumerate(days)]
    dates = spark.createDataFrame(calendar, "role string, step int, snapshot_date date")
    dates.write.parquet(f"{root}/calendar.parquet")
    ids = [(f"e{i}", 1) for i in range(60)] + [("different", 4), ("copies", 4)]
    rows = spark.createDataFrame(ids, "entity_id string, n int").crossJoin(dates).withColumn(
        "i", F.explode(F.sequence(F.lit(1), "n"))).withColumn("snapshot_time", F.col("snapshot_date").cast("timestamp_ntz"))
    noise = F.pmod(F.xxhash64("entity_id", "step", F.when(F.col("entity_id") != "copies", F.col("i"))), F.lit(1000)) / 7.0
    rows = rows.withColumn("loaded_at", F.col("snapshot_time")).withColumn("value", noise)
    rows.where("role = 'history'").select(
        "entity_id", "snapshot_time", "loaded_at", "value", F.when(noise > 20, noise * noise).alias("trials"),
        *[F.when(noise > 70, "ACTIVE_USER").otherwise("PAST_SUBSCRIBER").alias(c) for c in DEFAULT_CATEGORIES]
    ).write.parquet(f"{root}/snapshots.parquet")
    rows.where("role = 'outcome'").select("entity_id", "snapshot_time", "loaded_at", "value").write.parquet(f"{root}/outcomes.parquet")
    return root


def _rows(df):
    return sorted(map(str, df.drop("snapshot_time").collect()))


def test_many_members_shuffle_wide_rows_once(spark, panel, monkeypatch):
    _, seq, stats = build_sequence_table(spark, panel, with_stats=True)
    want, ranges, test = _rows(seq), stats.first(), _rows(seq.where("split = 'test'"))
    monkeypatch.setattr(util.small_table, "__defaults__", (5,))
    monkeypatch.setattr(cohort, "HOT_ROWS", 20)
    monkeypatch.setattr(cohort, "FIRST_MEMBERS", 3)
    _, seq, stats = build_sequence_table(spark, panel, with_stats=True)
    assert stats.first() == ranges and _rows(seq) == want and len(want) == 61
    # The members and the wide rows meet by entity, and stay there to be gathered.
    plan = seq._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(entity_id") == 2 and "Exchange hashpartitioning(cohort" not in plan
    assert _rows(build_sequence_table(spark, panel, split="test")[1]) == test
