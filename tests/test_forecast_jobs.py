"""Jobs on stored forecasts and raw events: cases by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cohortcast.operators.curation import snapshot_versions
from cohortcast.operators.sampling import ordered_rank
from cohortcast.plans.activity import activity_rows
from cohortcast.plans.forecasts import forecast_ranges
from cohortcast.sources.dated import read_dates, write_dates
from cohortcast.spec import PanelSpec

from tests.conftest import data_dir


def test_running_sums_continue_across_ranges(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), F.hash("id").alias("o"), "id", (F.col("id") % 7).alias("v"))
    got = ordered_rank(rows.repartition(7), ["g"], [F.desc("o"), F.asc("id")], total="v").orderBy("g", "rank").collect()
    for g in (0, 1):
        total = 0
        for i, r in enumerate((r for r in got if r["g"] == g), 1):
            total += r["v"]
            assert (r["rank"], r["running"]) == (i, total)


def test_versions_tell_where_a_null_is(spark):
    """A reload with the same values is the same state; a moved null is not."""
    day = dt.datetime(2025, 1, 1)
    rows = [("a", day, day + dt.timedelta(hours=h), *v) for h, v in enumerate([(1.0, None), (1.0, None), (None, 1.0), (float("nan"), 0.0), (float("nan"), -0.0)])]
    landed = spark.createDataFrame(rows, "entity_id string, snapshot_time timestamp_ntz, loaded_at timestamp_ntz, value double, trials double")
    spec = PanelSpec(numerics=("value", "trials"), categories=("funnel",))
    a, b, c, d, e = [r["state"] for r in snapshot_versions(landed, spec).orderBy("loaded_at").collect()]
    assert a == b and d == e and len({a, c, d}) == 3


def test_nine_in_ten_true_values_lie_in_their_range(spark):
    out = tempfile.mkdtemp(prefix="ranges-") + "/out"
    forecast_ranges(spark, data_dir("0.1"), out)
    coverage = spark.read.parquet(f"{out}/coverage").collect()
    assert len(coverage) == 36 and all(0.85 <= r["inside"] <= 0.95 for r in coverage)


def test_windows_tenure_and_added_dates(spark):
    """An event on the snapshot's midnight belongs to the next one; a date that is
    added later leaves the others as they are."""
    at = lambda *x: dt.datetime(2024, *x)
    events = [(1, at(1, 6), 7, "purchase", 5.0), (1, at(1, 6), 7, "purchase", 5.0), (1, at(1, 6), 7, "purchase", 6.0), (2, at(1, 7, 12), 7, None, 1.0),
              (3, at(2, 10), 7, "purchase", float("nan")), (4, None, 7, "view", 1.0), (5, at(1, 2), None, "view", 1.0)]
    df = spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double")
    dates = [dt.date(2024, 1, 6), dt.date(2024, 2, 5), dt.date(2024, 2, 6), dt.date(2024, 3, 6)]
    rows = activity_rows(df, dates).orderBy("snapshot_time")
    assert [(r["value"], r["tenure"], r["purchase_l30"]) for r in rows.collect()] == [(11.0, 1.0, 2), (0.0, 31 / 30, 0), (0.0, 2.0, 1)]
    root = tempfile.mkdtemp(prefix="activity-") + "/panel"
    for part in (dates[:2], dates[2:]):
        write_dates(activity_rows(df, part), root)
    assert read_dates(spark, root, rows).orderBy("snapshot_time").collect() == rows.collect()
