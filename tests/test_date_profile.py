"""The data-quality profile per date."""

from __future__ import annotations

import datetime as dt

from cohortcast.operators.profile import snapshot_date_profile
from cohortcast.spec import PanelSpec


def test_date_profile_exchanges_no_channels(spark):
    spec = PanelSpec(numerics=("value", "trials", "tenure", "a", "b"), categories=("country", "funnel"))
    t = dt.datetime(2025, 1, 1)
    rows = [("x", t, t + dt.timedelta(hours=3), 1.0, 1.0, 1.0, *v) for v in
            [(None, 0.0, None, "u"), (0.0, None, None, "u"), (0.0, None, "u", None), (0.0, None, "u", None), (None, None, "u", "u")]]
    df = spark.createDataFrame(rows, "entity_id string, snapshot_time timestamp_ntz, loaded_at timestamp_ntz, value double, "
                                     "trials double, tenure double, a double, b double, country string, funnel string")
    got = snapshot_date_profile(df, spec)
    assert [tuple(r) for r in got.collect()] == [(t.date(), 5, 1, 1, 0, 1, 2, 3.0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not any("trials" in line for line in plan.splitlines() if "Exchange" in line)
