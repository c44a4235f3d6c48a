"""Exact order statistics and drift against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cohortcast.operators.drift import feature_drift
from cohortcast.operators.quantiles import interpolated_quantiles, values_at_ranks


def _groups(seed: int) -> dict[str, list[float]]:
    r = random.Random(seed)
    return {
        "even": [float(i) for i in range(500)], "one": [3.5], "same": [-2.0] * 40, "mostly zero": [0.0] * 300 + [r.random() for _ in range(50)],
        "far apart": [r.choice((1e-9, 1.0, 1e12)) * r.random() - 1 for _ in range(700)], "close": [1 + i * 2.0**-52 for i in range(90)],
    }


def test_values_at_ranks(spark):
    groups = _groups(1)
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("empty", None), ("one", None)], "g string, v double")
    every = lambda total: F.array(F.lit(1).cast("long"), F.ceil(total / 3), F.ceil(total / 2), total)
    got = {(r["g"], r["rank"]): r["value"] for r in values_at_ranks(df.repartition(5), ["g"], every, "v").collect()}
    want = {(g, k): sorted(vs)[k - 1] for g, vs in groups.items() for k in {1, math.ceil(len(vs) / 3), math.ceil(len(vs) / 2), len(vs)}}
    assert got == want


def test_quantiles_interpolate(spark):
    groups = _groups(2)
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    for r in interpolated_quantiles(df, ["g"], 10, "v").collect():
        assert np.allclose(r["quantiles"], np.quantile(groups[r["g"]], np.arange(11) / 10), rtol=1e-12, atol=1e-12)


def test_drift_by_hand(spark):
    """The number moves up by one bin, the category is new, the flag is never filled."""
    old = [(float(i), "a", None, False) for i in range(10)]
    new = [(9.0, None, None, True), (float("nan"), "b", None, True)]
    df = spark.createDataFrame(old + new, "x double, c string, f double, late boolean")
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(df, F.col("late"), ["x", "f"], ["c"]).collect()}
    psi = lambda bins: sum((q - p) * math.log(q / p) for o, n in bins for p, q in [((o + 0.5) / (10 + len(bins) / 2), (n + 0.5) / (2 + len(bins) / 2))])
    for name, nulls, bins in (("x", (0.0, 0.5), [(1, 0)] * 9 + [(1, 1), (0, 1)]), ("f", (1.0, 1.0), [(10, 2)]), ("c", (0.0, 0.5), [(10, 0), (0, 1), (0, 1)])):
        assert got[name][:3] == (len(bins), *nulls)
        assert math.isclose(got[name][3], psi(bins), abs_tol=1e-12)
    none = feature_drift(df.where("late"), F.col("late"), ["x"], ["c"]).collect()
    assert {tuple(r) for r in none} == {("x", 2, None, 0.5, None), ("c", 2, None, 0.5, None)}
    assert [tuple(r) for r in feature_drift(df.limit(0), F.col("late"), ["x"], ["c"]).collect()] == [(c, 0, None, None, None) for c in "xc"]
