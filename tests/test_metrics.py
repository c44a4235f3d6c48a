"""Error metrics, quantile bins and the forecasters' output stage on
hand-sized inputs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortcast.operators import evaluation as ev
from cohortcast.operators.quantiles import interpolated_quantiles


def _pred(spark, rows):
    return spark.createDataFrame(rows, "model string, entity_id string, horizon int, y_pred double, y_true double")


def test_nine_metrics(spark):
    df = _pred(spark, [("m", "a", 1, 2.0, 0.0), ("m", "b", 1, 8.0, 10.0), ("m", "c", 1, 26.0, 20.0)])
    r = ev.regression_metrics(df).collect()[0]
    assert r["n_rows"] == 3 and r["label_sum"] == 30 and r["pred_sum"] == 36
    assert r["total_abs_error"] == 10
    assert math.isclose(r["rmse"], math.sqrt(44 / 3))
    assert math.isclose(r["mape"], 0.2) and math.isclose(r["total_error_percentage"], 0.2)
    assert math.isclose(r["avg_abs_error"], 10 / 3)
    assert math.isclose(r["normalized_rmse"], math.sqrt(44 / 3) / 10)


def test_ratios_null_when_truth_is_zero(spark):
    df = _pred(spark, [("m", "a", 1, 2.0, 0.0), ("m", "b", 1, -1.0, 0.0)])
    r = ev.regression_metrics(df).collect()[0]
    for c in ("total_error_percentage", "mape", "normalized_rmse", "normalized_mae"):
        assert r[c] is None
    assert r["rmse"] is not None


def test_quantile_bins_share_ties(spark):
    preds = [0.0] * 6 + [1.0, 2.0, 3.0, 10.0]
    df = _pred(spark, [("m", str(i), 1, p, 0.0) for i, p in enumerate(preds)])
    edges = ev.quantile_edges(df, buckets=5).collect()[0]["edges"]
    assert [round(e, 9) for e in edges] == [0.0, 0.4, 2.2, 10.0]
    bins = {r["bin"]: r["n_rows"] for r in ev.quantile_metrics(df, buckets=5).collect()}
    assert bins == {0: 6, 1: 2, 2: 2}


def test_constant_forecasts_form_one_bin(spark):
    df = _pred(spark, [("m", str(i), 1, 0.0, float(i)) for i in range(7)])
    rows = ev.quantile_metrics(df, buckets=10).collect()
    assert [(r["bin"], r["n_rows"], r["lower"], r["upper"]) for r in rows] == [(0, 7, 0.0, 0.0)]


def test_approx_bins_cover_every_row(spark):
    df = _pred(spark, [("m", str(i), h, float((i * 37) % 101), 1.0) for i in range(400) for h in (1, 2)])
    rows = ev.quantile_metrics(df, buckets=10, approx=True).collect()
    for h in (1, 2):
        assert sum(r["n_rows"] for r in rows if r["horizon"] == h) == 400


def test_reflect_then_clamp(spark):
    df = spark.createDataFrame([(-1.0,), (-0.6,), (0.2,), (None,)], "y_pred double")
    refl = ev.reflect_negative(df)
    assert [r[0] for r in refl.collect()] == [0.001, -0.6, 0.2, None]
    assert [r[0] for r in ev.clamp_predictions(refl).collect()] == [0.001, 0.0, 0.2, None]


def test_report_groups(spark):
    df = _pred(spark, [("m", "a", 1, 1.0, 2.0), ("m", "b", 1, 3.0, 2.0)]).withColumns(
        {"funnel": F.lit("ACTIVE_USER"), "source_a": F.lit("WEB"), "source_b": F.lit("UNKNOWN")})
    rep = {(r["report"], r["funnel"], r["source"]): r["n_rows"] for r in ev.evaluation_report(df).collect()}
    assert rep == {("total", None, None): 2, ("funnel", "ACTIVE_USER", None): 2,
                   ("source_a", "ACTIVE_USER", "WEB"): 2, ("source_b", "ACTIVE_USER", "UNKNOWN"): 2}


def test_distributed_quantiles_equal_percentile(spark):
    rows = [("m", str(i), h, float((i * 7919) % 97) if i % 5 else 0.0, 0.0) for i in range(300) for h in (1, 2, 3)]
    df = _pred(spark, rows).repartition(6)
    qs = [k / 10 for k in range(11)]
    found = interpolated_quantiles(df, ["model", "horizon"], 10, "y_pred").collect()
    got = {(r["horizon"], k): v for r in found for k, v in enumerate(r["quantiles"])}
    want = df.groupBy("model", "horizon").agg(F.percentile("y_pred", F.array(*[F.lit(q) for q in qs])).alias("e"))
    for r in want.collect():
        for k, v in enumerate(r["e"]):
            assert math.isclose(got[(r["horizon"], k)], v, rel_tol=1e-12, abs_tol=1e-12)
