"""The linear forecaster against NumPy on small made-up sequences."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.functions.random import normal
from cohortcast.operators import scoring as sc
from cohortcast.operators.perturb import set_channel
from cohortcast.sources.models import load_model, save_model, weights_frame

SCHEMA = "entity_id string, codes array<array<int>>, numerics array<array<double>>, labels array<double>, _k array<int>"


@pytest.fixture(scope="module")
def sequences(spark):
    """Labels depend on the mean of the first channel and the last code."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(80):
        nums, codes = rng.uniform(size=(4, 3)), rng.integers(0, 3, size=(4, 2))
        y = 0.2 + nums[:, 0].mean() + 0.5 * codes[-1, 1] / 2
        rows.append((f"e{i}", codes.tolist(), nums.tolist(), [float(y), -float(y)], [2, 2]))
    return sc.with_inputs(spark.createDataFrame(rows, SCHEMA)).cache()


def _numpy_inputs(row):
    steps = np.hstack([np.array(row["numerics"]), np.array(row["codes"]) / 2])
    return np.concatenate([steps.mean(0), steps[-1]])


def test_inputs_and_product_sums(sequences):
    rows = sequences.collect()
    x = np.array([_numpy_inputs(r) for r in rows])
    assert np.allclose([r["inputs"] for r in rows], x)
    full = np.hstack([np.ones((len(x), 1)), x, [r["labels"] for r in rows]])
    assert np.allclose(sc.product_sums(sequences, 10, 2), full.T @ full)
    assert not sc.product_sums(sequences.where("false"), 10, 2).any()


def test_fit_finds_the_rule_and_scores_it(sequences):
    sums = sc.product_sums(sequences, 10, 2)
    weights, history = sc.fit_forecaster(sums, sums, 2, epochs=45)
    labels = np.array([r["labels"] for r in sequences.collect()])
    assert history[0][1] == pytest.approx(labels.var(0).mean())
    assert min(h[2] for h in history) < 1e-9
    for r in sc.predict(sequences, weights, clamp=False).collect():
        assert r["y_pred"] == pytest.approx(r["y_true"], abs=1e-4)
    assert sc.predict(sequences, weights).where("y_pred < 0").count() == 0


def test_fit_without_rows():
    none = np.zeros((5, 5))
    weights, history = sc.fit_forecaster(none, none, 2)
    assert not weights.any() and history == [(0, None, None)]


def test_importance_matches_replaced_inputs(sequences):
    weights = np.random.default_rng(1).normal(size=(11, 2))
    weights[[2, 7]] = 0  # mean and last step of b
    got = {r["feature"]: r for r in sc.feature_importance(sequences, {"m": weights}, ["a", "b", "c"], ["p", "q"]).collect()}
    assert got["b"]["mse"] == 0 and got["a"]["entities"] == 80 and len(got) == 5
    draw = normal(0, "noise", F.concat(F.lit("a:"), "entity_id"), 0.5, 0.1)
    noisy = sc.with_inputs(sequences.withColumn("numerics", set_channel(F.col("numerics"), 0, draw)))
    pairs = sc.predict(sequences, weights, False).join(
        sc.predict(noisy, weights, False).withColumnRenamed("y_pred", "moved").drop("y_true"), ["entity_id", "horizon"])
    was, now = F.col("y_pred") - F.col("y_true"), F.col("moved") - F.col("y_true")
    want = pairs.agg(F.avg(F.abs(now**2 - was**2)), F.avg(F.abs(F.abs(now) - F.abs(was)))).first()
    assert (got["a"]["mse"], got["a"]["mae"]) == pytest.approx(tuple(want))


def test_importance_draws_once_per_feature(sequences):
    """Inside a function over arrays, noise would be drawn again for every horizon."""
    df = sc.feature_importance(sequences, {"m": np.ones((11, 2))}, ["a", "b", "c"], ["p", "q"])
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    drawing = [line for line in plan if "md5(" in line]
    assert drawing and not any("lambda" in line for line in drawing)


def test_early_stop_counts_rises_against_previous_epoch(spark):
    losses = [5, 4, 4.1, 4.2, 4.2, 4.3, 4.4, 4.5]
    hist = spark.createDataFrame([("r", i + 1, float(v)) for i, v in enumerate(losses)] +
                                 [("flat", i + 1, 1.0) for i in range(5)], "run string, epoch int, val_loss double")
    got = {r["run"]: (r["stop_epoch"], r["stopped"]) for r in sc.early_stop(hist, 3).collect()}
    assert got == {"r": (8, True), "flat": (5, False)}


def test_weights_round_trip(spark):
    root = tempfile.mkdtemp(prefix="weights-") + "/out"
    names, weights = ["intercept", "a.mean", "a.last"], np.arange(6.0).reshape(3, 2)
    save_model(weights_frame(spark, "007", names, weights), root)
    save_model(weights_frame(spark, "other", names, -weights), root)
    assert np.array_equal(load_model(spark, root, "007", names), weights)
    with pytest.raises(KeyError):
        load_model(spark, root, "missing", names)
