"""Forecasts of all customers: facts by hand, and accuracy on unseen customers."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cohortcast.operators.valuation import INPUTS, customer_facts, fit_value_model, forecast_values, smallest_labels
from cohortcast.plans.valuation import forecast_customers
from cohortcast.spec import PanelSpec

from tests.conftest import data_dir


def test_facts_by_hand(spark):
    day = lambda step, late=0: (dt.datetime(2025, 1, 1) + dt.timedelta(30 * step), dt.datetime(2025, 1, 2 + late) + dt.timedelta(30 * step))
    rows = [
        ("a", *day(10), 10, 20.0, 0.0, 30.0, 3.0, "ACTIVE_USER"), ("a", *day(11), 11, 99.0, 0.0, 31.0, 3.0, "ACTIVE_USER"),
        ("a", *day(11, 5), 11, 40.0, 1.0, 31.0, 7.0, "ACTIVE_SUBSCRIBER"), ("b", *day(2), 2, None, None, None, None, None),
    ]
    fields = "entity_id string, snapshot_time timestamp_ntz, loaded_at timestamp_ntz, step int, value double, trials double, tenure double, used double, funnel string"
    spec = PanelSpec(numerics=("value", "trials", "tenure", "used"), categories=("funnel",))
    got = {r["entity_id"]: r for r in customer_facts(spark.createDataFrame(rows, fields), spec).collect()}
    # The reload counts: 40 paid last, four thirds of the mean of two months.
    assert got["a"]["level"] == 40 and [got["a"][c] for c in INPUTS[:-1]] == [4, 1, 2, 2, 5, 2, 1, 3]
    assert got["b"]["level"] == 10 and [got["b"][c] for c in INPUTS[:-1]] == [0, 10, 0, 0, 0, -1, 0, 0]


def test_unseen_customers_are_forecast_better_than_by_the_mean(spark):
    out = tempfile.mkdtemp(prefix="valuation-") + "/out"
    got = forecast_customers(spark, data_dir("0.1"), out)
    customers = got.select("entity_id").distinct().count()
    assert got.count() == 12 * customers and got.where("y_pred IS NULL OR isnan(y_pred)").count() == 0
    errors = spark.read.parquet(f"{out}/errors")
    total = errors.agg(*(F.sum(F.col("customers") * F.col(c)).alias(c) for c in errors.columns if c[0] == "m")).first()
    assert errors.count() == 12 and errors.first()["customers"] > 1000
    assert total["mse"] < 0.6 * total["mse_of_mean"] and total["mae"] < 0.8 * total["mae_of_mean"]


def test_without_customers_to_learn_from(spark):
    fields = "entity_id string, level double, labels array<double>, " + ", ".join(f"{c} double" for c in INPUTS[:-1])
    one = spark.createDataFrame([("a", 5.0, None, *[1.0] * 8)], fields)
    assert fit_value_model(one.limit(0), 2) is None
    forecasts = forecast_values(one, None, smallest_labels(one.limit(0), 2), 2).collect()
    assert [(r["horizon"], r["y_pred"]) for r in forecasts] == [(1, 0.0), (2, 0.0)]
