"""Forecast what every customer of the panel will be worth."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import valuation as va
from cohortcast.operators.sampling import split_entities
from cohortcast.operators.util import materialize
from cohortcast.plans.context import Panel
from cohortcast.plans.cohorts import DEFAULT_SEED
from cohortcast.session import work_path
from cohortcast.spec import ANONYMOUS


def customer_rows(p: Panel, seed: int = DEFAULT_SEED) -> DataFrame:
    """Facts, ``split`` and ``labels`` of every customer with a history row."""
    s = p.spec
    history = p.history([s.entity, s.time, s.loaded, *s.numerics, *s.categories]).where(F.col(s.entity) != ANONYMOUS)
    facts = materialize(va.customer_facts(history, s), "customers")
    split = split_entities(facts.select(s.entity), seed, entity=s.entity)
    return materialize(facts.join(split, s.entity).join(p.labels(), s.entity, "left"), "labelled-customers")


def held_out_errors(forecasts: DataFrame) -> DataFrame:
    """Errors per horizon on test customers, beside those of forecasting the
    mean label of the training customers."""
    error = lambda forecast: F.col(forecast) - F.col("y_true")
    both = [(name, error(c)) for name, c in (("", "y_pred"), ("_of_mean", "mean_label"))]
    return forecasts.where("split = 'test'").groupBy("horizon").agg(
        F.count("*").alias("customers"), *(F.avg(e * e).alias(f"mse{n}") for n, e in both), *(F.avg(F.abs(e)).alias(f"mae{n}") for n, e in both))


def forecast_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn from the outcomes of training customers and forecast all.

    ``out`` is a new folder for the ``model``, the ``forecasts`` with what came
    true, and the ``errors`` per horizon on test customers. Forecasts are made
    with the stored model. Returns ``entity_id``, ``split``, ``horizon`` and
    ``y_pred``.
    """
    out = out or work_path(spark, "valuation")
    p = Panel.open(spark, root)
    horizons = len(p.calendar.outcome)
    rows = customer_rows(p)
    train = rows.where("split = 'train'")
    model = va.fit_value_model(train, horizons)
    if model is not None:
        model.save(f"{out}/model")
        model = GBTRegressionModel.load(f"{out}/model")
    floors = materialize(va.smallest_labels(train, horizons), "floors")
    forecasts = va.forecast_values(rows, model, floors, horizons)
    columns = [F.col(p.spec.entity).alias("entity_id"), "split", F.col("horizon").cast("int"), "y_pred", "y_true", "mean_label"]
    forecasts.select(*columns).write.parquet(f"{out}/forecasts")
    stored = spark.read.parquet(f"{out}/forecasts")
    held_out_errors(stored).write.parquet(f"{out}/errors")
    return stored.select("entity_id", "split", "horizon", "y_pred")
