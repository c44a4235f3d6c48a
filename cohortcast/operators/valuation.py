"""Forecast the value of every customer, however short the history.

A customer's outcomes are learned in units of the customer's own level: what
they usually paid. Boosted trees learn which share of that level a horizon
brings, given the state, recency and payment habits; a large customer is then
forecast like a small one of the same habits, in proportion.

Trees see a few small whole numbers per customer. Customers who look the same
are merged before fitting, so the learner's input grows with the number of
different situations, not with customers, and the order of rows has no effect.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.util import materialize
from cohortcast.spec import PanelSpec

#: Whole-number descriptions of a customer that the trees split on, and the horizon.
INPUTS = ("state", "absent", "paid_months", "recent_months", "trend", "tenure_years", "on_trial", "activity", "horizon")
#: Level of customers who never paid.
NEWCOMER_LEVEL = 10.0


def _of_step(column: str, step: int) -> Column:
    return F.max(F.when(F.col("step") == step, F.struct("loaded", column)))[column]


def customer_facts(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per customer: the ``level`` and the whole-number inputs.

    ``history`` holds the panel's history rows with ``step``. Of several rows
    for a date the one landed last counts. Everything comes from map-side
    combined aggregates over the dates.
    """
    s, steps = spec, range(1, spec.history + 1)
    used = [F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in s.numerics[3:]]
    activity = F.aggregate(F.array(*used), F.lit(0.0), lambda a, b: a + b) if used else F.lit(0.0)
    rows = history.select(s.entity, "step", F.col(s.loaded).alias("loaded"), F.nanvl(F.col(s.value), F.lit(None)).alias("value"),
                          F.struct(F.col(s.funnel).alias("state"), F.col("tenure"), F.col("trials"), activity.alias("used")).alias("latest"))
    values = F.array(*(_of_step("value", i) for i in steps))
    facts = rows.groupBy(s.entity).agg(values.alias("values"), F.max(F.struct("step", "loaded", "latest")).alias("last"))
    paid = F.filter("values", lambda v: v > 0)
    total = F.aggregate(paid, F.lit(0.0), lambda a, b: a + b)
    latest = F.element_at("values", F.col("last.step"))
    level = F.when(latest > 0, latest).when(F.size(paid) > 0, total / F.size(paid)).otherwise(NEWCOMER_LEVEL)
    recent = F.size(F.filter(F.slice("values", s.history - 2, 3), lambda v: v > 0))
    state = F.coalesce(F.array_position(F.array(*map(F.lit, s.states)), F.col("last.latest.state")), F.lit(0))
    whole = {
        "state": state, "absent": s.history - F.col("last.step"), "paid_months": F.size(paid), "recent_months": recent,
        "trend": F.when(F.coalesce(latest, F.lit(0.0)) > 0, F.least(F.floor(4 * latest * F.size(paid) / total), F.lit(12))).otherwise(0),
        "tenure_years": F.when(F.col("last.latest.tenure").isNull(), -1).otherwise(F.least(F.floor(F.col("last.latest.tenure") / 12), F.lit(9))),
        "on_trial": (F.coalesce(F.col("last.latest.trials"), F.lit(0.0)) > 0),
        "activity": F.least(F.floor(F.log2(1 + F.greatest(F.col("last.latest.used"), F.lit(0.0)))), F.lit(12)),
    }
    return facts.select(s.entity, level.alias("level"), *(c.cast("double").alias(n) for n, c in whole.items()))


def _per_horizon(customers: DataFrame, horizons: int) -> DataFrame:
    """One row per customer and horizon; customers without outcomes have labels of 0."""
    labels = F.coalesce("labels", F.array_repeat(F.lit(0.0), horizons))
    long = customers.select("*", F.posexplode(labels).alias("_at", "y_true")).drop("labels")
    return long.withColumn("horizon", F.col("_at") + 1).drop("_at")


def fit_value_model(train: DataFrame, horizons: int, trees: int = 20, depth: int = 5) -> GBTRegressionModel | None:
    """Fit on customers (see :func:`customer_facts`) with their ``labels``;
    None without customers."""
    share = F.col("y_true") / F.col("level")
    merged = _per_horizon(train, horizons).groupBy(*INPUTS).agg(F.avg(share).alias("share"), F.count("*").cast("double").alias("weight"))
    merged = materialize(merged, "situations")
    if merged.isEmpty():
        return None
    vectors = VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(merged)
    # Split points are taken from a sample beyond maxBins ** 2 rows only.
    learner = GBTRegressor(labelCol="share", weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=0.2, maxBins=1024, seed=1)
    return learner.fit(vectors)


def smallest_labels(train: DataFrame, horizons: int) -> DataFrame:
    """Per ``horizon`` the smallest label and the ``mean_label`` of ``train``."""
    return _per_horizon(train, horizons).groupBy("horizon").agg(F.min("y_true").alias("floor"), F.avg("y_true").alias("mean_label"))


def forecast_values(customers: DataFrame, model: GBTRegressionModel | None, floors: DataFrame, horizons: int) -> DataFrame:
    """Forecast every customer and horizon, never below the ``floor`` of
    :func:`smallest_labels`. Without a model all forecasts are 0."""
    long = _per_horizon(customers, horizons).join(F.broadcast(floors), "horizon", "left")  # one row per horizon
    if model is None:
        return long.withColumn("y_pred", F.lit(0.0))
    scored = model.transform(VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(long))
    return scored.withColumn("y_pred", F.greatest(F.col("prediction") * F.col("level"), "floor")).drop("features", "prediction")
