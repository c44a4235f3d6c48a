"""Forecaster jobs: fit, store, score, evaluate and explain sequence models.

Inputs are the stored sequence sets of every entity. Training and validation
use sequences without the current-value channel and without entities whose
last state is active subscriber; the test split keeps them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import evaluation as ev
from cohortcast.operators import scoring as sc
from cohortcast.operators.features import inverse_scale
from cohortcast.operators.sequences import drop_value_channel, filter_last_state
from cohortcast.operators.util import materialize
from cohortcast.plans.sequence_sets import build_sequence_table, vocabulary_sizes
from cohortcast.session import work_path
from cohortcast.sources.models import load_model, save_model, weights_frame
from cohortcast.spec import ACTIVE_SUBSCRIBER

MODEL = "linear"


@dataclass
class ModelInputs:
    train: DataFrame
    val: DataFrame
    test: DataFrame
    numeric_names: tuple[str, ...]
    category_names: tuple[str, ...]
    label_stats: list          # (horizon, lo, hi)

    @property
    def names(self) -> list[str]:
        return sc.input_names(self.numeric_names, self.category_names)


def model_inputs(spark: SparkSession, root: str) -> ModelInputs:
    prep, seq, stats = build_sequence_table(spark, root, with_stats=True)
    s = prep.panel.spec
    sizes, _ = vocabulary_sizes(prep)
    inputs = sc.with_inputs(drop_value_channel(seq).join(sizes, "cohort"))
    inputs = materialize(inputs.select("entity_id", "split", s.funnel, "inputs", "labels", "_k"), "model-input")
    st = stats.first()
    n = len(s.numerics)
    label_stats = [(h, st["lo"][n + h - 1], st["hi"][n + h - 1]) for h in range(1, len(prep.label_names) + 1)] if st else []

    def part(name):
        df = inputs.where(F.col("split") == name)
        return df if name == "test" else filter_last_state(df, ACTIVE_SUBSCRIBER, keep=False)
    return ModelInputs(part("train"), part("validation"), part("test"), tuple(s.numerics[1:]), tuple(s.categories), label_stats)


def _fit(mi: ModelInputs, epochs: int = 25):
    horizons = len(mi.label_stats)
    sums = [sc.product_sums(part, len(mi.names) - 1, horizons) for part in (mi.train, mi.val)]
    return sc.fit_forecaster(*sums, horizons, epochs)


def forecaster_loss_history(spark: SparkSession, root: str, epochs: int = 25) -> DataFrame:
    """Train and validation loss per epoch of a fitted forecaster; epoch 0
    forecasts the training mean."""
    _, history = _fit(model_inputs(spark, root), epochs)
    return spark.createDataFrame([(MODEL, *h) for h in history], "run string, epoch int, train_loss double, val_loss double")


def stored_model_weights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit a forecaster, store its weights, load them by model name and score
    the test split with the loaded weights."""
    out = out or work_path(spark, "models")
    mi = model_inputs(spark, root)
    save_model(weights_frame(spark, MODEL, mi.names, _fit(mi)[0]), out)
    return sc.predict(mi.test, load_model(spark, out, MODEL, mi.names))


def clamped_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test forecasts with negative scaled values clamped, paired with labels."""
    mi = model_inputs(spark, root)
    return sc.predict(mi.test, _fit(mi)[0])


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Fit with early stopping, score the test split, unscale forecasts and
    labels to value units, and report errors per horizon."""
    mi = model_inputs(spark, root)
    pred = sc.predict(mi.test, _fit(mi)[0])
    # One statistics row per horizon.
    stats = F.broadcast(spark.createDataFrame(mi.label_stats, "horizon int, lo double, hi double"))
    raw = pred.join(stats, "horizon").select(
        F.lit(MODEL).alias("model"), "entity_id", "horizon",
        inverse_scale(F.col("y_true"), F.col("lo"), F.col("hi")).alias("y_true"),
        inverse_scale(F.col("y_pred"), F.col("lo"), F.col("hi")).alias("y_pred"))
    return ev.horizon_totals(raw.where(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull()))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: mean change in per-entity forecast error when the feature
    is replaced by noise (test entities that are not active subscribers)."""
    mi = model_inputs(spark, root)
    test = filter_last_state(mi.test, ACTIVE_SUBSCRIBER, keep=False)
    return sc.feature_importance(test, {MODEL: _fit(mi)[0]}, mi.numeric_names, mi.category_names)


def ranked_features(spark: SparkSession, root: str) -> DataFrame:
    """Features ordered by importance per model, name breaking ties."""
    return sc.rank_features(feature_importance(spark, root))
