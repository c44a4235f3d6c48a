"""Linear forecaster over customer sequences: fitting, scoring, importance.

A sequence (``codes`` L x C, ``numerics`` L x N) is summarised per channel by
its mean over the steps and its last step. Forecasts are linear in these
inputs, one weight per input and horizon.

Fitting needs only the sums of products between inputs and labels. Spark adds
them up in one pass per split; the result is as large as the number of inputs,
whatever the number of customers. Scoring and importance are column
expressions, so nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions import random as rnd


def input_names(numeric_names: Sequence[str], category_names: Sequence[str]) -> list[str]:
    """Names of the weights: the intercept, then mean and last step of every channel."""
    channels = [*numeric_names, *category_names]
    return ["intercept", *(f"{c}.mean" for c in channels), *(f"{c}.last" for c in channels)]


def with_inputs(seq: DataFrame, k_col: str = "_k") -> DataFrame:
    """Add ``inputs``: mean over steps, then last step, of every channel.

    Codes are divided by their vocabulary size (``k_col``), which puts the most
    frequent label at 0 and unknown ones at 1.
    """
    steps = seq.withColumn("_steps", F.expr(
        f"transform(arrays_zip(numerics, codes), s -> concat(s.numerics, "
        f"transform(s.codes, (c, i) -> c / greatest({k_col}[i], 1))))"))
    mean = F.expr("transform(aggregate(slice(_steps, 2, size(_steps) - 1), _steps[0], "
                  "(a, s) -> zip_with(a, s, (x, y) -> x + y)), x -> x / size(_steps))")
    return steps.withColumn("inputs", F.concat(mean, F.element_at("_steps", -1))).drop("_steps")


def product_sums(seq: DataFrame, n_inputs: int, horizons: int) -> np.ndarray:
    """Sums over all rows of the products between 1, ``inputs`` and ``labels``."""
    size = 1 + n_inputs + horizons
    if seq.isEmpty():
        return np.zeros((size, size))
    row = F.concat(F.array(F.lit(1.0)), F.col("inputs"), F.col("labels"))
    vectors = MLUtils.convertVectorColumnsFromML(seq.select(array_to_vector(row).alias("row")), "row")
    return RowMatrix(vectors, numCols=size).computeGramianMatrix().toArray()


def mean_squared_error(sums: np.ndarray, weights: np.ndarray) -> float | None:
    """Loss of ``weights`` (intercept first, a column per horizon) on the rows
    that ``sums`` adds up; None without rows."""
    horizons = weights.shape[1]
    error = np.vstack([weights, -np.eye(horizons)])
    rows = sums[0, 0]
    return float(((sums @ error) * error).sum() / (rows * horizons)) if rows else None


def fit_forecaster(train: np.ndarray, val: np.ndarray, horizons: int, epochs: int = 25,
                   patience: int = 3) -> tuple[np.ndarray, list[tuple[int, float | None, float | None]]]:
    """Ridge-regression weights from the :func:`product_sums` of both splits.

    Epoch 0 forecasts the mean label of the training rows. Each later epoch
    halves the penalty on the weights, so forecasts follow the inputs more
    closely. Fitting stops after ``patience`` consecutive rises of the
    validation loss, and the weights with the smallest one are returned, with
    ``(epoch, train_loss, val_loss)`` per epoch. Without training rows all
    weights are 0; without validation rows the mean is kept.
    """
    n, size = train[0, 0], len(train) - horizons
    weights = np.zeros((size, horizons))
    if not n:
        return weights, [(0, None, mean_squared_error(val, weights))]
    mean = train[0] / n
    spread = train / n - np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(spread)[1:size], 0))
    # Inputs count in units of their deviation; constant ones don't count.
    scale = np.divide(1, deviation, out=np.zeros(size - 1), where=deviation > 1e-9)
    inputs = spread[1:size, 1:size] * np.outer(scale, scale)
    targets = spread[1:size, size:] * scale[:, None]
    history, best, rises, slopes = [], None, 0, np.zeros_like(targets)
    for epoch in range(epochs + 1):
        if epoch:
            penalty = 1000 * 0.5 ** (epoch - 1)
            slopes = np.linalg.solve(inputs + penalty * np.eye(size - 1), targets) * scale[:, None]
        now = np.vstack([mean[size:] - mean[1:size] @ slopes, slopes])
        loss = mean_squared_error(val, now)
        history.append((epoch, mean_squared_error(train, now), loss))
        if loss is None:
            return now, history
        rises = rises + 1 if epoch and loss > history[-2][2] else 0
        if best is None or loss < best:
            best, weights = loss, now
        if rises >= patience:
            break
    return weights, history


def _array(values: np.ndarray) -> str:
    """SQL literal of a (nested) array of doubles."""
    if np.ndim(values):
        return f"array({', '.join(_array(v) for v in values)})"
    return f"{float(values)!r}D"


def forecast(weights: np.ndarray) -> Column:
    """Scaled forecasts of all horizons from ``inputs``."""
    return F.expr(f"transform({_array(weights.T)}, w -> aggregate(zip_with(slice(w, 2, size(w) - 1), inputs, "
                  f"(a, x) -> a * x), w[0], (total, v) -> total + v))")


def predict(seq: DataFrame, weights: np.ndarray, clamp: bool = True, entity: str = "entity_id") -> DataFrame:
    """Long table ``(entity, horizon, y_true, y_pred)``; negative scaled
    forecasts become 0 when ``clamp``."""
    pairs = F.arrays_zip(F.col("labels").alias("y_true"), forecast(weights).alias("y_pred"))
    long = seq.select(entity, F.posexplode(pairs).alias("pos", "z"))
    y = F.col("z.y_pred")
    return long.select(entity, (F.col("pos") + 1).cast("int").alias("horizon"), F.col("z.y_true").alias("y_true"),
                       (F.greatest(y, F.lit(0.0)) if clamp else y).alias("y_pred"))


def early_stop(history: DataFrame, patience: int = 3, run: str = "run", epoch: str = "epoch",
               loss: str = "val_loss", last_epoch: int | None = None) -> DataFrame:
    """Per run: the first epoch completing ``patience`` consecutive rises of
    ``loss`` against the previous epoch; otherwise the last epoch and
    ``stopped`` false. The window per run holds one row per epoch."""
    w = Window.partitionBy(run).orderBy(epoch)
    rise = F.coalesce(F.col(loss) > F.lag(loss).over(w), F.lit(False))
    streak_id = F.sum(F.when(rise, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = history.withColumn("_rise", rise).withColumn("_grp", streak_id)
    df = df.withColumn("_streak", F.sum(F.col("_rise").cast("int")).over(
        Window.partitionBy(run, "_grp").orderBy(epoch).rowsBetween(Window.unboundedPreceding, 0)))
    agg = df.groupBy(run).agg(F.min(F.when(F.col("_streak") >= patience, F.col(epoch))).alias("_stop"),
                              F.max(epoch).alias("_last"))
    last = F.lit(last_epoch) if last_epoch is not None else F.col("_last")
    return agg.select(run, F.coalesce(F.col("_stop"), last).cast("int").alias("stop_epoch"),
                      F.col("_stop").isNotNull().alias("stopped"))


def feature_importance(seq: DataFrame, models: dict[str, np.ndarray], numeric_names: Sequence[str],
                       category_names: Sequence[str], k_col: str = "_k", seed: int = 0,
                       entity: str = "entity_id") -> DataFrame:
    """Mean over entities and horizons of the change in forecast error when one
    feature is replaced by noise at every step.

    Each entity and feature gets one draw: Normal(0.5, 0.1) for a numeric
    channel, a uniform code in ``0..K`` for a category. All models see the same
    draws. Forecasts are linear, so a replaced channel shifts them by its
    weights times the change of its mean and last step. ``mse`` compares squared
    errors, ``rmse`` and ``mae`` absolute ones (each entity is its own batch, so
    those two agree).
    """
    names, numbers = [*numeric_names, *category_names], len(numeric_names)
    size, parts = len(names), []
    key = F.concat("feature", F.lit(":"), F.col(entity))
    k = F.get(k_col, F.col("j") - numbers)
    draw = F.when(F.col("j") < numbers, rnd.normal(seed, "noise", key, 0.5, 0.1)).otherwise(
        rnd.randint(seed, "noise", key, k) / F.greatest(k, F.lit(1)))
    inputs = F.arrays_zip(F.array(*[F.lit(c) for c in names]).alias("feature"), F.slice("inputs", 1, size).alias("mean"),
                          F.slice("inputs", size + 1, size).alias("last"))
    for model, weights in models.items():
        error = F.zip_with(forecast(weights), "labels", lambda y, truth: y - truth)
        each = seq.select(entity, k_col, error.alias("error"), inputs.alias("channels")).select(
            entity, k_col, "error", F.posexplode("channels").alias("j", "c")).select(
            entity, k_col, "error", "j", "c.*")
        # A row per horizon: functions over arrays would be interpreted, and would
        # draw again for every horizon.
        moved = each.withColumn("draw", draw).select(
            "feature", "j", (F.col("draw") - F.col("mean")).alias("mean"), (F.col("draw") - F.col("last")).alias("last"),
            F.posexplode("error").alias("h", "was"))
        mean, last = (f"{_array(w)}[j][h]" for w in (weights[1:size + 1], weights[size + 1:]))
        errors = moved.select("feature", "h", "was", F.expr(f"was + ({mean} * mean + {last} * last)").alias("now"))
        absolute = F.avg(F.abs(F.abs("now") - F.abs("was")))
        parts.append(errors.groupBy(F.lit(model).alias("model"), "feature").agg(
            F.avg(F.abs(F.col("now") * F.col("now") - F.col("was") * F.col("was"))).alias("mse"), absolute.alias("rmse"),
            absolute.alias("mae"), F.count_if(F.col("h") == 0).alias("entities")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def rank_features(importance: DataFrame, by: str = "rmse") -> DataFrame:
    """Features per model, most important first; the name breaks ties."""
    w = Window.partitionBy("model").orderBy(F.desc_nulls_last(by), F.asc("feature"))
    return importance.withColumn("rank", F.row_number().over(w).cast("int"))
