"""Forecast error metrics as aggregate expressions.

With ``e = y_pred - y_true`` over a group of rows:

* ``label_sum``, ``pred_sum``: sums of the true and forecast values
* ``total_error_percentage`` and ``mape``: ``|sum(e)| / sum(y_true)`` (a ratio)
* ``total_abs_error``: ``sum(|e|)``
* ``rmse``: ``sqrt(avg(e * e))``; ``avg_abs_error``: ``avg(|e|)``
* ``normalized_rmse`` and ``normalized_mae``: ``rmse`` and ``avg_abs_error``
  divided by ``avg(y_true)``

A ratio is null when its denominator is 0. All are algebraic aggregates, so
Spark combines them map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_COLUMNS = (
    "label_sum", "pred_sum", "total_error_percentage", "total_abs_error", "rmse",
    "avg_abs_error", "mape", "normalized_rmse", "normalized_mae",
)


def _err(y_true: str, y_pred: str) -> Column:
    return F.col(y_pred) - F.col(y_true)


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def metric_aggs(y_true: str = "y_true", y_pred: str = "y_pred", with_count: bool = True) -> list[Column]:
    """Aggregates producing ``n_rows`` (optional) and the nine metrics."""
    e = _err(y_true, y_pred)
    out = [F.count(F.lit(1)).alias("n_rows")] if with_count else []
    return out + [
        F.sum(y_true).alias("_sy"), F.sum(y_pred).alias("_sp"), F.sum(e).alias("_se"),
        F.sum(F.abs(e)).alias("_sae"), F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("_mae"),
        F.avg(y_true).alias("_my"),
    ]


def finish_metrics(df, keys: list[str], with_count: bool = True):
    """Turn the partial sums of :func:`metric_aggs` into the nine metrics."""
    rmse = F.sqrt(F.col("_mse"))
    tep = ratio(F.abs(F.col("_se")), F.col("_sy"))
    cols = [F.col(k) for k in keys] + ([F.col("n_rows")] if with_count else []) + [
        F.col("_sy").alias("label_sum"),
        F.col("_sp").alias("pred_sum"),
        tep.alias("total_error_percentage"),
        F.col("_sae").alias("total_abs_error"),
        rmse.alias("rmse"),
        F.col("_mae").alias("avg_abs_error"),
        tep.alias("mape"),
        ratio(rmse, F.col("_my")).alias("normalized_rmse"),
        ratio(F.col("_mae"), F.col("_my")).alias("normalized_mae"),
    ]
    return df.select(*cols)


def grouped_metrics(df, keys: list[str], y_true: str = "y_true", y_pred: str = "y_pred"):
    """The nine metrics with ``n_rows`` for each group of ``keys``."""
    return finish_metrics(df.groupBy(*keys).agg(*metric_aggs(y_true, y_pred)), keys)
