"""Forecast error reports over labelled forecasts.

Input rows carry ``model``, ``entity_id``, ``horizon``, ``y_pred``, ``y_true``
and optional segment columns. Each report is one aggregation whose keys have
few values (models, horizons, segments), so partial aggregation shrinks the
data to a handful of rows per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.metrics import finish_metrics, grouped_metrics, metric_aggs, ratio
from cohortcast.operators.quantiles import interpolated_quantiles
from cohortcast.operators.util import materialize, small_table


def regression_metrics(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """n_rows and the nine metrics for any grouping."""
    return grouped_metrics(pred, list(by))


def funnel_metrics(pred: DataFrame, funnel: str = "funnel") -> DataFrame:
    """Metrics per model, horizon and last funnel state."""
    return grouped_metrics(pred, ["model", "horizon", funnel])


def _lines(pred: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Repeat each row once per product line with that line's source."""
    pairs = F.array(*[F.struct(F.lit(line).alias("line"), F.col(col).alias("source"))
                      for line, col in sources.items()])
    return pred.withColumn("_ls", F.explode(pairs)).select("*", "_ls.line", "_ls.source").drop("_ls")


def source_metrics(pred: DataFrame, sources: dict[str, str] | None = None,
                   by_funnel: bool = False, funnel: str = "funnel") -> DataFrame:
    """Metrics per model, horizon, product line and signup source (and funnel
    state when ``by_funnel``); every row counts once per line."""
    sources = sources or {"a": "source_a", "b": "source_b"}
    keys = ["model", "horizon", "line", "source"] + ([funnel] if by_funnel else [])
    return grouped_metrics(_lines(pred, sources), keys)


def horizon_totals(pred: DataFrame) -> DataFrame:
    """Per model and horizon: sums, total percentage error, MSE, MAE and total
    absolute error."""
    e = F.col("y_pred") - F.col("y_true")
    agg = pred.groupBy("model", "horizon").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("y_true").alias("label_sum"),
        F.sum("y_pred").alias("pred_sum"), F.sum(e).alias("_se"),
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.sum(F.abs(e)).alias("total_abs_error"))
    return agg.select("model", "horizon", "n_rows", "label_sum", "pred_sum",
                      ratio(F.abs(F.col("_se")), F.col("label_sum")).alias("total_error_percentage"),
                      "mse", "mae", "total_abs_error")


def horizon_errors(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """MSE, RMSE and MAE per grouping and horizon."""
    e = F.col("y_pred") - F.col("y_true")
    agg = pred.groupBy(*by, "horizon").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))
    return agg.select(*by, "horizon", "n_rows", "mse", F.sqrt("mse").alias("rmse"), "mae")


def evaluation_report(pred: DataFrame, sources: dict[str, str] | None = None,
                      funnel: str = "funnel") -> DataFrame:
    """Totals, funnel table and funnel-by-source tables in one pass.

    Each row is expanded into its four report groups (like grouping sets);
    columns a report does not group by are null."""
    sources = sources or {"source_a": "source_a", "source_b": "source_b"}
    null = F.lit(None).cast("string")
    groups = [F.struct(F.lit("total").alias("report"), null.alias("funnel"), null.alias("source")),
              F.struct(F.lit("funnel").alias("report"), F.col(funnel).alias("funnel"), null.alias("source"))]
    groups += [F.struct(F.lit(name).alias("report"), F.col(funnel).alias("funnel"), F.col(col).alias("source"))
               for name, col in sources.items()]
    expanded = (pred.select("model", "horizon", "y_true", "y_pred", F.explode(F.array(*groups)).alias("_g"))
                .select("model", "horizon", "y_true", "y_pred", "_g.report", "_g.funnel", "_g.source"))
    return grouped_metrics(expanded, ["model", "horizon", "report", "funnel", "source"])


def quantile_edges(pred: DataFrame, buckets: int = 10, approx: bool = False,
                   accuracy: int = 10000, keys: Sequence[str] = ("model", "horizon")) -> DataFrame:
    """Distinct quantile edges of ``y_pred`` per group at ``k / buckets``.

    Exact edges interpolate linearly at position ``q (N - 1)`` of the sorted
    values (see :mod:`cohortcast.operators.quantiles`). Approximate edges come
    from ``percentile_approx``, whose sketch has bounded size; with
    ``accuracy`` 10000 an edge's rank is within N / 10000 of its target.
    """
    if approx:
        edges = F.percentile_approx("y_pred", F.array(*[F.lit(k / buckets) for k in range(buckets + 1)]), accuracy)
        return pred.groupBy(*keys).agg(F.array_distinct(F.array_sort(edges)).alias("edges"))
    found = interpolated_quantiles(pred, keys, buckets, "y_pred")
    return found.select(*keys, F.array_distinct(F.array_sort("quantiles")).alias("edges"))


def quantile_metrics(pred: DataFrame, buckets: int = 10, approx: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Metrics per model, horizon and quantile bin of the forecast.

    A row's bin is the number of interior edges strictly below its forecast:
    bins are closed on the right, the first includes the minimum, and equal
    forecasts always share a bin. The edge table has one row per group and is
    joined back on the group keys.
    """
    pred = materialize(pred.select("model", "horizon", "y_pred", "y_true"), "forecasts")
    edges = small_table(quantile_edges(pred, buckets, approx, accuracy))
    interior = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    binned = (pred.join(edges, ["model", "horizon"])
              .withColumn("bin", F.size(F.filter(interior, lambda e: e < F.col("y_pred"))))
              .withColumn("lower", F.element_at("edges", F.col("bin") + 1))
              .withColumn("upper", F.coalesce(F.try_element_at(F.col("edges"), F.col("bin") + 2),
                                              F.element_at("edges", F.col("bin") + 1))))
    keys = ["model", "horizon", "bin", "lower", "upper"]
    return finish_metrics(binned.groupBy(*keys).agg(*metric_aggs()), keys)


def prediction_table(forecasts: DataFrame, labels: DataFrame, horizons: int = 12,
                     entity: str = "entity_id") -> DataFrame:
    """One wide row per (model, entity): ``pred_h`` and ``true_h`` for each
    horizon. Joining first on the entity lets the per-(model, entity)
    aggregation reuse the join's partitioning."""
    joined = forecasts.select("model", entity, "horizon", "y_pred").join(labels, entity, "left")
    preds = [F.max(F.when(F.col("horizon") == h, F.col("y_pred"))).alias(f"pred_{h}")
             for h in range(1, horizons + 1)]
    wide = joined.groupBy("model", entity).agg(*preds, F.first("labels").alias("labels"))
    trues = [F.coalesce(F.try_element_at(F.col("labels"), F.lit(h)), F.lit(0.0)).alias(f"true_{h}")
             for h in range(1, horizons + 1)]
    return wide.select("model", entity, *[f"pred_{h}" for h in range(1, horizons + 1)], *trues)


def reflect_negative(df: DataFrame, threshold: float = -0.6, coefficient: float = -0.001,
                     col: str = "y_pred") -> DataFrame:
    """Multiply forecasts below ``threshold`` by ``coefficient`` (the output
    stage of the sequence forecasters); null stays null."""
    c = F.col(col)
    return df.withColumn(col, F.when(c < threshold, c * coefficient).otherwise(c))


def clamp_predictions(df: DataFrame, col: str = "y_pred") -> DataFrame:
    """Negative forecasts become 0.0; null stays null (``greatest`` would not
    keep it)."""
    c = F.col(col)
    return df.withColumn(col, F.when(c < 0, F.lit(0.0)).otherwise(c))
