"""Forecast error reports over the stored forecasts of a panel folder.

Every report pairs each distinct forecast with its label (the entity's outcome
sum on the forecast's outcome date, 0.0 without bookings) and, for segmented
reports, with the categories of the entity's latest history row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.metrics import grouped_metrics
from cohortcast.operators import evaluation as ev
from cohortcast.operators.labels import distinct_forecasts
from cohortcast.plans.context import Panel
from cohortcast.spec import UNKNOWN


def model_error_report(spark: SparkSession, root: str) -> DataFrame:
    """The nine error metrics per model over all its entities and horizons."""
    return ev.regression_metrics(Panel.open(spark, root).labelled(), ["model"])


def funnel_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per model, horizon and the entity's last funnel state."""
    return ev.funnel_metrics(Panel.open(spark, root).labelled(segments=True))


def source_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per model, horizon and signup source of each product line."""
    return ev.source_metrics(Panel.open(spark, root).labelled(segments=True))


def source_funnel_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per model, horizon, product line source and funnel state."""
    return ev.source_metrics(Panel.open(spark, root).labelled(segments=True), by_funnel=True)


def decile_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per model, horizon and exact decile bin of the forecast."""
    return ev.quantile_metrics(Panel.open(spark, root).labelled(), buckets=10)


def approx_decile_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Decile-bin error metrics with sketched edges and exact bins."""
    return ev.quantile_metrics(Panel.open(spark, root).labelled(), buckets=10, approx=True)


def horizon_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Totals, total percentage error, MSE, MAE per model and horizon."""
    return ev.horizon_totals(Panel.open(spark, root).labelled())


def horizon_error_report(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE and MAE per model and horizon."""
    return ev.horizon_errors(Panel.open(spark, root).labelled())


def full_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Totals, funnel table and funnel-by-source tables per model and horizon."""
    return ev.evaluation_report(Panel.open(spark, root).labelled(segments=True))


def forecast_label_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per model and entity with forecasts and labels by horizon."""
    p = Panel.open(spark, root)
    return ev.prediction_table(distinct_forecasts(p.forecasts(), keep_null=True), p.labels(),
                               p.spec.horizons)


def forecasts_with_facts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct forecasts (null forecasts kept) with the entity's latest
    history row's time and categories."""
    p = Panel.open(spark, root)
    s = p.spec
    f = distinct_forecasts(p.forecasts(), keep_null=True).select("model", s.entity, "horizon", "y_pred")
    out = f.join(p.facts(with_time=True), s.entity, "left")
    return out.select("model", s.entity, "horizon", "y_pred", "fact_time", *s.categories)


def reflected_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts after the forecasters' negative-output reflection."""
    f = Panel.open(spark, root).forecasts().select("model", "entity_id", "horizon", "y_pred")
    return ev.reflect_negative(f)


def clamped_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Reflected forecasts with negative values set to zero."""
    f = Panel.open(spark, root).forecasts().select("model", "entity_id", "horizon", "y_pred")
    return ev.clamp_predictions(ev.reflect_negative(f))


def history_mean_error_by_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Error of a no-model baseline: each entity's mean history value as the
    forecast for every horizon, reported per horizon and last funnel state.

    Entities need a history row and an outcome row. One aggregation over the
    history gives the mean and the latest row's funnel; one over the outcomes
    gives the labels; both are keyed by entity and joined once.
    """
    p = Panel.open(spark, root)
    s = p.spec
    hist = p.history([s.entity, s.time, s.loaded, s.value, s.funnel])
    key = F.struct(F.col(s.time), F.col(s.loaded), F.col(s.funnel))
    per_entity = hist.groupBy(s.entity).agg(F.avg(s.value).alias("y_pred"),
                                            F.max(key).getField(s.funnel).alias("funnel"))
    rows = (per_entity.where(F.col("y_pred").isNotNull())
            .join(p.labels(), s.entity)
            .select(F.coalesce(F.col("funnel"), F.lit(UNKNOWN)).alias("funnel"), "y_pred",
                    F.posexplode("labels").alias("pos", "y_true"))
            .withColumn("horizon", (F.col("pos") + 1).cast("int")))
    return grouped_metrics(rows, ["horizon", "funnel"])


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per model and horizon: panel customers, how many of them have a stored
    forecast, and forecasts for customers without history."""
    p = Panel.open(spark, root)
    e = p.spec.entity
    known = p.history([e, p.spec.time]).select(e).distinct()
    total = known.count()
    forecasts = p.forecasts()
    made = forecasts.where("y_pred IS NOT NULL").select("model", e, "horizon").distinct()
    counts = made.join(known.withColumn("known", F.lit(True)), e, "left").groupBy("model", "horizon").agg(
        F.count("known").alias("known"), F.count_if(F.col("known").isNull()).alias("others"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(p.calendar.outcome)))).alias("horizon")
    asked = forecasts.select("model").distinct().select("model", steps)
    covered = F.coalesce("known", F.lit(0))
    return asked.join(counts, ["model", "horizon"], "left").select(
        "model", "horizon", F.lit(total).cast("bigint").alias("panel_entities"), covered.alias("forecast_entities"),
        (covered / F.lit(total or None)).alias("coverage"), F.coalesce("others", F.lit(0)).alias("without_history"))
