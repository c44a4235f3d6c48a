"""Jobs that put stored forecasts to use: who matters most, how far a forecast
can be trusted, and which ones need to be made again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.curation import curate_snapshots, quarantine_reason, snapshot_versions
from cohortcast.operators.labels import label_array
from cohortcast.operators.quantiles import values_at_ranks
from cohortcast.operators.sampling import hash_key, ordered_rank
from cohortcast.operators.util import materialize, small_table
from cohortcast.plans.cohorts import DEFAULT_SEED
from cohortcast.plans.context import Panel
from cohortcast.session import work_path
from cohortcast.spec import UNKNOWN


def number(column: str) -> Column:
    """A numeric column with null and NaN as 0."""
    return F.coalesce(F.nanvl(column, F.lit(None).cast("double")), F.lit(0.0))


def landed_rows(p: Panel) -> DataFrame:
    """Landed snapshots of known customers on history dates."""
    return p.snapshots.where(quarantine_reason(p.calendar, p.spec).isNull())


def customer_value_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the value forecast after the last snapshot, best first.

    The first horizon's date is the last snapshot's and counts as past. Ranks and
    running shares are exact for any number of customers: rows are sorted in
    ranges, not gathered per model. Values have four decimals and are added as
    decimals, so a total of zero is recognised and gives null shares.
    """
    p = Panel.open(spark, root)
    s = p.spec
    ahead = F.sum(F.when(F.col("horizon") > 1, number("y_pred")).otherwise(0.0))
    future = p.forecasts().distinct().groupBy("model", s.entity).agg(F.round(ahead, 4).cast("decimal(28,4)").alias("future"))
    rows = curate_snapshots(landed_rows(p).select(s.entity, s.time, s.loaded, s.value), s)
    past = rows.groupBy(s.entity).agg(F.sum(number(s.value)).alias("past_value"))
    values = materialize(future.join(past, s.entity, "left"), "customer-values")
    totals = small_table(values.groupBy("model").agg(F.sum("future").cast("double").alias("total")))
    ranked = ordered_rank(values, ["model"], [F.desc("future"), F.asc(s.entity)], total="future").join(totals, "model")
    return ranked.select(
        "model", s.entity, F.coalesce("past_value", F.lit(0.0)).alias("past_value"), F.col("future").cast("double").alias("future_value"),
        "rank", F.when(F.col("total") != 0, F.col("running").cast("double") / F.col("total")).alias("cumulative_share"))


def outdated_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Per model and customer: dates whose rows are new or have changed since the
    customer was first scored.

    Rows are reduced to a hash per version before they meet the forecasts. The
    version known at scoring is the latest one loaded by then.
    """
    p = Panel.open(spark, root)
    s = p.spec
    scored = materialize(p.forecasts().groupBy("model", s.entity).agg(F.min("scored_at").alias("since")), "scored")
    versions = snapshot_versions(landed_rows(p).join(scored.select(s.entity).distinct(), s.entity, "left_semi"), s)
    version = F.struct(s.loaded, "state")
    dates = versions.join(scored, s.entity).groupBy("model", s.entity, s.time).agg(
        F.max(version).alias("current"), F.max(F.when(F.col(s.loaded) <= F.col("since"), version)).alias("known"))
    counts = dates.groupBy("model", s.entity).agg(
        F.count("known").alias("known_dates"), F.count("current").alias("current_dates"),
        F.count_if(F.col("known").isNull()).alias("new_dates"),
        F.count_if(F.col("known.state") != F.col("current.state")).alias("changed_dates"))
    names = ("known_dates", "current_dates", "new_dates", "changed_dates")
    out = scored.join(counts, ["model", s.entity], "left").select("model", s.entity, *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    return out.withColumn("rescore", F.col("new_dates") + F.col("changed_dates") > 0)


def forecast_ranges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A range around every forecast that should hold the true value nine times
    in ten.

    Customers are split in halves. The range of one half is as wide as the errors
    of the other half with the same model, horizon and funnel state, so nobody's own
    outcomes move it. Groups that are too small get none. ``out`` is a new folder for
    the ``ranges`` and their ``coverage``: the share of true values inside, per
    model and horizon.
    """
    out = out or work_path(spark, "ranges")
    p = Panel.open(spark, root)
    s = p.spec
    group = ["model", "horizon", "funnel"]
    forecasts = p.forecasts().distinct().where("y_pred IS NOT NULL AND NOT isnan(y_pred)").select("model", s.entity, "horizon", "y_pred")
    labels = label_array(p.outcomes().withColumn(s.value, number(s.value)), s)
    rows = curate_snapshots(landed_rows(p).select(s.entity, s.time, s.loaded, s.funnel), s)
    states = rows.groupBy(s.entity).agg(F.max(F.struct(s.time, s.funnel)).getField(s.funnel).alias("funnel"))
    half = F.when(hash_key(DEFAULT_SEED, ":half:", s.entity) < "8", 0).otherwise(1)
    known = materialize(forecasts.join(labels, s.entity, "left").join(states, s.entity, "left").select(
        "model", s.entity, "horizon", F.coalesce("funnel", F.lit(UNKNOWN)).alias("funnel"), half.alias("half"), "y_pred",
        F.coalesce(F.try_element_at("labels", F.col("horizon")), F.lit(0.0)).alias("y_true")), "forecast-errors")

    def place(n: Column) -> Column:
        k = F.floor((9 * (n + 1) + 9) / 10).cast("long")
        return F.filter(F.array(k), lambda x: x <= n)

    errors = known.select(*group, (1 - F.col("half")).alias("half"), F.abs(F.col("y_true") - F.col("y_pred")).alias("value"))
    radii = small_table(values_at_ranks(errors, [*group, "half"], place).select(*group, "half", F.col("value").alias("radius")))
    ranges = known.join(radii, [*group, "half"], "left").withColumns(
        {"lower": F.col("y_pred") - F.col("radius"), "upper": F.col("y_pred") + F.col("radius")})
    ranges.write.parquet(f"{out}/ranges")
    stored = spark.read.parquet(f"{out}/ranges")
    inside = F.avg(F.col("y_true").between(F.col("lower"), F.col("upper")).cast("double"))
    stored.groupBy("model", "horizon").agg(F.count("radius").alias("forecasts"), inside.alias("inside")).write.parquet(f"{out}/coverage")
    return stored.select("model", s.entity, "horizon", "funnel", "half", "y_pred", "radius", "lower", "upper")
