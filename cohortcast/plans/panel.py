"""Jobs over the snapshot panel alone: monitoring, complete histories,
sampling, splitting, raw sequences and their padding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.operators import curation, drift, profile, sampling
from cohortcast.operators import sequences as sq
from cohortcast.operators.cohort import rule_validity
from cohortcast.plans.context import Panel
from cohortcast.session import work_path
from cohortcast.sources.dated import read_dates, write_dates
from cohortcast.sources.panel import read_outcomes
from cohortcast.sources.partitions import write_partitions


def date_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, entities, repeats, missing values and load delay per history date."""
    p = Panel.open(spark, root)
    return profile.snapshot_date_profile(p.history(), p.spec)


def distinct_entities_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Sketched count of distinct entities per history date."""
    p = Panel.open(spark, root)
    return profile.approx_distinct_entities(p.history([p.spec.entity, p.spec.time]), p.spec)


def funnel_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entities per (step, from state, to state) between consecutive dates."""
    p = Panel.open(spark, root)
    s = p.spec
    return profile.funnel_transitions(p.history([s.entity, s.time, s.loaded, s.funnel]), s)


def complete_history_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities with one row on each of the history dates and no other rows."""
    p = Panel.open(spark, root)
    return profile.complete_entities(p.history([p.spec.entity, p.spec.time]), p.spec)


def sampled_complete_entities(spark: SparkSession, root: str, cap: int = 120_000, seed: int = 3) -> DataFrame:
    """Reproducible sample of ``min(cap, total)`` complete entities with rank."""
    ents = complete_history_entities(spark, root).select("entity_id")
    return sampling.sample_entities(ents, cap, seed).select("entity_id", "rank")


def split_sampled_entities(spark: SparkSession, root: str, cap: int = 120_000, seed: int = 3) -> DataFrame:
    """Exact 70/10/20 split of the sampled complete entities."""
    sample = sampled_complete_entities(spark, root, cap, seed)
    return sampling.split_entities(sample, seed).select("entity_id", "split")


def outcome_rows_on_dates(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Outcome rows on the listed outcome dates (default: all of them)."""
    return read_outcomes(spark, root, dates)


def raw_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered history steps per entity with 1 to 12 rows."""
    p = Panel.open(spark, root)
    s = p.spec
    return sq.assemble_sequences(p.history([s.entity, s.time, s.loaded, *s.numerics, *s.categories]), s)


def zero_padded_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Numeric steps left-padded with zero vectors to 12 steps."""
    p = Panel.open(spark, root)
    return sq.pad_numeric(raw_sequences(spark, root), p.spec)


def new_user_padded_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category steps of short new-user histories with empty steps in front."""
    p = Panel.open(spark, root)
    return sq.pad_new_users(raw_sequences(spark, root), p.spec)


def lapsed_user_padded_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category steps of other short histories with inactive copies appended."""
    p = Panel.open(spark, root)
    return sq.pad_lapsed_users(raw_sequences(spark, root), p.spec)


def current_panel(p: Panel, out: str | None = None) -> DataFrame:
    """Curate the landed snapshots into ``out/panel``, a folder per date, and
    return the stored rows. Rows left out go to ``out/quarantine`` with their
    ``reason``; ``read_latest`` returns those of the last run."""
    out = out or work_path(p.spark, "current")
    landed = p.snapshots.withColumn("reason", curation.quarantine_reason(p.calendar, p.spec))
    write_partitions(landed.where("reason IS NOT NULL"), f"{out}/quarantine", ["reason"])
    write_dates(curation.curate_snapshots(landed.where("reason IS NULL").drop("reason"), p.spec), f"{out}/panel", p.spec.time)
    return read_dates(p.spark, f"{out}/panel", p.snapshots)


def curated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The current panel, one row per customer and date, with the counters as
    one array."""
    p = Panel.open(spark, root)
    s = p.spec
    return current_panel(p).select(s.entity, s.time, s.loaded, *s.numerics[:3], F.array(*s.numerics[3:]).alias("counters"),
                                   *s.categories)


def cohort_value_curves(spark: SparkSession, root: str) -> DataFrame:
    """Paying members and value so far of every valid cohort rule, over the 12
    history dates and the 11 outcome dates after them.

    Membership depends only on the states on the first two dates. Customers are
    therefore added up per pair of states first, and the few sums are then
    given to the rules that name the pair.
    """
    p = Panel.open(spark, root)
    s, days = p.spec, [*p.calendar.history, *p.calendar.outcome[1:]]
    step = p.calendar.history_step(F.col(s.time))
    past = current_panel(p).select(s.entity, s.value, s.funnel, step.alias("step"))
    known = past.groupBy(s.entity).agg(
        F.max(F.when(F.col("step") == 1, F.col(s.funnel))).alias("before"),
        F.max(F.when(F.col("step") == 2, F.col(s.funnel))).alias("after"),
        F.array(*[F.coalesce(F.max(F.when(F.col("step") == i, F.col(s.value))), F.lit(0.0))
                  for i in range(1, s.history + 1)]).alias("past")).where("before IS NOT NULL AND after IS NOT NULL")
    none = F.array_repeat(F.lit(0.0), s.horizons)
    later = F.slice(F.coalesce("labels", none), 2, s.horizons - 1)
    values = known.join(p.labels(), s.entity, "left").select("before", "after", F.posexplode(F.concat("past", later)).alias("at", "v"))
    sums = values.groupBy("before", "after", "at").agg(F.count("*").alias("n"), F.count_if(F.col("v") > 0).alias("paying"),
                                                       F.sum("v").alias("value"))
    rules = rule_validity(p.table("cohort_rules")).where("valid")
    dates = F.posexplode(F.array(*[F.lit(d) for d in days])).alias("at", "snapshot_date")
    named = rules.select("cohort", "initial", "converted", dates)
    pairs = named.select("*", F.explode_outer(F.array_distinct("initial")).alias("before")).select(
        "*", F.explode_outer(F.array_distinct("converted")).alias("after"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    curve = pairs.join(sums, ["before", "after", "at"], "left").groupBy("cohort", "at", "snapshot_date").agg(
        total("n").alias("entities"), total("paying").alias("paying"), total("value").cast("double").alias("value"))
    so_far = F.sum("value").over(Window.partitionBy("cohort").orderBy("at"))
    return curve.select("cohort", (F.col("at") + 1).alias("period"), "snapshot_date", "entities", "paying", "value",
                        so_far.alias("cumulative_value"),
                        F.when(F.col("entities") > 0, so_far / F.col("entities")).alias("value_per_entity"))


def newest_date_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input has moved on the newest history date from all
    earlier ones, to decide when to train again."""
    p = Panel.open(spark, root)
    s = p.spec
    history = p.history([s.time, *s.numerics, *s.categories])
    return drift.feature_drift(history, F.col("step") == len(p.calendar.history), s.numerics, s.categories)
