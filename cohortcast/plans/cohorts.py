"""Cohort preparation and feature preparation jobs.

``prepare_cohort`` selects a cohort's entities by funnel transition, attaches
12 outcome labels, samples and splits entities reproducibly, and adds
category codes fitted on the training split. ``prepare_features`` removes
repeated rows, fits min-max statistics on training rows and scales and
imputes every split. Both work on many cohorts at once: every grouping is
keyed by ``cohort``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import features as ft
from cohortcast.operators.cohort import rule_table, rule_validity, select_cohort
from cohortcast.functions import q, sql_array
from cohortcast.operators.labels import label_array
from cohortcast.operators.util import materialize
from cohortcast.plans.context import Panel
from cohortcast.session import work_path
from cohortcast.sources.splits import read_split, write_splits

# The cohort prepared by default: new users who became subscribers.
DEFAULT_RULE = ("new_to_subscriber", ("GROSS_NEW_USER",), ("ACTIVE_SUBSCRIBER",))
# Entities per cohort when all cohorts are sampled for comparison.
DEFAULT_CAP = 120_000
DEFAULT_SEED = 3


@dataclass
class Prepared:
    """Rows of prepared cohorts and the state fitted on their training rows.

    Rows are narrow: the numeric channels travel as one ``numerics`` array
    (value first) and the labels as one ``labels`` array, so plans keep
    whole-stage code generation whatever the number of channels.
    """

    rows: DataFrame
    vocab: DataFrame | None
    label_names: tuple[str, ...]
    panel: Panel

    @property
    def channel_names(self) -> tuple[str, ...]:
        """Names of the statistics channels: numerics, then labels."""
        return tuple(self.panel.spec.numerics) + self.label_names


def packed_history(p: Panel) -> DataFrame:
    """History rows with the numeric channels packed into ``numerics``."""
    s = p.spec
    h = p.history([s.entity, s.time, s.loaded, *s.numerics, *s.categories])
    return h.selectExpr(q(s.entity), q(s.time), q(s.loaded), "step",
                        f"{sql_array(s.numerics, 'DOUBLE')} AS numerics", *[q(c) for c in s.categories])


def prepare_cohort(p: Panel, rules: DataFrame | None | str = "default", cap: int | None = None,
                   seed: int = DEFAULT_SEED, complete: bool = True, codes: bool = True) -> Prepared:
    """Cohort rows with ``cohort``, ``split``, ``numerics``, ``labels``,
    codes and raw categories.

    ``rules`` is a table shaped like ``cohort_rules``, ``None`` for no state
    filter (one cohort named ``all``), or ``"default"``. Every entity takes
    part unless ``cap`` limits the entities of each cohort. With ``codes``
    false the vocabulary is not fitted and rows carry no code columns.
    """
    s = p.spec
    if isinstance(rules, str):
        rules = rule_table(p.spark, *DEFAULT_RULE)
    labels = label_array(p.outcomes(), s)
    names = s.label_names(p.calendar.outcome)
    # The cohort's rows are read by the vocabulary fit, the code lookup and
    # every later step; store them once.
    rows = materialize(select_cohort(packed_history(p), labels, s, rules, cap, seed, complete), "cohort")
    vocab = None
    if codes:
        vocab = ft.fit_index(rows.where(F.col("split") == "train"), s.categories)
        rows = ft.apply_index(rows, vocab, s)
    # The arrays carry their channel names, also through storage.
    named = [F.col(c).alias(c, metadata={"names": list(n)}) for c, n in (("numerics", s.numerics), ("labels", names))]
    cols = ["cohort", "split", s.entity, s.time, s.loaded, "step", *named,
            *(s.codes if codes else ()), *s.categories]
    return Prepared(rows.select(*cols), vocab, names, p)


def prepare_features(prep: Prepared, lo: float = 0.0, hi: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Deduplicated, scaled and imputed rows of every split (numerics scaled
    to ``lo`` ... ``hi`` in place, labels kept and scaled into ``scaled_labels``),
    and the fitted statistics (one row per cohort, numerics then labels)."""
    s = prep.panel.spec
    n = len(s.numerics)
    rows = prep.rows.dropDuplicates()
    # One row per cohort, stored because callers use it again.
    stats = materialize(ft.fit_minmax(rows.where(F.col("split") == "train"), ["numerics", "labels"]), "ranges")
    scaled = ft.apply_minmax(rows, stats, in_place=[("numerics", 0)], scaled=[("labels", "scaled_labels", n)],
                             out_lo=lo, out_hi=hi)
    out = ft.impute(scaled, ["numerics", "labels", "scaled_labels"], s.categories)
    return materialize(out, "features"), stats


# Jobs over a panel folder -------------------------------------------------

def cohort_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities and rows per split of the default cohort."""
    rows = prepare_cohort(Panel.open(spark, root), codes=False).rows
    return rows.groupBy("split").agg(F.count_distinct("entity_id").alias("entities"),
                                     F.count(F.lit(1)).alias("rows"))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Code vocabulary of the six category columns, fitted on training rows
    of the default cohort."""
    return prepare_cohort(Panel.open(spark, root)).vocab.select("feature", "label", "n", "code")


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Training minimum and maximum of every numeric feature and label of the
    default cohort (repeats do not change a minimum or maximum, so no
    de-duplication pass is needed)."""
    prep = prepare_cohort(Panel.open(spark, root), codes=False)
    stats = ft.fit_minmax(prep.rows.where(F.col("split") == "train"), ["numerics", "labels"])
    # Without training rows every channel is listed with nulls.
    names = spark.createDataFrame([(c,) for c in prep.channel_names], "feature string")
    return names.join(ft.minmax_rows(stats, prep.channel_names), "feature", "left").select("feature", "min", "max")


def saved_split_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the default cohort partitioned by cohort and split, read it back
    and count rows and entities per split."""
    out = out or work_path(spark, "splits")
    prep = prepare_cohort(Panel.open(spark, root))
    cohort = DEFAULT_RULE[0]
    write_splits(prep.rows, out, [cohort])
    back = read_split(spark, out, cohort=cohort)
    return back.groupBy("cohort", "split").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("entity_id").alias("entities"))


def all_cohort_counts(spark: SparkSession, root: str, out: str | None = None,
                      cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED) -> DataFrame:
    """Validate every rule of ``cohort_rules``, prepare all valid cohorts in
    one pass, write their splits and count entities per cohort and split.
    Invalid rules (unknown states) get status ``invalid`` and are not run."""
    out = out or work_path(spark, "cohorts")
    p = Panel.open(spark, root)
    rules = rule_validity(p.table("cohort_rules"))
    valid = rules.where("valid").select("cohort", "initial", "converted")
    prep = prepare_cohort(p, valid, cap, seed, complete=True, codes=False)
    write_splits(prep.rows, out, [r["cohort"] for r in valid.select("cohort").collect()])  # a row per rule
    counts = (read_split(spark, out).groupBy("cohort")
              .agg(*[F.count_distinct(F.when(F.col("split") == s, F.col("entity_id"))).alias(s)
                     for s in ("train", "validation", "test")]))
    res = rules.select("cohort", "valid").join(counts, "cohort", "left")
    zero = lambda c: F.when(F.col("valid"), F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return res.select("cohort", F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
                      (zero("train") + zero("validation") + zero("test")).alias("entities"),
                      zero("train").alias("train"), zero("validation").alias("validation"),
                      zero("test").alias("test"))


def unscaled_labels(spark: SparkSession, root: str) -> DataFrame:
    """Scaled labels of the prepared default cohort mapped back to value units
    per horizon with the training statistics."""
    prep = prepare_cohort(Panel.open(spark, root))
    rows, stats = prepare_features(prep)
    s = prep.panel.spec
    n = len(s.numerics)
    # One statistics row per cohort.
    joined = rows.join(F.broadcast(stats), "cohort")
    entries = F.expr(f"transform(scaled_labels, (v, i) -> named_struct('horizon', i + 1, 'y_scaled', v, "
                     f"'lo', lo[i + {n}], 'hi', hi[i + {n}]))")
    long = joined.select(s.entity, s.time, F.explode(entries).alias("_e")).select(s.entity, s.time, "_e.*")
    return long.select(s.entity, s.time, F.col("horizon").cast("int"), "y_scaled",
                       ft.inverse_scale(F.col("y_scaled"), F.col("lo"), F.col("hi")).alias("y"))


def scaled_forecast_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error per model of stored forecasts in training-scaled
    units (default cohort's label statistics), unclamped; horizons whose
    label is constant or unfitted are left out."""
    p = Panel.open(spark, root)
    prep = prepare_cohort(p, codes=False)
    stats = ft.fit_minmax(prep.rows.where(F.col("split") == "train"), ["labels"])
    per_h = (stats.select(F.posexplode(F.arrays_zip("lo", "hi")).alias("pos", "z"))
             .select((F.col("pos") + 1).cast("int").alias("horizon"), F.col("z.lo").alias("lo"),
                     F.col("z.hi").alias("hi"))
             .where(F.col("hi") > F.col("lo")))
    # At most one row per horizon.
    pred = p.labelled().join(F.broadcast(per_h), "horizon")
    d = ft.scale_expr(F.col("y_pred"), F.col("lo"), F.col("hi")) - ft.scale_expr(F.col("y_true"), F.col("lo"), F.col("hi"))
    return pred.groupBy("model").agg(F.avg(d * d).alias("loss"), F.count(F.lit(1)).alias("n_rows"))


def split_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per split and horizon of the default cohort: entities, mean and total
    label, and the share of entities with a positive label. A split whose
    labels differ much from the others points to a skewed split."""
    prep = prepare_cohort(Panel.open(spark, root), codes=False)
    per_entity = prep.rows.select("split", "entity_id", "labels").dropDuplicates(["split", "entity_id"])
    long = per_entity.select("split", "entity_id", F.posexplode("labels").alias("pos", "y"))
    return long.groupBy("split", (F.col("pos") + 1).cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("entities"), F.avg("y").alias("mean_label"), F.sum("y").alias("total_label"),
        F.avg((F.col("y") > 0).cast("double")).alias("positive_share"))
