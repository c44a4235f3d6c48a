"""Jobs that hand out prepared rows: a cohort's, its features, and new snapshots
encoded like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import q
from cohortcast.operators import features as ft
from cohortcast.operators.util import small_table
from cohortcast.plans.cohorts import DEFAULT_RULE, Prepared, packed_history, prepare_cohort, prepare_features
from cohortcast.plans.context import Panel
from cohortcast.session import work_path
from cohortcast.sources.encoders import load_encoders, save_encoders
from cohortcast.sources.splits import write_splits
from cohortcast.spec import PanelSpec

# Numeric channels with a column of their own; the others are counters.
SINGLE = 3


def single_channels(spec: PanelSpec) -> list[F.Column]:
    """Value, trials and tenure as columns, and all counters as one array."""
    singles = [F.col("numerics")[i].alias(c) for i, c in enumerate(spec.numerics[:SINGLE])]
    return [*singles, F.slice("numerics", SINGLE + 1, max(len(spec.numerics) - SINGLE, 0)).alias("counters")]


def save_named(rows: DataFrame, prep: Prepared, root: str, labels: str = "labels", prefix: str = "") -> None:
    """Store rows by cohort and split with a column per channel and label."""
    s = prep.panel.spec
    wide = [f"numerics[{i}] AS {q(c)}" for i, c in enumerate(s.numerics)]
    wide += [f"{labels}[{i}] AS {q(prefix + c)}" for i, c in enumerate(prep.label_names)]
    others = [q(c) for c in rows.columns if c not in ("numerics", "labels", "scaled_labels")]
    write_splits(rows.selectExpr(*others, *wide), root)


def prepared_cohort_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """History rows of the default cohort with labels, codes and split; also
    stored with named columns."""
    prep = prepare_cohort(Panel.open(spark, root))
    s = prep.panel.spec
    save_named(prep.rows, prep, out or work_path(spark, "cohort-rows"))
    return prep.rows.select(s.entity, s.time, "split", "labels", *s.codes, *s.categories, *single_channels(s))


def prepared_feature_rows(spark: SparkSession, root: str, out: str | None = None, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """The default cohort's rows, scaled to ``lo`` ... ``hi`` by the ranges of its
    training rows and imputed; also stored with named columns."""
    prep = prepare_cohort(Panel.open(spark, root))
    s = prep.panel.spec
    rows, _ = prepare_features(prep, lo, hi)
    save_named(rows, prep, out or work_path(spark, "feature-rows"), "scaled_labels", "scaled_")
    return rows.select(s.entity, s.time, "split", "labels", "scaled_labels", *s.codes, *s.categories, *single_channels(s))


def encode_snapshots(rows: DataFrame, vocab: DataFrame, ranges: DataFrame, spec: PanelSpec, cohort: str) -> DataFrame:
    """Code, scale and impute packed history rows with a cohort's stored state.

    Null and unseen categories get the size of the vocabulary as their code;
    values outside the training range leave the range 0 to 1.
    """
    coded = ft.apply_index(rows.withColumn("cohort", F.lit(cohort)), vocab, spec)
    return ft.impute(ft.apply_minmax(coded, ranges, in_place=[("numerics", 0)]), ["numerics"], spec.categories)


def encoded_new_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store what the default cohort's training rows teach, load it again and
    encode the history rows of all customers who were not trained on."""
    out, cohort = out or work_path(spark, "encoders"), DEFAULT_RULE[0]
    p = Panel.open(spark, root)
    s = p.spec
    prep = prepare_cohort(p)
    train = prep.rows.where(F.col("split") == "train")
    save_encoders(prep.vocab, ft.fit_minmax(train, ["numerics"]), out)
    unseen = packed_history(p).join(small_table(train.select(s.entity).distinct()), s.entity, "left_anti")
    encoded = encode_snapshots(unseen, *load_encoders(spark, out, cohort), s, cohort)
    return encoded.select(s.entity, s.time, *single_channels(s), *s.codes, *s.categories)
