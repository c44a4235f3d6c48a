"""Sequence-set jobs: build, store, audit and reload fixed 12-step sequences.

The input is every entity of the panel (no state filter, short histories
kept), prepared and scaled like a cohort. Who takes part, the codes and the
ranges are settled first, on narrow tables. A single pass then codes, scales
and gathers the wide rows, at most 12 per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import perturb
from cohortcast.operators import sequences as sq
from cohortcast.operators import features as ft
from cohortcast.operators.cohort import choose_members, hot_entities, member_ranges, member_rows, short_member_rows
from cohortcast.operators.util import is_broadcast, materialize, small_table
from cohortcast.plans.cohorts import DEFAULT_SEED, Prepared, packed_history, prepare_cohort
from cohortcast.plans.context import Panel
from cohortcast.session import work_path
from cohortcast.sources.partitions import read_latest
from cohortcast.sources.sequences import read_sequences, write_sequences
from cohortcast.spec import INACTIVE

SEQUENCE_COLUMNS = ["entity_id", "split", "snapshot_time", "country", "source_a", "purpose_a", "source_b",
                    "purpose_b", "funnel", "kind", "codes", "numerics", "labels"]


def vocabulary_sizes(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """Per cohort: the array of vocabulary sizes, and the inactive state's
    funnel code (its vocabulary size when the state was never seen)."""
    s = prep.panel.spec
    k = ft.vocabulary_sizes(prep.vocab).groupBy("cohort").agg(
        *[F.max(F.when(F.col("feature") == c, F.col("k"))).alias(c) for c in s.categories])
    sizes = k.select("cohort", F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in s.categories]).alias("_k"))
    seen = (prep.vocab.where((F.col("feature") == s.funnel) & (F.col("label") == INACTIVE))
            .select("cohort", F.col("code").alias("_seen")))
    inactive = k.join(seen, "cohort", "left").select(
        "cohort", F.coalesce(F.col("_seen"), F.col(s.funnel), F.lit(0)).cast("int").alias("_inactive"))
    return small_table(sizes), small_table(inactive)


def build_sequence_table(spark: SparkSession, root: str, with_stats: bool = False, split: str | None = None):
    """Sequences of every entity (with ``cohort``) or of one ``split``, plus the
    fitted statistics when ``with_stats``."""
    p = Panel.open(spark, root)
    s = p.spec
    history = packed_history(p).withColumn("row_hash", sq.value_hash(s))
    chosen = choose_members(history, p.labels(), s, seed=DEFAULT_SEED, complete=False)
    hot = None if is_broadcast(chosen) else hot_entities(history, s)
    vocab = ft.fit_index(member_rows(history, chosen, s).where(F.col("split") == "train"), s.categories)
    stats = materialize(member_ranges(history, chosen, s, hot), "ranges")

    short = sq.short_histories(history, s.entity, s.history, "row_hash")
    wanted = chosen.where(F.col("split") == split) if split else chosen
    members = small_table(wanted.join(short, s.entity, "left_semi"))
    rows = ft.apply_index(short_member_rows(history, members, s, DEFAULT_SEED, hot), vocab, s)
    rows = ft.apply_minmax(rows, stats, in_place=[("numerics", 0)], scaled=[("labels", "scaled_labels", len(s.numerics))])
    rows = ft.impute(rows, ["numerics", "scaled_labels"], s.categories)
    prep = Prepared(rows, vocab, s.label_names(p.calendar.outcome), p)
    seq = sq.build_sequences(rows, s, *vocabulary_sizes(prep), row_hash="row_hash")
    return (prep, seq, stats) if with_stats else (prep, seq)


def stored_sequence_sets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the sequences with facts, store them as nested-array Parquet
    partitioned by split, and return them as read back."""
    out = out or work_path(spark, "sequences")
    _, seq = build_sequence_table(spark, root)
    seq = seq.select(*SEQUENCE_COLUMNS)
    write_sequences(seq, out)
    return read_latest(spark, out)


def _distinct_rows(spark: SparkSession, root: str) -> tuple[Prepared, DataFrame]:
    """The sequence input rows without repeats and with null categories
    imputed; lengths and states need neither codes nor scaling."""
    prep = prepare_cohort(Panel.open(spark, root), rules=None, complete=False, codes=False)
    return prep, ft.impute(prep.rows.dropDuplicates(), [], prep.panel.spec.categories)


def sequence_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entities per split, history length and padding outcome."""
    prep, rows = _distinct_rows(spark, root)
    return sq.sequence_audit(rows, prep.panel.spec)


def kept_short_histories(spark: SparkSession, root: str) -> DataFrame:
    """Entities surviving the short-lapsed-history rule, with length and first state."""
    prep, rows = _distinct_rows(spark, root)
    return sq.drop_short_lapsed(rows, prep.panel.spec)


def value_free_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Stored sequences' numeric steps without the current-value channel."""
    seq = stored_sequence_sets(spark, root)
    return sq.drop_value_channel(seq).select("entity_id", "numerics")


def test_sequences_without_state(spark: SparkSession, root: str, state: str = "ACTIVE_SUBSCRIBER",
                                 keep: bool = False) -> DataFrame:
    """Test-split sequences without (or with only) a given fact state."""
    seq = stored_sequence_sets(spark, root).where(F.col("split") == "test")
    return sq.filter_last_state(seq, state, keep)


def reloaded_sequences(spark: SparkSession, root: str, split: str = "test", exclude_value: bool = True,
                       exclude_active: bool = True) -> DataFrame:
    """Store the sequence set, then load one split for scoring."""
    out = work_path(spark, "sequences")
    stored_sequence_sets(spark, root, out)
    return read_sequences(spark, out, split, exclude_value, exclude_active)


def noisy_numeric_channel(spark: SparkSession, root: str, feature: str = "trials", seed: int = 0) -> DataFrame:
    """Test sequences with one numeric channel replaced by a per-entity
    Normal(0.5, 0.1) draw at every step."""
    prep, test = build_sequence_table(spark, root, split="test")
    index = list(prep.panel.spec.numerics).index(feature)
    return perturb.perturb_numeric(test, index, feature, seed).select("entity_id", "numerics")


def noisy_category_channel(spark: SparkSession, root: str, feature: str = "country", seed: int = 0) -> DataFrame:
    """Test sequences with one category channel replaced by a per-entity
    uniform code in 0..K at every step."""
    prep, seq = build_sequence_table(spark, root, split="test")
    s = prep.panel.spec
    index = list(s.categories).index(feature)
    sizes, _ = vocabulary_sizes(prep)
    test = seq.join(sizes, "cohort")
    k = F.element_at(F.col("_k"), index + 1)
    return perturb.perturb_categorical(test, index, feature, k, seed).select("entity_id", "codes")
