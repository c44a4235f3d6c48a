"""Cohort selection: funnel-transition rules, complete histories, labels,
sampling and splitting, for one rule or many in a single pass.

A rule names the states allowed on history step 1 (``initial``) and on step 2
(``converted``). Row by row, a step-1 row is kept if its state is in
``initial``, a step-2 row if its state is in ``converted``, and later rows
always. A complete entity then has exactly ``L`` kept rows on ``L`` distinct
dates. Entities also need outcome rows (an inner join with the labels).

Membership is decided on per-entity aggregates, never on a cross product of
rows and rules: step-1 and step-2 rows meet the (small) rule table in a
broadcast equi-join on (step, state), and the remaining rows are summarised
once per entity. Rows are joined back only for sampled members.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.features import fit_minmax
from cohortcast.operators.sampling import sample_entities, split_entities, split_key
from cohortcast.operators.util import is_broadcast, materialize, small_table
from cohortcast.spec import FUNNEL_STATES, PanelSpec

# Entities with more rows than this are joined as hot keys.
HOT_ROWS = 10_000
# Members whose ranges are found before those of the others.
FIRST_MEMBERS = 20_000

ALL = "all"


def invalid_states(states: Iterable[str], known: Sequence[str] = FUNNEL_STATES) -> list[str]:
    """States not exactly equal to a known state (case and spaces matter)."""
    return sorted({s for s in states if s not in known}, key=str)


def validate_rule(initial: Sequence[str], converted: Sequence[str],
                  known: Sequence[str] = FUNNEL_STATES) -> None:
    bad = invalid_states([*initial, *converted], known)
    if bad:
        raise ValueError(f"unknown funnel states in cohort rule: {bad}")


def rule_table(spark, cohort: str, initial: Sequence[str], converted: Sequence[str]) -> DataFrame:
    """A one-rule table in the shape of ``cohort_rules``."""
    validate_rule(initial, converted)
    return spark.createDataFrame([(cohort, list(initial), list(converted))],
                                 "cohort string, initial array<string>, converted array<string>")


def rule_validity(rules: DataFrame, known: Sequence[str] = FUNNEL_STATES) -> DataFrame:
    """``rules`` with a boolean ``valid``: every state is a known state."""
    known_arr = F.array(*[F.lit(s) for s in known])
    ok = lambda col: F.forall(F.col(col), lambda s: F.array_contains(known_arr, s))
    return rules.withColumn("valid", ok("initial") & ok("converted"))


def _mask():
    """Bit set of the history steps present in a group."""
    return F.bit_or(F.expr("shiftleft(1, step - 1)"))


def cohort_members(history: DataFrame, spec: PanelSpec, rules: DataFrame | None,
                   complete: bool = True) -> DataFrame:
    """(cohort, entity) pairs selected by the rules; ``rules=None`` means no
    state filter, with the single cohort ``all``."""
    L, full = spec.history, (1 << spec.history) - 1
    e, st = spec.entity, F.col("step")
    if rules is None:
        per = history.groupBy(e).agg(F.count(F.lit(1)).alias("_n"), _mask().alias("_m"))
        if complete:
            per = per.where((F.col("_n") == L) & (F.col("_m") == full))
        return per.select(F.lit(ALL).alias("cohort"), e)

    pairs = (rules.select("cohort", F.lit(1).alias("step"), F.explode(F.array_distinct("initial")).alias("_state"))
             .unionByName(rules.select("cohort", F.lit(2).alias("step"),
                                       F.explode(F.array_distinct("converted")).alias("_state"))))
    pairs = small_table(pairs, max_rows=100_000)
    early = (history.where(st <= 2).select(e, "step", F.col(spec.funnel).alias("_state"))
             .join(pairs, ["step", "_state"]))
    per_early = early.groupBy("cohort", e).agg(F.count(F.lit(1)).alias("_n12"), _mask().alias("_m12"))
    per_rest = (history.where(st >= 3).groupBy(e)
                .agg(F.count(F.lit(1)).alias("_nr"), _mask().alias("_mr")))
    if complete:
        both = per_early.join(per_rest, e)
        ok = ((F.col("_n12") + F.col("_nr")) == L) & (F.col("_m12").bitwiseOR(F.col("_mr")) == full)
        return both.where(ok).select("cohort", e)
    names = [r["cohort"] for r in rules.select("cohort").distinct().collect()]
    rest = per_rest.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("cohort"), e)
    return per_early.select("cohort", e).unionByName(rest).distinct()


def keep_rule_rows(rows: DataFrame, spec: PanelSpec, rules: DataFrame | None) -> DataFrame:
    """Row-level rule filter for rows that already carry ``cohort``."""
    if rules is None:
        return rows
    r = small_table(rules.select("cohort", F.col("initial").alias("_ini"), F.col("converted").alias("_conv")),
                    max_rows=100_000)
    st, fn = F.col("step"), F.col(spec.funnel)
    keep = ((st >= 3) | ((st == 1) & F.array_contains("_ini", fn)) | ((st == 2) & F.array_contains("_conv", fn)))
    return rows.join(r, "cohort").where(F.coalesce(keep, F.lit(False))).drop("_ini", "_conv")


def choose_members(history: DataFrame, labels: DataFrame, spec: PanelSpec, rules: DataFrame | None = None,
                   cap: int | None = None, seed: int = 3, complete: bool = True) -> DataFrame:
    """The sampled members of each cohort with ``cohort``, ``split`` and labels.

    ``labels`` has one row per entity (see ``operators.labels.label_array``).
    With ``cap``, at most so many entities are sampled per cohort; by default all
    take part.
    """
    # Members feed the sample, the split and the row join: store them once
    # in the checkpoint folder instead of re-reading the panel for each use.
    members = materialize(cohort_members(history, spec, rules, complete).join(labels, spec.entity), "members")
    sampled = members.select("cohort", spec.entity)
    if cap is not None:
        sampled = sample_entities(sampled, cap, seed, spec.entity, by=["cohort"])
    split = split_entities(sampled, seed, entity=spec.entity, by=["cohort"])
    return small_table(split.join(members, ["cohort", spec.entity]))


def member_rows(history: DataFrame, chosen: DataFrame, spec: PanelSpec) -> DataFrame:
    """History rows of the ``chosen`` members (a :func:`small_table`), with the
    members' columns.

    The member table is broadcast to the row scan when small enough; the panel is
    then not shuffled.
    """
    if is_broadcast(chosen):
        return history.join(chosen, spec.entity)
    # Too many members to broadcast: join hot entities (very many rows)
    # through a broadcast of their few member rows, and the rest through
    # a shuffled join from which hot rows were removed map-side.
    counts = history.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("_n"))
    hot = small_table(counts.where(F.col("_n") > HOT_ROWS).select(spec.entity))
    if not is_broadcast(hot):
        return history.join(chosen, spec.entity)
    # At most (hot entities x cohorts) rows.
    hot_members = F.broadcast(chosen.join(hot, spec.entity, "left_semi"))
    return (history.join(hot, spec.entity, "left_anti").join(chosen, spec.entity)
            .unionByName(history.join(hot_members, spec.entity)))


def hot_entities(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Entities with more than ``HOT_ROWS`` rows, as a :func:`small_table`."""
    counts = history.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("_n"))
    return small_table(counts.where(F.col("_n") > HOT_ROWS).select(spec.entity))


def member_ranges(history: DataFrame, chosen: DataFrame, spec: PanelSpec, hot: DataFrame | None = None) -> DataFrame:
    """:func:`fit_minmax` of the training members' ``numerics`` and ``labels``.

    Members too many to broadcast would have to meet the wide history rows in a
    shuffle. So the ranges of some members and of all ``hot`` ones (see
    :func:`hot_entities`) are found first. Only rows with a value outside them can
    widen the ranges, and only those are shuffled.
    """
    train = chosen.where(F.col("split") == "train")
    if hot is None:
        return fit_minmax(history.join(train, spec.entity), ["numerics", "labels"])
    ids = train.select("cohort", spec.entity)
    first = small_table(ids.limit(FIRST_MEMBERS).unionByName(ids.join(hot, spec.entity, "left_semi")).distinct())
    inner = small_table(fit_minmax(history.join(first, spec.entity), ["numerics"]))
    # A value counts too if no member so far has one in its channel.
    outside = "exists(transform(numerics, (v, i) -> NOT isnan(v) AND coalesce(v < lo[i] OR v > hi[i], v IS NOT NULL)), x -> x)"
    others = history.select(spec.entity, "numerics").join(hot, spec.entity, "left_anti")
    wider = others.join(inner.drop("cohort")).where(outside).select(spec.entity, "numerics").join(ids, spec.entity)
    known = inner.select("cohort", F.explode(F.array("lo", "hi")).alias("numerics"))
    numerics = fit_minmax(known.unionByName(wider.select("cohort", "numerics")), ["numerics"])
    labels = fit_minmax(train, ["labels"]).select("cohort", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    return numerics.join(labels, "cohort").select("cohort", F.concat("lo", "_lo").alias("lo"), F.concat("hi", "_hi").alias("hi"))


def short_member_rows(history: DataFrame, members: DataFrame, spec: PanelSpec, seed: int,
                      hot: DataFrame | None = None) -> DataFrame:
    """History rows of ``members`` with few distinct rows each, with the members'
    columns and, if the members are too many to broadcast, partitioned by entity.

    The wide rows are then shuffled once. Before that, rows are dropped whose
    entity is hashed outside the members' splits (see :func:`split_entities`),
    and those of ``hot`` entities, of which members keep one copy per row.
    """
    if hot is None or is_broadcast(members):
        return history.join(members, spec.entity)
    key = split_key(seed, spec.entity)
    ends = members.agg(F.min(key).alias("first"), F.max(key).alias("last")).first()
    copied = small_table(members.join(hot, spec.entity, "left_semi").select(spec.entity))
    rows = history.where(key.between(ends["first"], ends["last"])).join(hot, spec.entity, "left_anti")
    rows = rows.unionByName(history.join(copied, spec.entity, "left_semi").distinct())
    return rows.join(members.hint("shuffle_hash"), spec.entity)


def select_cohort(history: DataFrame, labels: DataFrame, spec: PanelSpec, rules: DataFrame | None = None,
                  cap: int | None = None, seed: int = 3, complete: bool = True) -> DataFrame:
    """Rows of the members that :func:`choose_members` finds, filtered by the rules."""
    chosen = choose_members(history, labels, spec, rules, cap, seed, complete)
    return keep_rule_rows(member_rows(history, chosen, spec), spec, rules)
