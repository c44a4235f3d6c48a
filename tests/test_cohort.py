"""Cohort rules, complete histories, exact sampling and splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import cohort, profile, sampling
from cohortcast.spec import PanelSpec
from tests.conftest import data_dir

SPEC = PanelSpec(numerics=("value",))


def _ids(spark, n):
    return spark.createDataFrame([(f"{i:016x}",) for i in range(n)], "entity_id string")


def test_split_of_ninety_is_exact(spark):
    split = sampling.split_entities(_ids(spark, 90), seed=3)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 63, "validation": 9, "test": 18}


def test_split_ignores_partitioning(spark):
    ids = _ids(spark, 500)
    a = {r[0]: r[1] for r in sampling.split_entities(ids.repartition(7), seed=3).collect()}
    b = {r[0]: r[1] for r in sampling.split_entities(ids.coalesce(1), seed=3).collect()}
    assert a == b and len(a) == 500


def test_sample_is_exact_and_nested(spark):
    ids = _ids(spark, 300)
    small = sampling.sample_entities(ids, cap=40, seed=3)
    big = sampling.sample_entities(ids, cap=100, seed=3)
    s, b = {r["entity_id"]: r["rank"] for r in small.collect()}, {r["entity_id"]: r["rank"] for r in big.collect()}
    assert len(s) == 40 and len(b) == 100
    assert all(b[k] == v for k, v in s.items())
    assert sorted(b.values()) == list(range(1, 101))
    assert sampling.sample_entities(ids, cap=10_000, seed=3).count() == 300


def test_rank_matches_global_order(spark):
    ids = _ids(spark, 200)
    got = sampling.exact_rank(ids, sampling.hash_key(3, ":sample:"), digits=1).orderBy("rank").collect()
    want = (ids.withColumn("k", sampling.hash_key(3, ":sample:")).orderBy("k", "entity_id")
            .select("entity_id").collect())
    assert [r["entity_id"] for r in got] == [r["entity_id"] for r in want]


def test_unknown_states_are_rejected():
    with pytest.raises(ValueError):
        cohort.validate_rule(["Active_Subscriber"], ["PAST_SUBSCRIBER"])
    cohort.validate_rule(["ACTIVE_SUBSCRIBER", "ACTIVE_SUBSCRIBER"], ["PAST_SUBSCRIBER"])


def test_rule_validity_flags(spark):
    rules = spark.createDataFrame([("ok", ["GROSS_NEW_USER"], ["ACTIVE_SUBSCRIBER"]),
                                   ("bad", ["TRIAL_USER"], ["ACTIVE_SUBSCRIBER"])],
                                  "cohort string, initial array<string>, converted array<string>")
    assert {r[0]: r[1] for r in cohort.rule_validity(rules).select("cohort", "valid").collect()} == \
        {"ok": True, "bad": False}


def _history(spark, rows):
    return spark.createDataFrame(rows, "entity_id string, step int, funnel string").withColumn(
        "snapshot_time", F.col("step").cast("timestamp"))


def test_complete_needs_twelve_distinct_dates(spark):
    rows = [("a", s, "ACTIVE_USER") for s in range(1, 13)]
    rows += [("b", s, "ACTIVE_USER") for s in range(1, 12)] + [("b", 11, "ACTIVE_USER")]
    rows += [("c", s, "ACTIVE_USER") for s in range(1, 13)] + [("c", 5, "ACTIVE_USER")]
    got = [r["entity_id"] for r in profile.complete_entities(_history(spark, rows), SPEC).collect()]
    assert got == ["a"]


def test_members_follow_row_rules(spark):
    rows = [("a", 1, "GROSS_NEW_USER"), ("a", 2, "ACTIVE_SUBSCRIBER")] + [("a", s, "X") for s in range(3, 13)]
    rows += [("b", 1, "ACTIVE_USER"), ("b", 2, "ACTIVE_SUBSCRIBER")] + [("b", s, "X") for s in range(3, 13)]
    # c has a reloaded step-1 row in another state: the rule drops it, which completes c.
    rows += [("c", 1, "GROSS_NEW_USER"), ("c", 1, "ACTIVE_USER"), ("c", 2, "ACTIVE_SUBSCRIBER")]
    rows += [("c", s, "X") for s in range(3, 13)]
    rules = cohort.rule_table(spark, "n2s", ["GROSS_NEW_USER"], ["ACTIVE_SUBSCRIBER"])
    got = sorted(r["entity_id"] for r in cohort.cohort_members(_history(spark, rows), SPEC, rules).collect())
    assert got == ["a", "c"]
    loose = cohort.cohort_members(_history(spark, rows), SPEC, rules, complete=False)
    assert sorted(r["entity_id"] for r in loose.collect()) == ["a", "b", "c"]


def test_ordered_rank_equals_window_rank(spark):
    from pyspark.sql import Window
    rows = [(f"f{i % 3}", f"l{i:03d}", (i * 37) % 11) for i in range(240)]
    df = spark.createDataFrame(rows, "feature string, label string, n int").repartition(5)
    order = [F.col("n").desc(), F.col("label").asc()]
    got = {(r["feature"], r["label"]): r["rank"] for r in sampling.ordered_rank(df, ["feature"], order).collect()}
    w = Window.partitionBy("feature").orderBy(*order)
    want = {(r["feature"], r["label"]): r["r"] for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want


def test_hot_members_join_the_same_rows(spark, monkeypatch):
    from cohortcast.operators import util
    spec = PanelSpec(numerics=("value",))
    rows = [("hot", 3, "X")] * 50 + [(f"e{i}", s, "X") for i in range(30) for s in range(1, 13)]
    hist = _history(spark, rows)
    labels = spark.createDataFrame([(e,) for e in ["hot"] + [f"e{i}" for i in range(30)]], "entity_id string")
    want = sorted(tuple(r) for r in cohort.select_cohort(hist, labels, spec, None, complete=False)
                  .select("entity_id", "step", "split").collect())
    monkeypatch.setattr(util.small_table, "__defaults__", (5,))
    monkeypatch.setattr(cohort, "HOT_ROWS", 20)
    got = sorted(tuple(r) for r in cohort.select_cohort(hist, labels, spec, None, complete=False)
                 .select("entity_id", "step", "split").collect())
    assert got == want and len(got) == 50 + 30 * 12


def test_every_entity_is_prepared_unless_sampled(spark):
    from cohortcast.plans.cohorts import prepare_cohort
    from cohortcast.plans.context import Panel

    panel = Panel.open(spark, data_dir("0.001"))
    count = lambda **options: prepare_cohort(panel, rules=None, codes=False, **options).rows.select("entity_id").distinct().count()
    assert count(cap=5) == 5 < count()
