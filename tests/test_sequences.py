"""Sequence assembly and the padding rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortcast.operators import sequences as sq
from cohortcast.plans.sequence_sets import build_sequence_table
from cohortcast.spec import PanelSpec

from tests.conftest import data_dir

SPEC = PanelSpec(numerics=("value", "trials"), categories=("country", "funnel"))


def _history(spark, entity, funnels):
    rows = []
    for i, f in enumerate(funnels):
        t = dt.datetime(2025, 1, 1) + dt.timedelta(days=30 * i)
        rows.append((entity, t, t + dt.timedelta(hours=6), float(i), 1.0, "US", f, i + 1))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "entity_id string, snapshot_time timestamp, loaded_at timestamp, "
                                       "value double, trials double, country string, funnel string, step int")


def test_assembly_orders_steps_and_skips_long_histories(spark):
    rows = _history(spark, "a", ["ACTIVE_USER"] * 3)[::-1] + _history(spark, "long", ["ACTIVE_USER"] * 13)
    seq = sq.assemble_sequences(_frame(spark, rows), SPEC).collect()
    assert [r["entity_id"] for r in seq] == ["a"]
    assert seq[0]["n"] == 3 and [x[0] for x in seq[0]["numerics"]] == [0.0, 1.0, 2.0]


def test_new_user_gets_empty_steps_in_front(spark):
    rows = _history(spark, "n", ["GROSS_NEW_USER"] + ["ACTIVE_SUBSCRIBER"] * 9)
    seq = sq.assemble_sequences(_frame(spark, rows), SPEC)
    cats = sq.pad_new_users(seq, SPEC).collect()[0]["categories"]
    assert len(cats) == 12 and cats[0] == [None, None] and cats[1] == [None, None]
    assert cats[2] == ["US", "GROSS_NEW_USER"]
    nums = sq.pad_numeric(seq, SPEC).collect()[0]["numerics"]
    assert nums[0] == [0.0, 0.0] and nums[2] == [0.0, 1.0]


def test_lapsed_user_gets_inactive_copies_at_the_end(spark):
    rows = _history(spark, "l", ["ACTIVE_SUBSCRIBER"] * 10)
    seq = sq.assemble_sequences(_frame(spark, rows), SPEC)
    r = sq.pad_lapsed_users(seq, SPEC).collect()[0]
    assert r["fact_funnel"] == "NON_ACTIVE_USER"
    assert r["categories"][0] == ["US", "ACTIVE_SUBSCRIBER"]
    assert r["categories"][10:] == [["US", "NON_ACTIVE_USER"]] * 2


def test_rule_order(spark):
    df = spark.createDataFrame(
        [(13, "ACTIVE_USER", "ACTIVE_USER", False), (12, "ACTIVE_USER", "ACTIVE_SUBSCRIBER", False),
         (12, "ACTIVE_USER", "ACTIVE_SUBSCRIBER", True), (5, "GROSS_NEW_USER", "ACTIVE_USER", False),
         (9, "ACTIVE_USER", "ACTIVE_USER", False), (9, "ACTIVE_USER", "ACTIVE_USER", True),
         (10, None, "ACTIVE_USER", False)], "n int, f string, l string, test boolean")
    out = df.select(sq.sequence_outcome(F.col("n"), F.col("f"), F.col("l"), F.col("test")).alias("o"))
    assert [r["o"] for r in out.collect()] == ["too_long", "dropped_active", "full", "padded_new_user",
                                               "dropped_lapsed", "padded_lapsed", "padded_lapsed"]


def test_short_lapsed_rule(spark):
    entities = [("a", "train", 9, "ACTIVE_USER"), ("b", "test", 9, "ACTIVE_USER"), ("c", "train", 9, "GROSS_NEW_USER"),
                ("d", "train", 10, "ACTIVE_USER"), ("e", "train", 9, None)]
    rows = []
    for entity, split, n, first in entities:
        times = [dt.datetime(2025, 1, 1) + dt.timedelta(days=30 * i) for i in range(n)]
        rows += [("all", split, entity, t, t, first if t == times[0] else "PAST_SUBSCRIBER") for t in times]
    df = spark.createDataFrame(rows, "cohort string, split string, entity_id string, snapshot_time timestamp, "
                                     "loaded_at timestamp, funnel string")
    kept = sq.drop_short_lapsed(df, PanelSpec(numerics=("value",)))
    assert sorted((r["entity_id"], r["n"]) for r in kept.collect()) == [("b", 9), ("c", 9), ("d", 10)]


def test_value_channel_removed(spark):
    df = spark.createDataFrame([("a", [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]])], "entity_id string, numerics array<array<double>>")
    assert sq.drop_value_channel(df).collect()[0]["numerics"] == [[2.0, 3.0], [5.0, 6.0]]


def _prepared(spark, entity, split, funnels):
    rows = []
    for i, f in enumerate(funnels):
        t = dt.datetime(2025, 1, 1) + dt.timedelta(days=30 * i)
        rows.append(("all", split, entity, t, t, [float(i), 1.0], i, 1 if f == "ACTIVE_USER" else 0, "US", f,
                     [float(i)] * 12))
    return rows


def test_build_sequences_applies_every_rule(spark):
    spec = PanelSpec(numerics=("value", "trials"), categories=("country", "funnel"))
    rows = (_prepared(spark, "full", "train", ["ACTIVE_USER"] * 12)
            + _prepared(spark, "new", "train", ["GROSS_NEW_USER"] + ["ACTIVE_USER"] * 9)
            + _prepared(spark, "lapsed", "train", ["ACTIVE_USER"] * 10)
            + _prepared(spark, "short", "train", ["ACTIVE_USER"] * 9)
            + _prepared(spark, "short_test", "test", ["ACTIVE_USER"] * 9)
            + _prepared(spark, "active", "train", ["ACTIVE_USER"] * 11 + ["ACTIVE_SUBSCRIBER"])
            + _prepared(spark, "long", "train", ["ACTIVE_USER"] * 13))
    df = spark.createDataFrame(rows, "cohort string, split string, entity_id string, snapshot_time timestamp, "
                                     "loaded_at timestamp, numerics array<double>, code_country int, code_funnel int, "
                                     "country string, funnel string, scaled_labels array<double>")
    sizes = spark.createDataFrame([("all", [5, 7])], "cohort string, _k array<int>")
    inactive = spark.createDataFrame([("all", 3)], "cohort string, _inactive int")
    out = {r["entity_id"]: r for r in sq.build_sequences(df, spec, sizes, inactive).collect()}
    assert set(out) == {"full", "new", "lapsed", "short_test"}
    assert out["full"]["kind"] == "full" and out["full"]["labels"] == [11.0] * 12
    new = out["new"]
    assert new["kind"] == "new_user" and new["codes"][:2] == [[5, 7], [5, 7]] and new["codes"][2] == [0, 0]
    assert new["numerics"][:2] == [[0.0, 0.0], [0.0, 0.0]] and new["numerics"][2] == [0.0, 1.0]
    lap = out["lapsed"]
    assert lap["kind"] == "lapsed" and lap["funnel"] == "NON_ACTIVE_USER"
    assert lap["codes"][0] == [0, 1] and lap["codes"][10:] == [[0, 3], [0, 3]]
    assert lap["numerics"][:2] == [[0.0, 0.0], [0.0, 0.0]] and lap["numerics"][2] == [0.0, 1.0]
    assert out["short_test"]["kind"] == "lapsed" and len(out["short_test"]["codes"]) == 12
    assert all(len(r["numerics"]) == 12 and len(r["codes"]) == 12 for r in out.values())


def test_aligned_lapsed_padding_appends_numerics(spark):
    spec = PanelSpec(numerics=("value", "trials"), categories=("country", "funnel"))
    df = spark.createDataFrame(_prepared(spark, "lapsed", "train", ["ACTIVE_USER"] * 10),
                               "cohort string, split string, entity_id string, snapshot_time timestamp, "
                               "loaded_at timestamp, numerics array<double>, code_country int, code_funnel int, "
                               "country string, funnel string, scaled_labels array<double>")
    sizes = spark.createDataFrame([("all", [5, 7])], "cohort string, _k array<int>")
    inactive = spark.createDataFrame([("all", 3)], "cohort string, _inactive int")
    r = sq.build_sequences(df, spec, sizes, inactive, align=True).collect()[0]
    assert r["numerics"][0] == [0.0, 1.0] and r["numerics"][10:] == [[0.0, 0.0], [0.0, 0.0]]


def test_rows_that_differ_in_the_place_of_a_null_are_counted(spark):
    spec = PanelSpec(numerics=("value", "trials"), categories=("country", "funnel"))
    t = dt.datetime(2025, 1, 1)
    rows = [("a", t, t, [None, 0.0], None, "x"), ("a", t, t, [0.0, None], None, "x"), ("a", t, t, [0.0, None], "x", None),
            ("b", t, t, [0.0, None], None, "x"), ("b", t, t, [0.0, None], None, "x")]
    df = spark.createDataFrame(rows, "entity_id string, snapshot_time timestamp, loaded_at timestamp, numerics array<double>, "
                                     "country string, funnel string").withColumn("h", sq.value_hash(spec))
    assert [[r[0] for r in sq.short_histories(df, "entity_id", n, "h").collect()] for n in (0, 1, 2)] == [[], ["b"], ["b"]]


def test_stored_sequences_shuffle_wide_rows_once(spark):
    """Everything before the gathering of steps joins by broadcast."""
    _, seq = build_sequence_table(spark, data_dir("0.001"))
    plan = seq._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_entity_is_dropped_before_the_shuffle(spark):
    # 12,000 rows of one entity and 2,000 entities of nine rows each.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") < 12000, F.lit("hot")).otherwise(
            F.concat(F.lit("e"), (F.col("id") % 2000).cast("string"))).alias("entity_id"), "id")
    got = sq.eligible_rows(rows, "entity_id", 12, broadcast_rows=10)
    assert got.count() == 18000 and got.where(F.col("entity_id") == "hot").count() == 0
