"""Vocabularies, min-max scaling and imputation."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortcast.operators import features as ft
from cohortcast.spec import PanelSpec

CATS = ("country", "source_a", "purpose_a", "source_b", "purpose_b", "funnel")


def test_vocabulary_order_and_unseen_code(spark):
    train = spark.createDataFrame([("t", v) for v in ["b", "a", "c", "c", None]], "cohort string, country string")
    vocab = ft.fit_index(train, ["country"])
    codes = {r["label"]: r["code"] for r in vocab.collect()}
    assert codes == {"c": 0, "a": 1, "b": 2}
    spec = PanelSpec(numerics=("value",), categories=("country", "funnel"))
    rows = spark.createDataFrame([("t", "a", "X"), ("t", "zz", "X"), ("t", None, "X")],
                                 "cohort string, country string, funnel string")
    got = [r["code_country"] for r in ft.apply_index(rows, vocab, spec).orderBy("country").collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [1, 3, 3]


def test_case_and_spaces_are_distinct_labels(spark):
    train = spark.createDataFrame([("t", "US"), ("t", "us "), ("t", "US")], "cohort string, country string")
    assert {r["label"]: r["n"] for r in ft.fit_index(train, ["country"]).collect()} == {"US": 2, "us ": 1}


def test_minmax_scaling_is_not_clipped(spark):
    train = spark.createDataFrame([("t", [10.0, 3.0]), ("t", [20.0, 3.0]), ("t", [float("nan"), None])],
                                  "cohort string, numerics array<double>")
    stats = ft.fit_minmax(train, ["numerics"])
    s = stats.collect()[0]
    assert list(s["lo"]) == [10.0, 3.0] and list(s["hi"]) == [20.0, 3.0]
    rows = spark.createDataFrame([("t", [15.0, 3.0]), ("t", [25.0, None])], "cohort string, numerics array<double>")
    scaled = ft.apply_minmax(rows, stats, in_place=[("numerics", 0)])
    got = sorted(tuple(r["numerics"]) for r in scaled.collect())
    assert got[0][0] == 0.5 and got[1][0] == 1.5
    assert got[0][1] is None and got[1][1] is None  # constant column scales to null
    imputed = ft.impute(scaled, ["numerics"], [])
    assert all(r["numerics"][1] == 0.0 for r in imputed.collect())


def test_inverse_scale_undoes_scaling(spark):
    rows = spark.createDataFrame([(-5.0, -1.0), (0.0, -0.75), (12.5, -0.125), (35.0, 1.0)], "y double, scaled double")
    lo, hi = F.lit(-5.0), F.lit(35.0)
    got = rows.select("y", "scaled", ft.scale_expr(F.col("y"), lo, hi, -1, 1), ft.inverse_scale(F.col("scaled"), lo, hi, -1, 1))
    assert all(r[2] == r["scaled"] and r[3] == r["y"] for r in got.collect())


def test_labels_sum_bookings_and_fill_gaps(spark):
    import datetime as dt

    from cohortcast.operators.labels import label_array, pivot_labels
    spec = PanelSpec(numerics=("value",), horizons=2)
    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 3.0), ("b", 2, None)],
                                 "entity_id string, step int, value double")
    got = {r["entity_id"]: r["labels"] for r in label_array(rows, spec).collect()}
    assert got == {"a": [5.0, 0.0], "b": [0.0, 0.0]}
    wide = pivot_labels(rows, spec, [dt.date(2025, 12, 30), dt.date(2026, 1, 29)])
    assert wide.columns == ["entity_id", "label_2025-12-30", "label_2026-01-29"]
    assert {tuple(r) for r in wide.collect()} == {("a", 5.0, 0.0), ("b", 0.0, 0.0)}


def test_scaling_uses_the_stored_span():
    """The range is not compared and subtracted again for every value."""
    assert "hi[" not in ft.scale_array_sql("numerics") and "_span[i]" in ft.scale_array_sql("numerics")
