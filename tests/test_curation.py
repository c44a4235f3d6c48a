"""Curated panels, stored dates, and new snapshots encoded with stored state."""

import datetime as dt

from pyspark.sql import functions as F

from cohortcast.operators.curation import curate_snapshots
from cohortcast.operators.features import fit_index, fit_minmax
from cohortcast.plans.features import encode_snapshots
from cohortcast.session import work_path
from cohortcast.sources.dated import read_dates, write_dates
from cohortcast.sources.encoders import load_encoders, save_encoders
from cohortcast.spec import PanelSpec

SPEC = PanelSpec(numerics=("value", "trials"), categories=("country", "funnel"))
DAY, NEXT = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 31)
FIELDS = "entity_id string, snapshot_time timestamp_ntz, loaded_at timestamp_ntz, value double, trials double, country string, funnel string"


def snapshots(spark, *rows):
    return spark.createDataFrame([(e, t, t + dt.timedelta(hours=h), *rest) for e, t, h, *rest in rows], FIELDS)


def test_latest_load_replaces_the_row_and_ties_take_the_greatest_value(spark):
    landed = snapshots(
        spark,
        ("a", DAY, 1, 9.0, 1.0, "US", "X"),
        ("a", DAY, 2, None, 2.0, None, "X"),
        ("b", DAY, 1, 1.0, None, "US", "X"),
        ("b", DAY, 1, None, 3.0, "us", "X"),
    )
    for rows in (landed, landed.unionByName(landed)):
        got = {r.entity_id: (r.value, r.trials, r.country) for r in curate_snapshots(rows, SPEC).collect()}
        assert got == {"a": (None, 2.0, None), "b": (1.0, 3.0, "us")}


def test_one_date_is_replaced_and_read_alone(spark):
    root = work_path(spark, "dates")
    both = snapshots(spark, ("a", DAY, 1, 1.0, 1.0, "US", "X"), ("a", NEXT, 1, 2.0, 1.0, "US", "X"))
    write_dates(both, root)
    write_dates(snapshots(spark, ("b", NEXT, 1, 3.0, 1.0, "US", "X")), root)
    values = lambda df: sorted((r.entity_id, r.value) for r in df.collect())
    assert values(read_dates(spark, root, both)) == [("a", 1.0), ("b", 3.0)]
    chosen = read_dates(spark, root, both, [NEXT.date()])
    assert values(chosen) == [("b", 3.0)]
    assert len(chosen.inputFiles()) and "PartitionFilters: [isnotnull(snapshot_date" in chosen._jdf.queryExecution().toString()


def test_stored_state_encodes_unseen_categories_and_values(spark):
    root = work_path(spark, "encoders")
    row = lambda *values: [("c", *values)]
    fields = "cohort string, numerics array<double>, country string, funnel string"
    train = spark.createDataFrame(row([0.0, 5.0], "US", "X") + row([10.0, 5.0], "US", "Y") + row([5.0, 5.0], "DE", "X"), fields)
    save_encoders(fit_index(train, SPEC.categories), fit_minmax(train, ["numerics"]), root)
    new = spark.createDataFrame(row([20.0, 7.0], " US", None) + row([None, float("nan")], "DE", "Y"), fields).drop("cohort")
    rows = encode_snapshots(new, *load_encoders(spark, root, "c"), SPEC, "c").orderBy(F.desc("country")).collect()
    got = {(tuple(r.numerics), r.code_country, r.code_funnel, r.funnel) for r in rows}
    assert got == {((2.0, 0.0), 2, 2, "UNKNOWN"), ((0.0, 0.0), 1, 1, "Y")}
