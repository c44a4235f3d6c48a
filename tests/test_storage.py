"""Round trips through storage: splits and sequences."""

from __future__ import annotations

import tempfile

import pytest

from cohortcast.sources.sequences import read_sequences, write_sequences
from cohortcast.sources.splits import read_split, write_splits


def test_rewriting_a_cohort_replaces_only_its_partitions(spark):
    root = tempfile.mkdtemp(prefix="splits-") + "/out"
    a = spark.createDataFrame([("a", "train", "e1"), ("a", "test", "e2")], "cohort string, split string, entity_id string")
    b = spark.createDataFrame([("b", "train", "e3")], "cohort string, split string, entity_id string")
    write_splits(a, root)
    write_splits(b, root)
    write_splits(a, root)
    assert sorted(tuple(r) for r in read_split(spark, root, cohort="a").select("entity_id", "split").collect()) == \
        [("e1", "train"), ("e2", "test")]
    assert read_split(spark, root, cohort="b").count() == 1


def test_sequences_round_trip_and_filters(spark):
    root = tempfile.mkdtemp(prefix="seq-") + "/out"
    rows = [("e1", "train", "ACTIVE_SUBSCRIBER", [[1.0, 2.0]]), ("e2", "train", "ACTIVE_USER", [[3.0, 4.0]]),
            ("e3", "test", "ACTIVE_SUBSCRIBER", [[5.0, 6.0]])]
    df = spark.createDataFrame(rows, "entity_id string, split string, funnel string, numerics array<array<double>>")
    write_sequences(df, root)
    train = read_sequences(spark, root, "train")
    assert [(r["entity_id"], r["numerics"]) for r in train.collect()] == [("e2", [[4.0]])]
    test = read_sequences(spark, root, "test", exclude_value=False)
    assert [(r["entity_id"], r["numerics"]) for r in test.collect()] == [("e3", [[5.0, 6.0]])]


def test_rewriting_a_cohort_drops_splits_it_no_longer_has(spark):
    root = tempfile.mkdtemp(prefix="splits-") + "/out"
    rows = spark.createDataFrame([("007", "train", "e1"), ("007", "test", "e2")], "cohort string, split string, entity_id string")
    write_splits(rows, root)
    write_splits(rows.where("split = 'test'"), root)
    back = read_split(spark, root, rows.schema)
    assert back.schema == rows.schema and [tuple(r) for r in back.collect()] == [("007", "test", "e2")]


def test_a_table_without_rows_reads_back_empty(spark):
    root = tempfile.mkdtemp(prefix="splits-") + "/out"
    none = spark.createDataFrame([], "cohort string, split string, entity_id string")
    write_splits(none, root)
    assert read_split(spark, root, none.schema).count() == 0


def test_channel_names_are_stored_with_the_rows(spark):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="splits-") + "/out"
    rows = spark.createDataFrame([("a", "train", [1.0])], "cohort string, split string, numerics array<double>")
    write_splits(rows.withColumn("numerics", F.col("numerics").alias("numerics", metadata={"names": ["value"]})), root)
    assert read_split(spark, root).schema["numerics"].metadata == {"names": ["value"]}


def test_parts_can_become_empty(spark):
    root = tempfile.mkdtemp(prefix="splits-") + "/out"
    rows = spark.createDataFrame([("a", "train", 1), ("b", "train", 2), ("c", "test", 3)], "cohort string, split string, n int")
    write_splits(rows, root)
    write_splits(rows.where("cohort = 'b'"), root, ["a", "b"])
    assert sorted(tuple(r) for r in read_split(spark, root).collect()) == [("b", "train", 2), ("c", "test", 3)]
    assert read_split(spark, root, cohort="a").count() == 0

    sequences = spark.createDataFrame([("e", "test", "X", [[1.0]])], "entity_id string, split string, funnel string, numerics array<array<double>>")
    write_sequences(sequences, root + "-2")
    write_sequences(sequences.limit(0), root + "-2")
    assert read_sequences(spark, root + "-2").count() == 0


def test_a_failed_write_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="splits-") + "/out"
    rows = spark.createDataFrame([("a", "train", i) for i in range(50)], "cohort string, split string, n int")
    write_splits(rows, root)
    with pytest.raises(Exception, match="made to fail"):
        write_splits(rows.selectExpr("cohort", "split", "IF(n < 40, n, raise_error('made to fail')) AS n"), root)
    assert read_split(spark, root).count() == 50
