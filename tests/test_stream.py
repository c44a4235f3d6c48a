"""The label stream counts every outcome row once across batches and
restarts, and agrees with a batch aggregation."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from cohortcast.sources.tables import Calendar, read_table
from cohortcast.streaming.labels import read_label_table, start_label_stream

from tests.conftest import data_dir


def test_stream_survives_restart_and_matches_batch(spark):
    root = data_dir("0.001")
    outcomes = read_table(spark, root, "outcomes")
    cal = Calendar.read(spark, root)
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/in"
    # Land the rows as several files, in shuffled order, to be read one file per batch.
    outcomes.repartition(6, F.xxhash64("loaded_at")).write.parquet(src)
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    q = start_label_stream(spark, src, outcomes.schema, cal, table, ckpt, available_now=True, max_files_per_trigger=2)
    q.awaitTermination()
    first = read_label_table(spark, table).count()
    # Restart on the same checkpoint: nothing is counted again.
    q = start_label_stream(spark, src, outcomes.schema, cal, table, ckpt, available_now=True)
    q.awaitTermination()
    got = {(r["entity_id"], r["snapshot_time"]): (round(r["label"], 6), r["n_rows"])
           for r in read_label_table(spark, table).collect()}
    assert len(got) == first
    t = F.col("snapshot_time")
    want = (outcomes.where(F.col("entity_id").isNotNull() & cal.on_outcome(t))
            .groupBy("entity_id", "snapshot_time")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("label"), F.count(F.lit(1)).alias("n")))
    assert got == {(r[0], r[1]): (round(r[2], 6), r[3]) for r in want.collect()}


def test_files_read_stay_bounded_and_a_cut_off_start_loses_nothing(spark):
    root = data_dir("0.001")
    outcomes, cal = read_table(spark, root, "outcomes").limit(300), Calendar.read(spark, root)
    work = tempfile.mkdtemp(prefix="stream-test-")
    outcomes.repartition(14, "entity_id", "loaded_at").write.parquet(f"{work}/in")
    run = lambda: start_label_stream(spark, f"{work}/in", outcomes.schema, cal, f"{work}/table", f"{work}/ckpt", True, 1, spell=3).awaitTermination()
    labels = lambda: {tuple(r) for r in read_label_table(spark, f"{work}/table").collect()}
    run()
    whole, files = labels(), read_label_table(spark, f"{work}/table").inputFiles()
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{work}/table/changes").inputFiles()
    assert sum(n for *_, n in whole) == outcomes.where(F.col("entity_id").isNotNull() & cal.on_outcome(F.col("snapshot_time"))).count()
    assert not any("/changes/0/" in f for f in files) and any("/changes/0/" in f for f in written)
    # A start without its closing mark is one that a lost driver left behind.
    starts = Path(work, "table", "starts")
    newest = max(int(p.name) for p in starts.iterdir())
    shutil.copytree(starts / str(newest), starts / str(newest + 1), ignore=lambda *_: ["_SUCCESS"])
    assert labels() == whole
    outcomes.limit(40).coalesce(1).write.mode("append").parquet(f"{work}/in")
    run()
    assert sum(n for *_, n in labels()) > sum(n for *_, n in whole)
