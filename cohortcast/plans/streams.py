"""Streaming jobs over a panel folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.session import work_path
from cohortcast.sources.tables import Calendar, read_table
from cohortcast.streaming.labels import read_label_table, start_label_stream


def streamed_outcome_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the label stream over the folder's outcome files until it has
    caught up, then return the label table."""
    out = out or work_path(spark, "label-stream")
    schema = read_table(spark, root, "outcomes").schema
    source = f"{root.rstrip('/')}/outcomes[.]parquet"
    q = start_label_stream(spark, source, schema, Calendar.read(spark, root), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return read_label_table(spark, f"{out}/table")
