"""Stored sequence sets: nested-array Parquet partitioned by split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.operators.sequences import drop_value_channel, filter_last_state
from cohortcast.sources.partitions import read_latest, write_partitions
from cohortcast.spec import ACTIVE_SUBSCRIBER


def write_sequences(seq: DataFrame, root: str) -> None:
    """Store a sequence set in place of the one under ``root``."""
    write_partitions(seq, root, ["split"])


def read_sequences(spark: SparkSession, root: str, split: str = "test", exclude_value: bool = True,
                   exclude_active: bool = True, schema: StructType | None = None) -> DataFrame:
    """One split of stored sequences. Outside the test split, entities whose
    fact state is active subscriber are dropped when ``exclude_active``; the
    test split always keeps them. ``exclude_value`` removes the value
    channel from every step."""
    df = read_latest(spark, root, schema).where(F.col("split") == split)
    if exclude_active and split != "test":
        df = filter_last_state(df, ACTIVE_SUBSCRIBER, keep=False)
    if exclude_value:
        df = drop_value_channel(df)
    return df
