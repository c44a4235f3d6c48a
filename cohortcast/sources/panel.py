"""Scans of the snapshot and outcome tables restricted to calendar dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from cohortcast.sources.tables import Calendar, read_table, table_path
from cohortcast.spec import PanelSpec

OUTCOME_SCHEMA = StructType([
    StructField("entity_id", StringType(), True),
    StructField("snapshot_time", TimestampNTZType(), True),
    StructField("value", DoubleType(), True),
])


def history_rows(snapshots: DataFrame, calendar: Calendar, spec: PanelSpec,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Snapshot rows taken at midnight of a history date, with their 1-based
    ``step``. Off-grid rows are dropped by a predicate the scan evaluates."""
    t = F.col(spec.time)
    df = snapshots.where(calendar.on_history(t))
    if columns is not None:
        df = df.select(*columns)
    return df.withColumn("step", calendar.history_step(t))


def read_outcomes(spark: SparkSession, root: str, dates=None, calendar: Calendar | None = None) -> DataFrame:
    """Outcome rows (entity, date, value) on the listed outcome dates, read with
    a declared all-nullable schema. Null ids, null values, repeated rows and
    split bookings are kept as they are."""
    calendar = calendar or Calendar.read(spark, root)
    if dates is not None:
        calendar = Calendar(calendar.history, tuple(dates))
    df = spark.read.schema(OUTCOME_SCHEMA).parquet(table_path(root, "outcomes"))
    return df.where(calendar.on_outcome(F.col("snapshot_time")))


def outcome_rows(outcomes: DataFrame, calendar: Calendar, spec: PanelSpec) -> DataFrame:
    """Outcome rows with a known entity on an outcome date, with ``step``."""
    t = F.col(spec.time)
    return (outcomes.where(calendar.on_outcome(t) & F.col(spec.entity).isNotNull())
            .select(spec.entity, spec.time, spec.value)
            .withColumn("step", calendar.outcome_step(t)))
