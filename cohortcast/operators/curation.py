"""The current panel: one row per customer and date from landed snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.sources.tables import Calendar
from cohortcast.spec import ANONYMOUS, PanelSpec


def quarantine_reason(calendar: Calendar, spec: PanelSpec) -> F.Column:
    """Why a landed row is no part of the panel; null for rows that are."""
    return (F.when(F.col(spec.entity) == ANONYMOUS, F.lit("anonymous"))
            .when(~calendar.on_history(F.col(spec.time)), F.lit("off_date")))


def snapshot_versions(landed: DataFrame, spec: PanelSpec) -> DataFrame:
    """Every version that the row of an entity and date has had.

    A version is what :func:`curate_snapshots` made of the rows loaded at one time.
    Its ``state`` is a hash of all values; nulls are hashed with their places,
    because Spark's hash passes over them.
    """
    keys = [spec.entity, spec.time, spec.loaded]
    values = [c for c in landed.columns if c not in keys]
    rows = landed.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
    return rows.select(*keys, F.xxhash64(*values, F.array(*[F.col(c).isNull() for c in values])).alias("state"))


def curate_snapshots(landed: DataFrame, spec: PanelSpec) -> DataFrame:
    """The latest loaded row of every entity and date.

    Where different rows were loaded at the same time, each column takes its
    greatest value among them. Repeats and row order change nothing. Both steps
    use the same keys, so rows are shuffled once.
    """
    keys = [spec.entity, spec.time]
    latest = landed.withColumn("_latest", F.max(spec.loaded).over(Window.partitionBy(*keys)))
    rest = [c for c in landed.columns if c not in keys]
    return latest.where(F.col(spec.loaded) == F.col("_latest")).groupBy(*keys).agg(*[F.max(c).alias(c) for c in rest])
