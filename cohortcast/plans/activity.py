"""Build the customer snapshots themselves from raw events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.plans.forecasts import number
from cohortcast.session import work_path
from cohortcast.sources.dated import read_dates, write_dates
from cohortcast.sources.tables import read_table

#: Event types that get a counter; others only make a customer known.
TYPES = ("click", "view", "signup", "purchase", "error")
#: Days before a snapshot that its counters and value cover.
DAYS = 30
#: Midnights that snapshots are taken at by default.
DATES = tuple(dt.date(2024, 1, 6) + dt.timedelta(5 * i) for i in range(12))


def activity_rows(events: DataFrame, dates: Sequence[dt.date] = DATES) -> DataFrame:
    """One row per customer and snapshot date after the customer's first event.

    Rows equal in every column are one event; events without a customer or time
    are left out. Snapshots are taken at midnight, so events are added up per
    customer and day first, and only these sums are handed to the dates after them.
    A date's first event is the customer's first, which gives the tenure.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    counters = {t: f"{t}_l{DAYS}" for t in TYPES}
    bought = F.when(F.col("event_type") == "purchase", number("value")).otherwise(0.0)
    daily = known.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first"), F.sum(bought).alias("value"), *[F.count_if(F.col("event_type") == t).alias(c) for t, c in counters.items()])
    later = F.filter(F.array(*[F.lit(d) for d in sorted(set(dates))]), lambda d: d > F.col("day"))
    recent = F.col("day") >= F.date_sub("date", DAYS)
    inside = lambda c, none: F.sum(F.when(recent, F.col(c)).otherwise(none)).alias(c)
    rows = daily.withColumn("date", F.explode(later)).groupBy("user_id", "date").agg(
        F.min("first").alias("first"), inside("value", 0.0), *[inside(c, 0) for c in counters.values()])
    midnight = F.col("date").cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("first").cast("timestamp_ntz"), midnight)
    return rows.select("user_id", midnight.alias("snapshot_time"), "value", (age / (DAYS * 86_400_000_000)).alias("tenure"), *counters.values())


def activity_panel(spark: SparkSession, root: str, out: str | None = None, dates: Sequence[dt.date] = DATES) -> DataFrame:
    """Add the snapshots of ``dates`` to the panel below ``out``, which has a folder
    per date, and return the panel. Folders of other dates stay as they are."""
    out = out or work_path(spark, "activity")
    rows = activity_rows(read_table(spark, root, "events"), dates)
    write_dates(rows, out)
    return read_dates(spark, out, rows)
