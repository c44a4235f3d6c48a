"""Read the panel tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``snapshots`` (row per entity
and snapshot), ``outcomes`` (later value bookings), ``forecasts`` (stored model
forecasts), ``calendar`` (the 12 history and 12 outcome dates) and
``cohort_rules`` (named funnel transitions).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Calendar:
    """History and outcome dates of the panel, ordered by step (1-based).

    The calendar is a fixed, tiny dimension (24 rows whatever the panel size),
    so its dates are held as literals: filters on them reach the Parquet scan
    as pushed ``IN`` predicates.
    """

    history: tuple[dt.date, ...]
    outcome: tuple[dt.date, ...]

    MAX_ROWS = 1000

    @classmethod
    def from_frame(cls, calendar: DataFrame) -> "Calendar":
        rows = calendar.select("role", "step", "snapshot_date").limit(cls.MAX_ROWS + 1).collect()
        if len(rows) > cls.MAX_ROWS:
            raise ValueError("calendar is not a small date dimension")
        hist = sorted((r["step"], r["snapshot_date"]) for r in rows if r["role"] == "history")
        outc = sorted((r["step"], r["snapshot_date"]) for r in rows if r["role"] == "outcome")
        return cls(tuple(d for _, d in hist), tuple(d for _, d in outc))

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Calendar":
        return cls.from_frame(read_table(spark, root, "calendar"))

    @staticmethod
    def midnight(d: dt.date) -> "F.Column":
        """Midnight of a date as a time-zone-free timestamp literal."""
        return F.expr(f"TIMESTAMP_NTZ '{d.isoformat()} 00:00:00'")

    @staticmethod
    def _step_expr(col, dates) -> "F.Column":
        expr = None
        for i, d in enumerate(dates, start=1):
            cond = col == Calendar.midnight(d)
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr

    def history_step(self, col) -> "F.Column":
        """1-based history step of a timestamp column, null off the grid."""
        return self._step_expr(col, self.history)

    def outcome_step(self, col) -> "F.Column":
        return self._step_expr(col, self.outcome)

    def on_history(self, col) -> "F.Column":
        return col.isin([self.midnight(d) for d in self.history])

    def on_outcome(self, col) -> "F.Column":
        return col.isin([self.midnight(d) for d in self.outcome])
