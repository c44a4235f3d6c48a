"""Shared inputs of the jobs: calendar, spec, history rows, labels, segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.labels import label_array, labelled_forecasts, last_snapshot
from cohortcast.sources.panel import history_rows, outcome_rows
from cohortcast.sources.tables import Calendar, read_table
from cohortcast.spec import PanelSpec


@dataclass
class Panel:
    """The tables of one panel folder and the spec read from them."""

    spark: SparkSession
    root: str
    calendar: Calendar
    spec: PanelSpec
    snapshots: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Panel":
        snaps = read_table(spark, root, "snapshots")
        return cls(spark, root, Calendar.read(spark, root), PanelSpec.from_snapshots(snaps), snaps)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def history(self, columns=None) -> DataFrame:
        return history_rows(self.snapshots, self.calendar, self.spec, columns)

    def outcomes(self) -> DataFrame:
        return outcome_rows(self.table("outcomes"), self.calendar, self.spec)

    def labels(self) -> DataFrame:
        """One row per entity with its ``H`` outcome sums."""
        return label_array(self.outcomes(), self.spec)

    def facts(self, with_time: bool = False) -> DataFrame:
        """Each entity's latest history row reduced to the category columns."""
        s = self.spec
        cols = [s.entity, s.time, s.loaded, *s.categories]
        return last_snapshot(self.history(cols), s, list(s.categories),
                             time_alias="fact_time" if with_time else None)

    def forecasts(self) -> DataFrame:
        return self.table("forecasts")

    def labelled(self, segments: bool = False) -> DataFrame:
        """Distinct non-null forecasts with ``y_true`` and, optionally, the
        entity's last-snapshot categories (``UNKNOWN`` when missing)."""
        s = self.spec
        if segments:
            return labelled_forecasts(self.forecasts(), self.labels(), s, self.facts(),
                                      list(s.categories))
        return labelled_forecasts(self.forecasts(), self.labels(), s)
