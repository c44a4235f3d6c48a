"""Outcome labels, last-snapshot facts and labelled forecasts.

* :func:`label_array` and :func:`pivot_labels` sum each entity's outcome value
  per outcome step (0.0 where nothing was booked), one row per entity.
* :func:`last_snapshot` picks each entity's latest history row.
* :func:`labelled_forecasts` pairs stored forecasts with labels and segments.

All three aggregate with map-side combining, so one entity holding a large
share of the rows (the anonymous activity bucket, say) is reduced to one row
per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.spec import UNKNOWN, PanelSpec


def _step_sums(outcome_rows: DataFrame, spec: PanelSpec, horizons: int):
    return [F.coalesce(F.sum(F.when(F.col("step") == h, F.col(spec.value))), F.lit(0.0))
            for h in range(1, horizons + 1)]


def label_array(outcome_rows: DataFrame, spec: PanelSpec, name: str = "labels") -> DataFrame:
    """One row per entity with ``labels``: an array of ``H`` outcome sums.

    ``outcome_rows`` carries ``step`` (see ``sources.panel.outcome_rows``).
    Null values are ignored; a step with no non-null value gives 0.0.
    """
    return (outcome_rows.groupBy(spec.entity)
            .agg(F.array(*_step_sums(outcome_rows, spec, spec.horizons)).alias(name)))


def pivot_labels(outcome_rows: DataFrame, spec: PanelSpec, outcome_dates) -> DataFrame:
    """One row per entity with a label column per outcome date, named by the
    label prefix and the ISO date. Dates are passed in, so no extra job is
    needed to discover pivot values."""
    names = spec.label_names(outcome_dates)
    sums = _step_sums(outcome_rows, spec, len(names))
    return outcome_rows.groupBy(spec.entity).agg(*[s.alias(n) for s, n in zip(sums, names)])


def last_snapshot(history: DataFrame, spec: PanelSpec, columns: Sequence[str],
                  time_alias: str | None = None) -> DataFrame:
    """Each entity's latest row (latest time, then latest load time) reduced
    to ``columns``. ``max`` over a struct is an ordinary aggregate, so the
    reduction is partial per task and needs no window or sort."""
    key = F.struct(F.col(spec.time).alias("_t"), F.col(spec.loaded).alias("_l"),
                   *[F.col(c) for c in columns]).alias("_last")
    out = history.groupBy(spec.entity).agg(F.max(key).alias("_last"))
    sel = [F.col(spec.entity)]
    if time_alias:
        sel.append(F.col("_last._t").alias(time_alias))
    sel += [F.col(f"_last.{c}").alias(c) for c in columns]
    return out.select(*sel)


def distinct_forecasts(forecasts: DataFrame, keep_null: bool = False) -> DataFrame:
    """Forecast rows counted once per (model, entity, horizon): rows sharing
    those keys are identical copies."""
    df = forecasts if keep_null else forecasts.where(F.col("y_pred").isNotNull())
    return df.dropDuplicates(["model", "entity_id", "horizon"])


def labelled_forecasts(forecasts: DataFrame, labels: DataFrame, spec: PanelSpec,
                       facts: DataFrame | None = None, segments: Sequence[str] = (),
                       keep_null: bool = False) -> DataFrame:
    """Distinct forecasts with ``y_true`` (the label of the forecast's outcome
    step, 0.0 without bookings) and optional segment columns from ``facts``
    (null or missing segments become ``UNKNOWN``).

    The joins are on the entity id, so the later de-duplication on
    (model, entity, horizon) reuses their partitioning instead of shuffling.
    """
    f = forecasts if keep_null else forecasts.where(F.col("y_pred").isNotNull())
    df = f.select("model", spec.entity, "horizon", "y_pred").join(labels, spec.entity, "left")
    if facts is not None:
        df = df.join(facts.select(spec.entity, *segments), spec.entity, "left")
    y_true = F.coalesce(F.try_element_at(F.col("labels"), F.col("horizon")), F.lit(0.0))
    cols = [F.col("model"), F.col(spec.entity), F.col("horizon"), F.col("y_pred"), y_true.alias("y_true")]
    cols += [F.coalesce(F.col(s), F.lit(UNKNOWN)).alias(s) for s in segments]
    return df.select(*cols).dropDuplicates(["model", spec.entity, "horizon"])
