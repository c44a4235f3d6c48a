"""Panel monitoring: data quality per date, distinct entities, funnel moves,
complete histories.

Each operator is one or two aggregations keyed by date or entity; none sorts
or windows over the whole panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions import q
from cohortcast.spec import UNKNOWN, PanelSpec


def snapshot_date_profile(history: DataFrame, spec: PanelSpec, date_col: str = "snapshot_date") -> DataFrame:
    """Per history date: rows, distinct entities, repeated rows (rows minus
    distinct rows), rows with null value, rows whose counters are all null,
    rows with null funnel, and the largest load delay in hours.

    Identical rows are first counted by time, entity and 128 bits of hashes of all
    columns, so tasks hold and exchange narrow rows whatever the number of
    channels. The per-date figures then come from those counts.
    """
    cols = [F.col(c) for c in history.columns if c != "step"]
    # Spark's hash passes over nulls, so their places are hashed as well.
    places = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    counters_null = F.expr(" AND ".join(f"{q(c)} IS NULL" for c in spec.numerics[3:]))
    # Wall-clock difference, independent of the session time zone.
    delay = F.expr(f"timestampdiff(MICROSECOND, {q(spec.time)}, {q(spec.loaded)})") / 3.6e9
    marked = history.select(
        spec.entity, F.to_date(F.col(spec.time)).alias(date_col), F.xxhash64(places, *cols).alias("_h1"),
        F.xxhash64(F.lit(1), *cols, places).alias("_h2"), F.col(spec.value).isNull().alias("_value"),
        counters_null.alias("_counters"), F.col(spec.funnel).isNull().alias("_funnel"), delay.alias("_delay"))
    grouped = marked.groupBy(date_col, spec.entity, "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(c) for c in ("_value", "_counters", "_funnel")],
        F.max("_delay").alias("_delay"))
    out = grouped.groupBy(date_col).agg(
        F.sum("_n").alias("rows"),
        F.count_distinct(spec.entity).alias("entities"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum("_value").alias("null_value"),
        F.sum("_counters").alias("null_counters"),
        F.sum("_funnel").alias("null_funnel"),
        F.max("_delay").alias("max_delay_hours"),
    )
    return out.select(date_col, *[F.col(c).cast("bigint") for c in
                                  ("rows", "entities", "repeated_rows", "null_value", "null_counters",
                                   "null_funnel")], F.col("max_delay_hours").cast("double"))


def approx_distinct_entities(history: DataFrame, spec: PanelSpec, log_size: int = 16,
                             date_col: str = "snapshot_date") -> DataFrame:
    """Theta-sketch estimate of distinct entities per history date: exact up
    to ``2 ** log_size`` entities, within 2% beyond. The sketch has a bounded
    size per date, whatever the number of rows."""
    return history.groupBy(F.to_date(F.col(spec.time)).alias(date_col)).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(spec.entity, log_size)).cast("bigint").alias("entities"))


def funnel_transitions(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Entities moving from each state to each state between consecutive
    history steps. Per entity and step the latest-loaded row counts; a null
    state is ``UNKNOWN``. One aggregation per entity holds one state per step,
    so no window or self-join is needed."""
    L = spec.history
    latest = [F.max(F.when(F.col("step") == s, F.struct(F.col(spec.loaded), F.col(spec.funnel))))
              .alias(f"_s{s}") for s in range(1, L + 1)]
    per_entity = history.groupBy(spec.entity).agg(*latest)
    moves = F.array(*[
        F.when(F.col(f"_s{s}").isNotNull() & F.col(f"_s{s + 1}").isNotNull(),
               F.struct(F.lit(s).alias("step"),
                        F.coalesce(F.col(f"_s{s}.{spec.funnel}"), F.lit(UNKNOWN)).alias("from_state"),
                        F.coalesce(F.col(f"_s{s + 1}.{spec.funnel}"), F.lit(UNKNOWN)).alias("to_state")))
        for s in range(1, L)])
    m = per_entity.select(F.explode(F.filter(moves, lambda x: x.isNotNull())).alias("m")).select("m.*")
    return m.groupBy("step", "from_state", "to_state").agg(F.count(F.lit(1)).alias("entities"))


def complete_entities(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Entities with exactly ``L`` history rows on ``L`` distinct dates. The
    set of dates is a bit mask aggregated with ``bit_or``, which combines
    map-side like a count."""
    full = (1 << spec.history) - 1
    agg = history.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bit_or(F.expr("shiftleft(1, step - 1)")).alias("_mask"))
    return agg.where((F.col("n_rows") == spec.history) & (F.col("_mask") == full)).select(
        spec.entity, F.col("n_rows").cast("bigint"))
