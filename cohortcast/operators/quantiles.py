"""Exact order statistics of many groups at once, in bounded memory.

The value at a rank is found by refining a histogram. A first pass counts the
rows of each group in equal steps between its smallest and largest value. The
step that a rank falls into is narrowed to the smallest and largest value it
really holds, and only its rows are counted again in finer steps, until it
holds one value. No group is sorted or gathered: each pass shuffles at most
:data:`STEPS` counts per group and open rank, whatever the number of rows.
Few passes are needed, one where values are small whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.util import BROADCAST_ROWS, materialize

#: Histogram steps per group and pass.
STEPS = 2048


def values_at_ranks(rows: DataFrame, by: Sequence[str], ranks: Callable[[Column], Column], value: str = "value",
                    weight: str | None = None) -> DataFrame:
    """The values at given places of each group's sorted values.

    ``ranks`` turns a group's number of rows into an array of places, counted
    from 1. Nulls are left out; ``weight`` names a column that says how often
    a row counts. Returns ``by``, ``total`` (rows of the group), ``rank`` and
    ``value``, one row per distinct place; groups without values are missing.
    Values are finite.
    """
    by = list(by)
    n = F.col(weight) if weight else F.lit(1)
    rows = rows.select(*by, F.col(value).cast("double").alias("_v"), n.cast("long").alias("_n")).where("_v IS NOT NULL AND _n > 0")
    whole = rows.groupBy(*by).agg(F.sum("_n").alias("total"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    # Each place lies among the rows from _lo to _hi, of which _before are below _lo.
    open_ = whole.select(*by, "total", "_lo", "_hi", F.lit(0).cast("long").alias("_before"),
                         F.explode(F.array_distinct(ranks(F.col("total")))).alias("rank"))
    found = None
    while True:
        places = materialize(open_, "ranks")
        done = places.where("_lo = _hi").select(*by, "total", "rank", F.col("_lo").alias("value"))
        found = done if found is None else found.unionByName(done)
        places = places.where("_lo < _hi")
        waiting = places.count()
        if not waiting:
            return found
        pieces = places.select(*by, "_before", "_lo", "_hi").distinct()
        pieces = F.broadcast(pieces) if waiting <= BROADCAST_ROWS else pieces
        step = F.least(F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * STEPS), F.lit(STEPS - 1))
        inside = rows.join(pieces, by).where("_v BETWEEN _lo AND _hi")
        counts = inside.groupBy(*by, "_before", step.alias("_step")).agg(
            F.sum("_n").alias("_n"), F.min("_v").alias("_from"), F.max("_v").alias("_to"))
        upto = F.sum("_n").over(Window.partitionBy(*by, "_before").orderBy("_step"))
        counts = counts.withColumn("_upto", F.col("_before") + upto)
        met = places.join(counts, [*by, "_before"]).where("rank <= _upto AND rank > _upto - _n")
        open_ = met.select(*by, "total", F.col("_from").alias("_lo"), F.col("_to").alias("_hi"),
                           (F.col("_upto") - F.col("_n")).alias("_before"), "rank")


def interpolated_quantiles(rows: DataFrame, by: Sequence[str], parts: int, value: str = "value") -> DataFrame:
    """Quantiles at ``k / parts`` for k = 0 ... ``parts`` per group, linearly
    interpolated at position ``q (N - 1)`` of the sorted values, as an array
    ``quantiles``."""
    by = list(by)
    place = lambda total, k: (total - 1) * k / parts
    below = lambda total, k: F.floor(place(total, k)).cast("long") + 1
    ranks = lambda total: F.array(*(x for k in range(parts + 1) for x in (below(total, k), F.least(below(total, k) + 1, total))))
    found = values_at_ranks(rows, by, ranks, value)
    at = found.groupBy(*by, "total").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_at"))

    def quantile(k: int) -> Column:
        low = F.element_at("_at", below(F.col("total"), k))
        high = F.element_at("_at", F.least(below(F.col("total"), k) + 1, F.col("total")))
        return low + (place(F.col("total"), k) - F.floor(place(F.col("total"), k))) * (high - low)

    return at.select(*by, F.array(*map(quantile, range(parts + 1))).alias("quantiles"))
