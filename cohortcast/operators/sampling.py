"""Reproducible, exact sampling and splitting of entities at any scale.

Entities are ordered by the lower-case hex MD5 of ``seed || salt || id``
(then by id). A global ``row_number`` would run in a single task, so the rank
is built in two levels instead: the first hex digits of the hash pick one of
``16 ** digits`` buckets, a small table of bucket counts gives each bucket's
offset, and entities are numbered inside their bucket. MD5 spreads entities
evenly, so every bucket holds about ``N / 16 ** digits`` of them.

The same hash is available in SQL engines, so the sample can be recomputed
outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.util import materialize, small_table


def hash_key(seed, salt: str, entity: str = "entity_id"):
    return F.md5(F.concat(F.lit(f"{seed}{salt}"), F.col(entity).cast("string")))


def split_key(seed, entity: str = "entity_id"):
    """The hash that orders entities for :func:`split_entities`: each split is a
    range of it."""
    return hash_key(seed, ":split:", entity)


def exact_rank(df: DataFrame, key, entity: str = "entity_id", by: Sequence[str] = (),
               limit: int | None = None, digits: int = 4) -> DataFrame:
    """Add ``rank`` (1-based, ordered by ``key`` then ``entity`` within each
    ``by`` group) and ``total`` (rows of the group, capped at ``limit``).
    With ``limit`` only rows ranked within it are kept."""
    by = list(by)
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.substring("_key", 1, digits))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by).orderBy("_bucket")
    offsets = counts.select(*by, "_bucket",
                            (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_offset"),
                            F.sum("_cnt").over(Window.partitionBy(*by)).alias("_total"))
    if limit is not None:
        offsets = offsets.where(F.col("_offset") < limit).withColumn(
            "_total", F.least(F.col("_total"), F.lit(limit)))
    # At most 16 ** digits rows per group: a bounded table.
    offsets = small_table(offsets, max_rows=(16 ** digits) * 64)
    ranked = keyed.join(offsets, [*by, "_bucket"])
    inner = Window.partitionBy(*by, "_bucket").orderBy("_key", entity)
    ranked = ranked.withColumn("rank", (F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.withColumnRenamed("_total", "total").drop("_key", "_bucket", "_offset", "_cnt")


def sample_entities(entities: DataFrame, cap: int = 120_000, seed: int = 3,
                    entity: str = "entity_id", by: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(cap, total)`` entities per ``by`` group, without
    replacement, with their ``rank``. A larger cap extends a smaller cap's
    sample."""
    return exact_rank(entities, hash_key(seed, ":sample:", entity), entity, by, limit=cap)


def split_entities(sample: DataFrame, seed: int = 3, cuts: tuple[int, int] = (7, 8),
                   entity: str = "entity_id", by: Sequence[str] = ()) -> DataFrame:
    """Exact, disjoint split of ``n`` entities: numbers (from 0, in hash
    order) below ``floor(n * 7 / 10)`` are train, below ``floor(n * 8 / 10)``
    validation, the rest test."""
    ranked = exact_rank(sample.drop("rank", "total"), split_key(seed, entity), entity, by)
    pos = F.col("rank") - 1
    n = F.col("total")
    split = (F.when(pos < F.floor(n * cuts[0] / 10), F.lit("train"))
             .when(pos < F.floor(n * cuts[1] / 10), F.lit("validation"))
             .otherwise(F.lit("test")))
    return ranked.withColumn("split", split).drop("rank", "total")


def ordered_rank(df: DataFrame, by: Sequence[str], order: Sequence, name: str = "rank", total: str | None = None) -> DataFrame:
    """Exact 1-based rank of every row within its ``by`` group under the sort
    ``order`` (Columns), without gathering a group into one task.

    Rows are range-partitioned on (group, order) and sorted within each
    partition, so a group's rows occupy consecutive positions of consecutive
    partitions. A row's position inside its partition comes from
    ``monotonically_increasing_id`` (stored with the rows, so recomputation
    cannot change it); a small table of per-partition group counts gives
    each partition's offset within the group. ``total`` names a column whose
    running sum up to each row is added as ``running``.
    """
    by = list(by)
    keys = [F.col(c) for c in by] + list(order)
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    t = materialize(placed.withColumn("_id", F.monotonically_increasing_id()), "ranked")
    t = t.withColumn("_pid", F.shiftright(F.col("_id"), 33)).withColumn(
        "_li", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    summed = [F.sum(total).alias("_sum")] if total else []
    parts = t.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_c"), F.min("_li").alias("_first"), *summed)
    w = Window.partitionBy(*by).orderBy("_pid")
    earlier = [(F.sum("_sum").over(w) - F.col("_sum")).alias("_earlier")] if total else []
    # One row per (partition, group): bounded by partitions times groups.
    offs = small_table(parts.select("_pid", *by, (F.sum("_c").over(w) - F.col("_c")).alias("_off"), "_first", *earlier))
    out = t.join(offs, ["_pid", *by])
    if total:
        inside = F.sum(total).over(Window.partitionBy("_pid", *by).orderBy("_li"))
        out = out.withColumn("running", F.col("_earlier") + inside).drop("_earlier")
    return out.withColumn(name, (F.col("_off") + F.col("_li") - F.col("_first") + 1).cast("bigint")).drop(
        "_id", "_pid", "_li", "_off", "_first")
