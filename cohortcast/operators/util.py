"""Materialising intermediate tables and joining small derived tables.

:func:`materialize` writes a table to a fresh folder below the shared
checkpoint folder and reads it back: the lineage is cut (a lost executor
re-reads the files instead of recomputing the plan), the work is done once,
and the planner sees the table's real size.

A derived table's size is unknown to the planner until it runs, so the
planner would shuffle the large side to meet it. :func:`small_table`
materialises the derived table, counts it, and marks it for broadcast only
when the count is within the limit; beyond it the join stays a shuffled
sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.session import work_table

BROADCAST_ROWS = 200_000


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder
    and return the stored table."""
    spark = df.sparkSession
    path = work_table(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def small_table(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` and broadcast it if it has at most ``max_rows``
    rows."""
    stored = materialize(df, "small")
    n = stored.limit(max_rows + 1).count()
    if n <= max_rows:
        stored = F.broadcast(stored)
        stored.is_small = True
    return stored


def is_broadcast(df: DataFrame) -> bool:
    """Whether :func:`small_table` marked ``df`` for broadcast."""
    return "is_small" in vars(df)
