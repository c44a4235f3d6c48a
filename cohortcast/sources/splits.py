"""Prepared cohorts on storage: Parquet partitioned by cohort and split.

Writing a cohort again replaces all its splits and leaves other cohorts under
the same root untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.sources.partitions import read_latest, write_partitions


def write_splits(df: DataFrame, root: str, cohorts: Iterable[str] | None = None) -> None:
    """Store the cohorts present in ``df``. Name the ``cohorts`` that are
    written, and those without rows become empty."""
    write_partitions(df, root, ["cohort", "split"], "cohort", cohorts)


def read_split(spark: SparkSession, root: str, schema: StructType | None = None, cohort: str | None = None,
               split: str | None = None, dedupe: bool = False) -> DataFrame:
    """Read saved rows; cohort and split filters prune partitions. ``schema``
    replaces the stored one."""
    df = read_latest(spark, root, schema, "cohort")
    if cohort is not None:
        df = df.where(F.col("cohort") == cohort)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.dropDuplicates() if dedupe else df
