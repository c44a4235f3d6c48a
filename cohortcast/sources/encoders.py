"""Category codes and numeric ranges learned in training, kept by cohort name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.sources.partitions import read_latest, write_partitions

VOCABULARY = "feature string, label string, n bigint, code int, cohort string"
RANGES = "lo array<double>, hi array<double>, cohort string"


def save_encoders(vocab: DataFrame, ranges: DataFrame, root: str) -> None:
    """Store the results of ``fit_index`` and ``fit_minmax`` for the cohorts in them."""
    for df, name, fields in ((vocab, "vocabulary", VOCABULARY), (ranges, "ranges", RANGES)):
        write_partitions(df.select(*StructType.fromDDL(fields).names), f"{root}/{name}", ["cohort"], "cohort")


def load_encoders(spark: SparkSession, root: str, cohort: str) -> tuple[DataFrame, DataFrame]:
    """The stored vocabulary and ranges of one cohort."""
    parts = (read_latest(spark, f"{root}/{name}", StructType.fromDDL(fields), "cohort")
             for name, fields in (("vocabulary", VOCABULARY), ("ranges", RANGES)))
    vocab, ranges = (p.where(F.col("cohort") == cohort) for p in parts)
    return vocab, ranges
