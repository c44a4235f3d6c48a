"""Panel tables stored with one folder per snapshot date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = "snapshot_date"


def write_dates(rows: DataFrame, root: str, time: str = "snapshot_time") -> None:
    """Store ``rows``; dates among them replace what was stored for these
    dates, other dates stay as they are."""
    dated = rows.withColumn(FOLDER, F.to_date(time))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER).parquet(root)


def read_dates(spark: SparkSession, root: str, like: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Stored rows with the columns of ``like``, of all dates or from the
    folders of the chosen ones alone."""
    rows = spark.read.schema(like.schema.add(FOLDER, "date")).parquet(root)
    if dates is not None:
        rows = rows.where(F.col(FOLDER).isin(list(dates)))
    return rows.drop(FOLDER)
