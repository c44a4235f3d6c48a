"""Written tables between the steps of a long job."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from cohortcast.session import work_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then depend on files that every executor can reach, not on
    work that a lost executor takes with it. Spark deletes the shuffle files
    of finished steps only when the driver's garbage is collected, so that is
    asked for here: a job holds the shuffles of one step at a time.
    """
    spark = df.sparkSession
    path = work_table(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    schema = df.schema
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)
