"""Partitioned tables whose parts can be replaced, also by nothing.

Every write puts its rows into partitions of a version of their own, below
``rows``. Once they are complete, one line in ``manifest`` per replaced group
names the version that holds its current rows, if any. Readers follow the latest
lines, so a group that became empty reads as empty, and a write that fails on
the way changes nothing. Replaced versions stay on storage until their folders
are removed by whoever owns the table.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VERSION = "_version"
MANIFEST = "part string, version string, written long, schema string"


def write_partitions(df: DataFrame, root: str, by: Sequence[str], group: str | None = None,
                     replaced: Iterable[str] | None = None) -> None:
    """Replace the table below ``root``, or the groups of it that ``replaced``
    names by their value of the string column ``group`` (by default those with rows
    in ``df``)."""
    spark, version = df.sparkSession, f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    stamped = df.withColumn(VERSION, F.lit(version))
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION, *by).parquet(f"{root}/rows")
    filled = {None} if group is None else set()
    if _exists(spark, _folder(root, version)) and group is not None:
        # As many values as the write has groups; they are read from partition names.
        stored = spark.read.schema(_with_version(df.schema)).option("basePath", f"{root}/rows").parquet(_folder(root, version))
        filled = {r[0] for r in stored.select(group).distinct().collect()}
    parts = {None} if group is None else filled | set(replaced or ())
    lines = [(part, version if part in filled else None, time.time_ns(), json.dumps(df.schema.jsonValue())) for part in parts]
    if lines:
        # One file, which Spark moves into place when it is complete.
        spark.createDataFrame(lines, MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None, group: str | None = None) -> DataFrame:
    """The current rows of the table below ``root``.

    ``group`` is the column that it was written by. Columns have the types they
    were written with, unless ``schema`` names others.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{root}/manifest") if _exists(spark, f"{root}/manifest") else None
    latest = F.max(F.struct("written", "version", "schema")).alias("last")
    lines = [] if manifest is None else manifest.groupBy("part").agg(latest).select("part", "last.*").collect()
    if schema is None:
        if not lines:
            raise FileNotFoundError(f"no table below {root}")
        schema = StructType.fromJson(json.loads(max(lines, key=lambda r: r.written).schema))
    current: dict[str, list[str | None]] = {}
    for line in lines:
        if line.version is not None and _exists(spark, _folder(root, line.version)):
            current.setdefault(line.version, []).append(line.part)
    if not current:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_version(schema)).option("basePath", f"{root}/rows").parquet(*(_folder(root, v) for v in current))
    if group is not None:
        chosen = [(F.col(VERSION) == version) & F.col(group).isin(parts) for version, parts in current.items()]
        rows = rows.where(_any(chosen))
    return rows.select(*schema.names)


def _any(conditions: list):
    """Whether one of the conditions holds, as a balanced tree of any size."""
    while len(conditions) > 1:
        conditions = [a | b for a, b in zip(conditions[::2], conditions[1::2])] + conditions[len(conditions) // 2 * 2:]
    return conditions[0]


def _folder(root: str, version: str) -> str:
    return f"{root}/rows/{VERSION}={version}"


def _with_version(schema: StructType) -> StructType:
    return StructType([*schema, StructField(VERSION, StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
