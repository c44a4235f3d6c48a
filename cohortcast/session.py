"""Spark session settings and the shared work folder.

Jobs that persist intermediate tables write them below the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with skew-join splitting,
# UTC timestamps, Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or fetch) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName("cohortcast")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for a
    local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="cohortcast-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


_RECORD: ContextVar[list[str] | None] = ContextVar("work_tables", default=None)


def work_table(spark: SparkSession, name: str) -> str:
    """A :func:`work_path` for a table that only the job at hand reads."""
    path = work_path(spark, name)
    if (record := _RECORD.get()) is not None:
        record.append(path)
    return path


@contextmanager
def recorded_tables(record: list[str]) -> Iterator[None]:
    """Add the work tables that are begun inside to ``record``."""
    token = _RECORD.set(record)
    try:
        yield
    finally:
        _RECORD.reset(token)


def delete_tables(spark: SparkSession, record: list[str]) -> None:
    """Delete the work tables in ``record`` and empty it."""
    while record:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(record.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the work tables of the jobs inside when they are done.

    Results are lazy, so write or collect them inside as well.
    """
    record: list[str] = []
    try:
        with recorded_tables(record):
            yield
    finally:
        delete_tables(spark, record)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Jobs that run NumPy inside tasks (``mapInArrow``) pickle functions of
    this package by reference. The package is zipped once per Spark context
    on the driver and added with ``addPyFile``, which Spark serves to every
    executor; a cluster that installs the package on its executors needs
    nothing more.
    """
    import pathlib
    import zipfile

    sc = spark.sparkContext
    if "has_cohortcast" in vars(sc):
        return
    pkg = pathlib.Path(__file__).resolve().parent
    target = pathlib.Path(tempfile.mkdtemp(prefix="cohortcast-pkg-")) / "cohortcast.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(pkg.rglob("*")):
            if f.is_file() and f.suffix in (".py", ".sql"):
                z.write(f, f.relative_to(pkg.parent))
    sc.addPyFile(str(target))
    sc.has_cohortcast = True
