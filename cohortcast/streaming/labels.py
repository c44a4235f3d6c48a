"""Label totals maintained from outcome rows read as a stream.

Outcome rows arrive as files, late rows included. A streaming aggregation
keeps the running total and row count per (entity, outcome date) in the
state store; in update mode each micro-batch emits the keys whose totals
changed, and ``foreachBatch`` upserts them into the label table.

The label table is made of spells of :data:`SPELL` batches. A batch writes its
changed totals into a folder of its own with overwrite, so a batch replayed
after a restart replaces its earlier attempt instead of adding to it. The last
batch of a spell also writes the whole table as the start of the next spell.
Readers take the newest complete start and the changes since, so they open a
bounded number of files however long the stream has run, and a start that was
cut short is passed over until its batch is replayed. Together with the
stream's checkpoint (source offsets and state) every input row counts exactly
once, whatever the batching, arrival order or restarts.

No watermark is set: lateness is measured by load time, and a late booking
must still change its label, so no key is ever closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.sources.tables import Calendar

#: Batches after which the label table is written as a whole.
SPELL = 20


def label_updates(outcomes: DataFrame, calendar: Calendar, entity: str = "entity_id",
                  time: str = "snapshot_time", value: str = "value") -> DataFrame:
    """Streaming aggregation of outcome rows into running totals."""
    rows = outcomes.where(F.col(entity).isNotNull() & calendar.on_outcome(F.col(time)))
    return rows.groupBy(entity, time).agg(F.sum(value).alias("label_sum"),
                                          F.count(F.lit(1)).alias("n_rows"))


def _upsert(table: str, entity: str, time: str, spell: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        number = batch_id // spell
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{table}/changes/{number}/{batch_id}")
        if batch_id % spell == spell - 1:
            _latest(batch.sparkSession, table, number, entity, time).write.mode("overwrite").parquet(f"{table}/starts/{number + 1}")
    return write


def _latest(spark: SparkSession, table: str, number: int, entity: str, time: str) -> DataFrame:
    """Per key the newest totals among the start of a spell and its changes."""
    paths = [f"{table}/starts/{number}"] if number else []
    paths += sorted(str(f.getPath()) for f in _listed(spark, f"{table}/changes/{number}"))
    rows = spark.read.parquet(*paths)
    newest = rows.groupBy(entity, time).agg(F.max(F.struct("batch_id", "label_sum", "n_rows")).alias("_r"))
    return newest.select(entity, time, "_r.*")


def _listed(spark: SparkSession, path: str) -> list:
    """Entries of a folder; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(store.listStatus(path)) if store.exists(path) else []


def start_label_stream(spark: SparkSession, source: str, schema: StructType, calendar: Calendar,
                       table: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None, spell: int = SPELL):
    """Start the stream from Parquet files at ``source`` (a folder or glob)
    into the label table at ``table``."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = label_updates(reader.parquet(source), calendar)
    writer = (updates.writeStream.outputMode("update").foreachBatch(_upsert(table, "entity_id", "snapshot_time", spell))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_label_table(spark: SparkSession, table: str, entity: str = "entity_id",
                     time: str = "snapshot_time") -> DataFrame:
    """Current labels: per key, the totals written by the latest batch.
    ``label`` is the sum of non-null values, 0.0 when all were null."""
    starts = {int(f.getPath().getName()): str(f.getPath()) for f in _listed(spark, f"{table}/starts")}
    whole = [n for n, path in starts.items() if any(f.getPath().getName() == "_SUCCESS" for f in _listed(spark, path))]
    latest = _latest(spark, table, max(whole, default=0), entity, time)
    return latest.select(entity, time, F.coalesce("label_sum", F.lit(0.0)).alias("label"), F.col("n_rows").cast("bigint"))
