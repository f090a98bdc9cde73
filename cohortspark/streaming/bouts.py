"""Incremental 5-minute bout summaries of arriving wrist samples (Structured Streaming).

The stream keeps two pieces of state in the checkpointed state store: the ``(id, step)``
keys already seen, so a repeated sample never counts twice even across batches, and the
running sums per ``(id, bout_start)``.  Late samples simply update their bout, whatever
their arrival order.  Each micro-batch writes its updated bouts to a folder named by the
batch id with overwrite semantics, so a batch replayed after a failure rewrites the same
folder: together with the checkpoint this gives exactly-once results across restarts.
The current table is the latest written row of every bout.

Scale: the dedup state holds one key per distinct sample.  On a cluster use the RocksDB
state store (set here when the session has no provider configured) so state lives on
local disk of executors and is checkpointed incrementally.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark import preset
from cohortspark.operators.timeseries import bucket_start, event_seconds
from cohortspark.sources import tables

SERIES_SCHEMA = (
    "id string, step bigint, x float, y float, z float, enmo float, anglez float, non_wear_flag float, light float, "
    "battery_voltage float, time_of_day bigint, weekday tinyint, quarter tinyint, relative_date_pciat int"
)


def bout_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming running sums per bout from Parquet sample files arriving under ``source``."""
    reader = spark.readStream.schema(SERIES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(source)
    worn = raw.where(F.col("non_wear_flag") == 0).dropDuplicates(["id", "step"])
    enmo = F.when(~F.isnan("enmo"), F.col("enmo").cast("double"))
    return worn.select("id", bucket_start(event_seconds(), preset.BOUT_SECONDS).alias("bout_start"),
                       enmo.alias("e"), F.col("anglez").cast("double").alias("a")).groupBy("id", "bout_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("e").alias("e_sum"), F.count("e").alias("e_n"),
        F.sum("a").alias("a_sum"), F.count("a").alias("a_n"))


def start_bout_summary(spark: SparkSession, source: str, out_dir: str, checkpoint: str, file_glob: str | None = None,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the bout summary stream writing to ``out_dir``."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (bout_stream(spark, source, file_glob, max_files).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bout_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current bout table: the latest written row of every bout."""
    rows = spark.read.parquet(out_dir)
    w = Window.partitionBy("id", "bout_start").orderBy(F.col("batch").desc())
    latest = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select("id", "bout_start", "n", F.try_divide("e_sum", F.col("e_n").cast("double")).alias("enmo_mean"),
                         F.try_divide("a_sum", F.col("a_n").cast("double")).alias("anglez_mean"))


def stream_bout_summary(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the bout stream over the ``series`` table of ``root`` until caught up; return the bout table.

    Output and checkpoint go to ``work_dir``, by default a new folder under the session's
    checkpoint directory (a shared folder on a cluster).
    """
    from cohortspark.session import ensure_checkpoint_dir

    base = work_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/bout-summary-{uuid.uuid4().hex}"
    # A stream takes a single file only by a pattern; this one also fits a table stored as a folder of files.
    source = f"{root.rstrip('/')}/{{{tables.SERIES}.parquet}}"
    query = start_bout_summary(spark, source, f"{base}/bouts", f"{base}/checkpoint")
    query.awaitTermination()
    return read_bout_summary(spark, f"{base}/bouts")
