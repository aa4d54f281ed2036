"""Stream the per-batch training log into a curated table and keep epoch rollups current.

Each micro-batch is reduced by the ``latest_batch_values`` rule and written to a folder
of its own, named for the stream and the micro-batch; ``curated_values`` applies the same
rule to all folders, which merges them by key. Nothing written earlier is ever replaced,
so a crash at any moment loses no rows: the restarted stream repeats its last micro-batch
and writes that folder anew. The rule picks the same row whatever the arrival order and
however often a row is seen, so repeated and late rows need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import runlog

VALUE_COLUMNS = ["run_id", "phase", "epoch", "batch_idx", "metric", "step", "value", "batch_size", "logged_at", "ingested_at"]
ROLLUP_KEYS = ["run_id", "epoch", "phase", "metric"]
#: Rows are stored by a hash of run and epoch, so that a refresh reads only the parts it needs.
BUCKETS = 32
#: Every micro-batch writes folders and looks through the curated table, so many small files share one.
BYTES_PER_TRIGGER = 256 << 20


def curated_values(spark: SparkSession, table: str) -> DataFrame:
    """Every batch value of the curated table once, as last logged."""
    return runlog.latest_batch_values(spark.read.parquet(table).select(*VALUE_COLUMNS))


def current_rollups(spark: SparkSession, table: str) -> DataFrame:
    """The newest rollup of each run, epoch, phase and metric."""
    rollups = spark.read.parquet(table)
    values = [c for c in rollups.columns if c not in (*ROLLUP_KEYS, "refreshed_at", "stream", "batch")]
    newest = rollups.groupBy(*ROLLUP_KEYS).agg(F.max_by(F.struct(*values), "refreshed_at").alias("newest"))
    return newest.select(*ROLLUP_KEYS, "newest.*")


def append_values(updates: DataFrame, table: str, part: str) -> None:
    """Write reduced rows to the folder ``part`` of the curated table, replacing only an earlier try of the same part."""
    bucket = F.pmod(F.hash("run_id", "epoch"), F.lit(BUCKETS))
    rows = updates.select(*VALUE_COLUMNS, bucket.alias("bucket")).repartition("bucket")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/{part}")


def refresh_rollup(spark: SparkSession, curated: str, rollup: str, part: str) -> None:
    """Compute the rollups of the runs and epochs that ``part`` touched, from all their values."""
    touched = spark.read.parquet(f"{curated}/{part}").select("bucket", "run_id", "epoch").distinct()
    # Parts that hold only runs outside this range are skipped by their statistics.
    first, last = touched.agg(F.min("run_id"), F.max("run_id")).first()
    known = spark.read.parquet(curated).filter(F.col("run_id").between(first, last))
    rows = known.join(touched, ["bucket", "run_id", "epoch"], "left_semi").select(*VALUE_COLUMNS)
    fresh = runlog.rollup_batches(runlog.latest_batch_values(rows)).withColumn("refreshed_at", F.current_timestamp())
    fresh.write.mode("overwrite").parquet(f"{rollup}/{part}")


def batch_log_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The batch log as a file stream: new Parquet files in ``folder``, oldest first.

    A micro-batch takes files up to BYTES_PER_TRIGGER, however many they are, or ``files_per_trigger`` of them.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def start_ingest(stream: DataFrame, curated: str, checkpoint: str, rollup: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingesting stream; with ``rollup`` epoch values are refreshed after each micro-batch.

    A stream keeps its id in its checkpoint. A stream with a new checkpoint writes beside the earlier ones.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        part = f"stream={stream_id}/batch={batch_id}"
        append_values(runlog.latest_batch_values(batch), curated, part)
        if rollup is not None:
            refresh_rollup(spark, curated, rollup, part)

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
