"""Streaming jobs over the tables: batch-log ingestion, live epoch rollups and scoring new scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import read_table, work_dir
from ..streaming import batch_log, scoring
from .scan import SCAN_FOLDER


def _run_batch_log(spark: SparkSession, data_dir: str, with_rollup: bool) -> str:
    schema = read_table(spark, data_dir, "batch_log").schema
    # The pattern fits a single file as well as a folder of part files.
    stream = batch_log.batch_log_stream(spark, f"{data_dir}/batch_log.parquet*", schema)
    out = work_dir(spark, "batch_log_stream")
    rollup = f"{out}/epoch_rollup" if with_rollup else None
    query = batch_log.start_ingest(stream, f"{out}/curated", f"{out}/_checkpoint", rollup)
    query.awaitTermination()
    return out


INGEST_BATCH_LOG_SQL = """
SELECT run_id, phase, epoch, batch_idx, metric, step, value, batch_size, CAST(logged_at AS TIMESTAMP) AS logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, phase, epoch, batch_idx, metric
    ORDER BY logged_at DESC, ingested_at DESC, value DESC NULLS LAST) AS rn FROM batch_log) WHERE rn = 1"""

STREAM_EPOCH_ROLLUP_SQL = f"""
SELECT run_id, epoch, phase, metric,
  sum(value * batch_size) FILTER (WHERE value IS NOT NULL) / sum(batch_size) FILTER (WHERE value IS NOT NULL) AS value,
  count(*) AS batches, CAST(sum(batch_size) AS BIGINT) AS rows_seen
FROM ({INGEST_BATCH_LOG_SQL}) GROUP BY ALL"""


def ingest_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch log into the curated table (one row per batch value) and return it."""
    out = _run_batch_log(spark, data_dir, with_rollup=False)
    return batch_log.curated_values(spark, f"{out}/curated").select(
        "run_id", "phase", "epoch", "batch_idx", "metric", "step", "value", "batch_size", "logged_at"
    )


def stream_epoch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch log and return the epoch rollups kept current per micro-batch."""
    out = _run_batch_log(spark, data_dir, with_rollup=True)
    return batch_log.current_rollups(spark, f"{out}/epoch_rollup").select(
        "run_id", "epoch", "phase", "metric", "value", "batches", "rows_seen"
    )


def stream_score_new_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scan folder's files as a stream and return the appended rows."""
    listing = read_table(spark, data_dir, "scan_files")
    stream = (
        spark.readStream.schema(listing.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{data_dir}/scan_files.parquet*")
    )
    out = work_dir(spark, "scan_score_stream")
    scoring.start_scoring(stream, SCAN_FOLDER, f"{out}/scores", f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/scores")
