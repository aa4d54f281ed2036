"""Streams: several landed files, a stop and restart, replayed rows -- same result as the batch job."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tessera.operators import runlog
from tessera.plans.scan import SCAN_FOLDER, score_files
from tessera.session import read_table
from tessera.streaming import batch_log, scoring

from .sql_compare import rows


def _land(df, landing, name):
    """Write ``df`` as one Parquet file named ``name`` in the landing folder."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    part = glob.glob(os.path.join(staging, "out", "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(landing, name))


def test_batch_log_stream_matches_batch(spark, sf001):
    log = read_table(spark, sf001, "batch_log")
    cut1, cut2 = log.select(F.percentile_approx(F.unix_micros("ingested_at"), [0.4, 0.8])).first()[0]
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    t = F.unix_micros("ingested_at")
    _land(log.filter(t <= cut1), landing, "a.parquet")
    _land(log.filter((t > cut1) & (t <= cut2)), landing, "b.parquet")
    stream = batch_log.batch_log_stream(spark, landing, log.schema)
    q = batch_log.start_ingest(stream, f"{out}/curated", f"{out}/ckpt", f"{out}/rollup")
    q.awaitTermination()
    # After a stop: the rest arrives, plus a replay of rows already merged.
    _land(log.filter(t > cut2), landing, "c.parquet")
    _land(log.filter(t <= cut1).limit(500), landing, "d.parquet")
    stream = batch_log.batch_log_stream(spark, landing, log.schema)
    batch_log.start_ingest(stream, f"{out}/curated", f"{out}/ckpt", f"{out}/rollup").awaitTermination()
    want = runlog.rollup_batches(runlog.latest_batch_values(log))
    got = batch_log.current_rollups(spark, f"{out}/rollup").select(*want.columns)
    cols = want.columns
    assert rows(got.toPandas(), cols) == rows(want.toPandas(), cols)
    curated = batch_log.curated_values(spark, f"{out}/curated")
    assert curated.count() == runlog.latest_batch_values(log).count()


def test_small_files_share_a_micro_batch(spark, tmp_path):
    row = "1L as run_id, 'train' as phase, 0 as epoch, cast(id as int) as batch_idx, 'loss' as metric, 1L as step, 0.5D as value, 8 as batch_size, now() as logged_at, now() as ingested_at"
    log = spark.range(6).selectExpr(*row.split(", "))
    log.repartition(6, "batch_idx").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "log"))
    stream = batch_log.batch_log_stream(spark, str(tmp_path / "log"), log.schema)
    batch_log.start_ingest(stream, str(tmp_path / "curated"), str(tmp_path / "progress"), str(tmp_path / "rollup")).awaitTermination()
    assert len(glob.glob(str(tmp_path / "curated/stream=*/batch=*"))) == 1
    assert [(r.value, r.batches, r.rows_seen) for r in batch_log.current_rollups(spark, str(tmp_path / "rollup")).collect()] == [(0.5, 6, 48)]


def test_crash_while_writing_loses_no_rows(spark, sf001, monkeypatch):
    log = read_table(spark, sf001, "batch_log").filter("epoch < 2")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run():
        stream = batch_log.batch_log_stream(spark, landing, log.schema)
        batch_log.start_ingest(stream, f"{out}/curated", f"{out}/ckpt").awaitTermination()

    _land(log.filter("batch_idx % 2 = 0"), landing, "a.parquet")
    run()
    _land(log.filter("batch_idx % 2 = 1"), landing, "b.parquet")
    write = batch_log.append_values

    def crash(updates, table, part):
        write(updates.filter("batch_idx % 4 = 1"), table, part)
        raise RuntimeError("stopped half-way")

    monkeypatch.setattr(batch_log, "append_values", crash)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(batch_log, "append_values", write)
    run()
    want = runlog.latest_batch_values(log).select(*batch_log.VALUE_COLUMNS)
    got = batch_log.curated_values(spark, f"{out}/curated").select(*want.columns)
    assert rows(got.toPandas(), want.columns) == rows(want.toPandas(), want.columns)


def test_scoring_stream_matches_batch(spark, sf001):
    listing = read_table(spark, sf001, "scan_files")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="scores-")
    ordered = listing.withColumn("_h", F.xxhash64("path") % 2)
    _land(ordered.filter("_h = 0").drop("_h"), landing, "a.parquet")
    stream = spark.readStream.schema(listing.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    scoring.start_scoring(stream, SCAN_FOLDER, f"{out}/scores", f"{out}/ckpt").awaitTermination()
    _land(ordered.filter("_h != 0").drop("_h"), landing, "b.parquet")
    stream = spark.readStream.schema(listing.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    scoring.start_scoring(stream, SCAN_FOLDER, f"{out}/scores", f"{out}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{out}/scores")
    want = score_files(listing, SCAN_FOLDER)
    assert rows(got.toPandas(), want.columns) == rows(want.toPandas(), want.columns)
