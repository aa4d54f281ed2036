"""Cases that once stopped a job or changed its rows. Inputs are made up for the tests."""

import struct
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.functions.imaging import PNG_SIGNATURE, DecodeError, decode_image
from tessera.operators import dataset, metrics
from tessera.plans import fleet, sign, sign_model, streams, training_log
from tessera.plans.scan import SCAN_FOLDER
from tessera.plans.training_log import publish_runs
from tessera.session import read_table, work_dir


def _chunk(name: bytes, body: bytes, crc: int | None = None) -> bytes:
    return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body) if crc is None else crc)


@pytest.mark.parametrize("chunk", [_chunk(b"IHDR", b"short"), _chunk(b"PLTE", b"1234"), _chunk(b"a\nb\r", b"", 1)])
def test_malformed_images_give_a_one_line_error(chunk):
    with pytest.raises(DecodeError) as error:
        decode_image(PNG_SIGNATURE + chunk)
    assert "\n" not in str(error.value) and "\r" not in str(error.value)


def test_a_run_with_one_label_keeps_its_row(spark):
    rows = spark.createDataFrame([(1, 0, [0.9, 0.1]), (1, 0, [0.8, 0.2]), (2, 0, [0.9, 0.1]), (2, 1, [0.2, 0.8])], "run int, label int, p array<double>")
    got = {r.run: (r.classes, r.auc_ovr) for r in metrics.roc_auc_ovr(rows, "label", "p", ["run"]).collect()}
    assert got == {1: (0, None), 2: (2, 1.0)}


def test_streams_read_a_table_of_several_files(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "batch_log").filter(F.col("epoch") < 2)
    folder = work_dir(spark, "folder-table")
    log.repartition(3).write.parquet(f"{folder}/batch_log.parquet")
    keys = ["run_id", "phase", "epoch", "batch_idx", "metric"]
    assert streams.ingest_batch_log(spark, folder).count() == log.select(keys).distinct().count()


def test_fleet_split_does_not_depend_on_how_the_table_is_stored(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/fleet.parquet")
    table.repartition(5).write.parquet(str(tmp_path / "fleet.parquet"))

    def held_out(folder):
        return sorted(r.car_id for r in fleet.holdout(spark, folder).filter("split = 'test'").select("car_id").collect())

    assert held_out(str(tmp_path)) == held_out(sf001)


def test_repeated_good_rows_stay_in_the_clean_table(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/sign_pixels.parquet").limit(3)
    sign.validate_pixels(table.union(table), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2 * table.count()


def test_an_empty_curve_keeps_its_run(spark, tmp_path):
    rows = [(1, {"validation/MultiClass": [0.5, 0.4, 0.6]}), (2, {"validation/MultiClass": []}), (3, {"other": [1.0]}), (4, None)]
    spark.createDataFrame(rows, "run_id long, curves map<string,array<double>>").write.parquet(str(tmp_path / "runs.parquet"))
    found = {r.run_id: (r.iterations, r.best_iteration) for r in training_log.fleet_best_iteration(spark, str(tmp_path)).collect()}
    assert found == {1: (3, 1), 2: (0, None)}


def test_sign_classifier_is_accurate_on_few_rows(spark, sf001):
    results = sign_model.train_sign_model(spark, sf001, max_epochs=1)["results"]
    found = {r.split: r.accuracy for r in spark.read.parquet(results).collect()}
    assert found["test"] >= 0.6


def test_republished_run_loses_its_old_parameters(spark, tmp_path):
    schema = "run_id bigint, params map<string,string>, tags array<string>"
    publish_runs(spark.createDataFrame([(1, {"lr": "0.1"}, ["gpu"]), (2, {"lr": "0.2"}, [])], schema), str(tmp_path))
    paths = publish_runs(spark.createDataFrame([(1, {}, None)], schema), str(tmp_path))
    params = spark.read.parquet(paths["params"]).filter("param is not null")
    assert [(r.run_id, r.param, r.value) for r in params.collect()] == [(2, "lr", "0.2")]
    assert spark.read.parquet(paths["tags"]).filter("tag is not null").count() == 0


def test_run_folders_are_written_by_several_tasks(spark, tmp_path):
    runs = spark.range(40).selectExpr("id as run_id", "map('lr', '0.1') as params", "array('gpu') as tags").dropDuplicates(["run_id"])
    paths = publish_runs(runs, str(tmp_path))
    for name in ("params", "tags"):
        parts = [p.name for p in tmp_path.glob(f"{name}/run_id=*/part-*.parquet")]
        assert len(parts) == 40 and len({p.split("-")[1] for p in parts}) > 1
    assert spark.read.parquet(paths["params"]).count() == 40


def test_files_below_the_scan_folder_are_not_top_level(spark):
    listing = spark.createDataFrame([(f"{SCAN_FOLDER}rejected/a.png", 1), (f"{SCAN_FOLDER}rejected/b.png", 1)], "path string, length bigint")
    assert dataset.list_images(listing, SCAN_FOLDER).count() == 0
