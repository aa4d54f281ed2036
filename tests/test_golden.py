"""Worked cases with known answers: metrics, losses, splits, manifests and early stopping."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import dataset, metrics, runlog, sampling


def test_fdr_one_batch(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (2, 1)], "label int, pred int")
    r = metrics.false_discovery_rate(df, "label", "pred", 3).first()
    assert r["fdr"] == pytest.approx(0.5) and r["pairs"] == 2


def test_fdr_two_batches(spark):
    df = spark.createDataFrame([(0, 0, 0), (0, 1, 0), (0, 1, 1), (1, 2, 1)], "b int, label int, pred int")
    r = metrics.false_discovery_rate(df, "label", "pred", 3, "b").first()
    assert r["fdr"] == pytest.approx(0.5) and r["pairs"] == 3


def test_fdr_depends_on_batches(spark):
    df = spark.createDataFrame([(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 1, 0)], "b int, label int, pred int")
    assert metrics.false_discovery_rate(df, "label", "pred", 3, "b").first()["fdr"] == pytest.approx(0.5)
    assert metrics.false_discovery_rate(df, "label", "pred", 3).first()["fdr"] == pytest.approx(0.25)


def test_fdr_no_predictions_is_zero(spark):
    df = spark.createDataFrame([(0, 7)], "label int, pred int")
    assert metrics.false_discovery_rate(df, "label", "pred", 3).first()["fdr"] == 0.0


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.4)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] is None


def test_weighted_bce(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 0.0)], "y int, z double")
    assert metrics.weighted_bce(df, "y", "z", 3.0).first()["loss"] == pytest.approx(2 * math.log(2))


def test_binary_rates_from_counts(spark):
    rows = [(1, 1)] * 260 + [(1, 0)] * 140 + [(0, 1)] * 174 + [(0, 0)] * 357
    df = spark.createDataFrame(rows, "y int, p int")
    r = metrics.binary_rates(metrics.binary_counts(df, "y", "p")).first()
    assert (r["accuracy"], r["recall"], r["specificity"], r["f1"]) == pytest.approx((0.662728, 0.65, 0.672316, 0.623501), abs=1e-6)


def test_sigmoid_threshold_at_zero(spark):
    prob, pred = metrics.binary_predictions(F.lit(0.0))
    r = spark.range(1).select(prob.alias("p"), pred.alias("y")).first()
    assert r["p"] == 0.5 and r["y"] == 0


def test_stratified_split_sizes(spark):
    rows = spark.range(2656 + 1998).select(F.col("id").cast("string").alias("k"), (F.col("id") >= 2656).cast("int").alias("t"))
    out = sampling.stratified_split(rows, ["k"], "t", 0.2, 127, rows_per_bucket=500)
    counts = {(r["split"], r["t"]): r["count"] for r in out.groupBy("split", "t").count().collect()}
    assert counts == {("train", 0): 2125, ("train", 1): 1598, ("valid", 0): 531, ("valid", 1): 400}


def test_largest_remainder_ties_go_to_lower_class():
    assert sampling.largest_remainder({0: 1, 1: 1}, 1) == {0: 1, 1: 0}


def test_manifest_example(spark):
    listing = spark.createDataFrame([(f"file:/x/{n}",) for n in ("a", "b", "c")], "path string")
    meta = spark.createDataFrame(
        [(1, "a", "Mass"), (2, "a", "No Finding"), (3, "b", "No Finding"), (4, "z", "Mass")],
        "row_no bigint, image_index string, finding_labels string",
    )
    lines = spark.createDataFrame(
        [("train_val_list.txt", 1, "a"), ("train_val_list.txt", 2, "b"), ("test_list.txt", 1, "b")],
        "list_name string, line_no bigint, line string",
    )
    # Names without '.png' are not scans, so the files are given that extension here.
    listing = listing.select(F.concat("path", F.lit(".png")).alias("path"))
    meta = meta.withColumn("image_index", F.concat("image_index", F.lit(".png")))
    lines = lines.withColumn("line", F.concat("line", F.lit(".png")))
    out = dataset.build_manifest(listing, meta, lines, "file:/x/")
    got = sorted((r["image_index"], r["split"], r["target"]) for r in out.collect())
    assert got == [("a.png", "train_val", 1), ("b.png", "test", 0), ("b.png", "train_val", 0)]


def test_early_stopping_golden(spark):
    # A valid F1 curve shaped like the recorded run: a dip at 11, a tie at 20, best at 25, then no gain.
    values = [0.40 + 0.008 * e for e in range(29)]
    values[11] = values[10] - 0.01
    values[20] = values[19]
    values[25] = 0.6224
    for e in (26, 27, 28):
        values[e] = 0.62
    for e in range(21, 25):
        values[e] = min(values[e], 0.6223)
    df = spark.createDataFrame([(1, e, v) for e, v in enumerate(values)], "run int, epoch int, v double")
    best = runlog.best_by_group(df, ["run"], "epoch", "v", "max").first()
    stop = runlog.early_stopping(df, ["run"], "epoch", "v", "max", 3).first()
    assert best["best_epoch"] == 25 and stop["stop_epoch"] == 28 and stop["checked"] == 29


def test_early_stopping_tie_is_not_gain(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 1, 1.0), (1, 2, 1.0)], "run int, epoch int, v double")
    assert runlog.early_stopping(df, ["run"], "epoch", "v", "min", 2).first()["stop_epoch"] == 2


def test_early_stopping_non_finite(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 1, float("nan")), (1, 2, 0.5)], "run int, epoch int, v double")
    r = runlog.early_stopping(df, ["run"], "epoch", "v", "min", 3, stop_on_non_finite=True).first()
    assert (r["stop_epoch"], r["reason"], r["checked"]) == (1, "non_finite", 2)


def test_latest_batch_value_rules(spark):
    # Same key three times with equal times: NaN beats numbers, which beat null.
    rows = [(1, "valid", 0, 0, "acc", 5, v, 32, 10, 20) for v in (None, 0.5, float("nan"))]
    rows.append((1, "valid", 0, 1, "acc", 6, 0.1, 32, 10, 20))
    rows.append((1, "valid", 0, 1, "acc", 9, 0.9, 16, 11, 12))  # logged later: a restart's value wins
    schema = "run_id int, phase string, epoch int, batch_idx int, metric string, step int, value double, batch_size int, logged_at int, ingested_at int"
    out = {r["batch_idx"]: r for r in runlog.latest_batch_values(spark.createDataFrame(rows, schema)).collect()}
    assert math.isnan(out[0]["value"]) and out[1]["value"] == 0.9 and out[1]["batch_size"] == 16


def test_rollup_nan_and_null(spark):
    rows = [(1, 0, "valid", "acc", 0.5, 10), (1, 0, "valid", "acc", None, 5), (1, 1, "valid", "acc", None, 5), (1, 2, "valid", "acc", float("nan"), 5)]
    df = spark.createDataFrame(rows, "run_id int, epoch int, phase string, metric string, value double, batch_size int")
    out = {r["epoch"]: r for r in runlog.rollup_batches(df).collect()}
    assert out[0]["value"] == 0.5 and out[0]["batches"] == 2 and out[0]["rows_seen"] == 15
    assert out[1]["value"] is None and math.isnan(out[2]["value"])


def test_scoring_summary(spark):
    from tessera.plans.scan import scoring_summary

    # Made-up scoring rows: three successes (one just under the cut) and one error.
    rows = [("a.png", 0.49953, 0, "success"), ("b.png", 0.9, 1, "success"), ("c.png", 0.2, 0, "success"), ("d.png", None, None, "error: empty file")]
    df = spark.createDataFrame(rows, "filename string, probability double, prediction int, status string")
    r = scoring_summary(df).first()
    assert (r["files"], r["successes"], r["errors"], r["class_0"], r["class_1"]) == (4, 3, 1, 2, 1)
    assert r["mean_probability"] == pytest.approx((0.49953 + 0.9 + 0.2) / 3)
    prob, pred = metrics.binary_predictions(F.log(F.lit(0.49953) / F.lit(1 - 0.49953)))
    assert spark.range(1).select(pred.alias("p")).first()["p"] == 0
