"""The sign image classifier: 75/25 holdout, augmented epochs, early stopping, test accuracy.

The model is a softmax layer over the 784 pixels, each image standardised by its
own mean and deviation. It starts as the nearest class mean and is trained with
data-parallel Adam steps (see ``operators.gradient``); every epoch redraws
the flip and rotation of the training rows from seeded hashes.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import argmax
from ..operators import gradient, metrics, sampling
from ..session import ship_package, work_dir
from ..sources.runs import log_run
from . import sign as sign_plan

SEED = sampling.DEFAULT_SEED
_SAVED: dict = {}


def usable_rows(df: DataFrame) -> DataFrame:
    """Rows with a label in 0..24 and all 784 pixels present and in 0..255."""
    checked = sign_plan.pixel_checks(df)
    return checked.filter(~F.col("bad_label") & (F.col("null_pixels") == 0) & (F.col("out_of_range_pixels") == 0)).drop(
        "null_pixels", "out_of_range_pixels", "bad_label"
    )


def standardised(pixels: np.ndarray) -> np.ndarray:
    """Each row less its mean, scaled to length 1; an even image is all zeros."""
    centred = pixels - pixels.mean(axis=1, keepdims=True)
    return centred / np.sqrt(np.maximum((centred * centred).sum(axis=1, keepdims=True), 1e-9))


def _with_features(df: DataFrame, pixels: F.Column, *keep: str) -> DataFrame:
    """``keep`` and the standardised ``pixels`` as ``features``, an Arrow batch at a time."""

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            x = np.asarray(batch.column("pixels").flatten(), dtype=np.float64).reshape(n, -1)
            lists = pa.FixedSizeListArray.from_arrays(standardised(x).ravel(), x.shape[1]).cast(pa.list_(pa.float64())) if n else pa.array([], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), lists], names=[*keep, "features"])

    ship_package(df.sparkSession)
    kept = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep]
    return df.select(*keep, pixels.alias("pixels")).mapInArrow(run, ", ".join([*kept, "features array<double>"]))


def evaluate_head(head: gradient.LinearHead, rows: DataFrame) -> DataFrame:
    """rows, accuracy and cross-entropy of a head over (features, label) rows."""
    scored = gradient.score(rows, "features", head, ["label"]).withColumn("predicted", argmax(F.col("logits")))
    acc = metrics.accuracy(scored, "label", "predicted")
    ce = metrics.cross_entropy(scored, "label", "logits").select(F.col("loss"))
    # Both sides are single rows.
    return acc.withColumn("_k", F.lit(1)).join(ce.withColumn("_k", F.lit(1)), "_k").drop("_k")


def train_sign_model(spark: SparkSession, data_dir: str, max_epochs: int = 60, patience: int = 5, steps_per_epoch: int = 5, lr: float = 0.002, weight_decay: float = 1e-3, run_dir: str | None = None) -> dict:
    """Fit, evaluate, log and save the sign classifier; returns paths and the chosen epoch."""
    table = sign_plan.sign_rows(spark, data_dir, distinct=False, row_id=True)
    sign_plan.check_schema(table)
    run_dir = run_dir or work_dir(spark, "sign_run")
    # Written with one array per image: plans over 784 columns would take longer than the training itself.
    sign_plan.packed_pixels(usable_rows(table)).write.mode("ignore").parquet(f"{run_dir}/rows")
    rows = spark.read.parquet(f"{run_dir}/rows")
    train_member = rows.filter(F.col("member") == sign_plan.TRAIN_MEMBER)
    split = sampling.random_split(train_member, ["member", "row_no", "_row_id"], 0.25, SEED, "sign_holdout", names=("train", "valid"))
    split.write.mode("ignore").parquet(f"{run_dir}/split")
    split = spark.read.parquet(f"{run_dir}/split")
    pixels = F.col("pixels")
    valid = split.filter(F.col("split") == "valid").transform(_with_features, pixels, "label").persist()
    test = rows.filter(F.col("member") == sign_plan.TEST_MEMBER).transform(_with_features, pixels, "label").persist()
    train_rows = split.filter(F.col("split") == "train").drop("split")

    def train_for_epoch(epoch):
        aug = sign_plan.augment_packed(train_rows, ["member", "row_no", "_row_id"], SEED, epoch)
        return _with_features(aug, F.col("data"), "label")

    def evaluate(head, epoch):
        r = evaluate_head(head, valid).first()
        return {"monitor": r["accuracy"] if r else None, "valid_acc": r["accuracy"] if r else None, "valid_loss": r["loss"] if r else None}

    head = gradient.class_mean_head(_with_features(train_rows, pixels, "label"), "features", "label", sign_plan.NUM_CLASSES)
    if not head.weights.size:  # no training rows
        head = gradient.LinearHead.zeros(len(sign_plan.PIXELS), sign_plan.NUM_CLASSES, "softmax")
    opt = gradient.Adam(lr=lr, weight_decay=weight_decay)
    best, best_epoch, log = gradient.fit_epochs(
        train_for_epoch, "features", "label", head, opt, evaluate, steps_per_epoch, max_epochs, patience, state_path=f"{run_dir}/state",
        start_value=evaluate(head, -1)["monitor"],
    )
    spark.createDataFrame([(json.dumps(best.to_dict()),)], "model string").coalesce(1).write.mode("overwrite").text(f"{run_dir}/model")
    parts = [evaluate_head(best, part).select(F.lit(name).alias("split"), "rows", "accuracy") for name, part in (("valid", valid), ("test", test))]
    epochs = spark.createDataFrame(
        [(e["epoch"], e["train_loss"], e["valid_loss"], e["valid_acc"]) for e in log], "epoch int, train_loss double, valid_loss double, valid_acc double"
    )
    log_run(
        spark,
        f"{run_dir}/log",
        run_dir.rsplit("/", 1)[-1],
        params={"lr": lr, "weight_decay": weight_decay, "steps_per_epoch": steps_per_epoch, "max_epochs": max_epochs, "patience": patience, "seed": SEED},
        tags=["sign", "softmax"],
        scalars={"best_epoch": best_epoch},
        tables={"epochs": epochs, "results": parts[0].unionByName(parts[1])},
    )
    valid.unpersist()
    test.unpersist()
    _SAVED[data_dir] = f"{run_dir}/model"
    return {"run": run_dir, "model": f"{run_dir}/model", "results": f"{run_dir}/log/results", "best_epoch": best_epoch}


def load_head(spark: SparkSession, path: str) -> gradient.LinearHead:
    return gradient.LinearHead.from_dict(json.loads(spark.read.text(path).first()[0]))


def train_sign_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sign classifier and return validation and test accuracy of its best epoch."""
    paths = train_sign_model(spark, data_dir)
    return spark.read.parquet(paths["results"]).select("split", "rows", "accuracy")


def score_packed(head: gradient.LinearHead, rows: DataFrame) -> DataFrame:
    """Logits and predicted class of every row with the array column ``pixels``; images are standardised as in training."""
    feats = _with_features(rows, F.col("pixels"), "member", "row_no", "label")
    return gradient.score(feats, "features", head, ["member", "row_no", "label"]).withColumn("predicted", argmax(F.col("logits")))


def score_table(head: gradient.LinearHead, table: DataFrame) -> DataFrame:
    """Logits and predicted class of every row of a wide pixel table with a caller-supplied head; null pixels read as 0."""
    return score_packed(head, sign_plan.packed_pixels(table))


def score_sign_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole sign table with the saved sign classifier."""
    if data_dir not in _SAVED:
        train_sign_model(spark, data_dir)
    # Packed first, so that telling repeated rows apart moves one array and not 784 columns.
    rows = sign_plan.packed_pixels(sign_plan.sign_rows(spark, data_dir, distinct=False)).dropDuplicates(["member", "row_no"])
    return score_packed(load_head(spark, _SAVED[data_dir]), rows)
