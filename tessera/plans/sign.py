"""The wide sign-language pixel table: packing, pixel transforms, validation, batches, augmentation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from ..functions import imaging
from ..functions.columns import seeded_uniform
from ..operators import images, sampling
from ..session import read_table, ship_package, work_dir

SEED = sampling.DEFAULT_SEED
SIDE = images.SIGN_SIDE
PIXELS = images.pixel_columns()
TRAIN_MEMBER = "sign_train.csv"
TEST_MEMBER = "sign_test.csv"
NUM_CLASSES = 25


def sign_rows(spark: SparkSession, data_dir: str, distinct: bool = True, row_id: bool = False) -> DataFrame:
    """The pixel table; with ``distinct`` identical repeated rows count once."""
    df = read_table(spark, data_dir, "sign_pixels", row_id=row_id)
    return df.dropDuplicates(["member", "row_no"]) if distinct else df


def pack_sign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and a one-channel 28 x 28 image struct per row."""
    return sign_rows(spark, data_dir).select("member", "row_no", "label", images.pack_pixels().alias("image"))


def normalize_sign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels scaled to [0, 1] then normalised with mean 0.5 and deviation 0.5."""
    return sign_rows(spark, data_dir).select("member", "row_no", "label", images.normalized_pixels().alias("data"))


def flip_sign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images mirrored left to right."""
    return sign_rows(spark, data_dir).select("member", "row_no", "label", images.flipped_pixels().alias("data"))


def rotate_sign_images(spark: SparkSession, data_dir: str, degrees: float = 30.0) -> DataFrame:
    """Images rotated 30 degrees counter-clockwise, nearest pixel, zero fill."""
    return sign_rows(spark, data_dir).select("member", "row_no", "label", images.rotated_pixels(degrees).alias("data"))


def pixel_checks(df: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Per row: null_pixels, out_of_range_pixels and bad_label."""
    arr = F.array(*[F.col(c) for c in PIXELS])
    return df.withColumns(
        {
            "null_pixels": F.size(F.filter(arr, lambda x: x.isNull())).cast("int"),
            "out_of_range_pixels": F.size(F.filter(arr, lambda x: (x < 0) | (x > 255))).cast("int"),
            "bad_label": F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= num_classes),
        }
    )


def check_schema(df: DataFrame) -> None:
    """Raise when the table is not member, row_no, label and 784 integer pixel columns."""
    want = ["label"] + PIXELS
    have = [c for c in df.columns if c not in ("member", "row_no", "_row_id")]
    if have != want:
        raise ValueError(f"expected label then pixel1..pixel784, got {len(have)} columns starting {have[:3]}")
    bad = [f.name for f in df.schema.fields if f.name in want and f.dataType.simpleString() not in ("int", "bigint", "smallint", "tinyint")]
    if bad:
        raise ValueError(f"non-integer columns: {bad[:5]}")


def validate_pixels(df: DataFrame, out_path: str) -> DataFrame:
    """Write good and bad rows in one pass, as ``quality=clean`` and ``quality=quarantine`` partitions.

    Returns the quarantine summary, read back from its partition only.
    """
    check_schema(df)
    checked = pixel_checks(df)
    bad = F.col("bad_label") | (F.col("null_pixels") > 0) | (F.col("out_of_range_pixels") > 0)
    checked.withColumn("quality", F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean"))).write.partitionBy(
        "quality"
    ).parquet(out_path)
    spark = df.sparkSession
    quarantine = spark.read.parquet(out_path).filter(F.col("quality") == "quarantine")
    return quarantine.select("member", "row_no", "null_pixels", "out_of_range_pixels", "bad_label")


def validate_sign_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with a bad label or bad pixels; good rows, repeated ones too, go to a clean table.

    A repeated bad row is reported once.
    """
    bad = validate_pixels(sign_rows(spark, data_dir, distinct=False), work_dir(spark, "sign_validation"))
    return bad.dropDuplicates(["member", "row_no"])


def sign_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per member and label, repeated rows counted."""
    df = sign_rows(spark, data_dir, distinct=False).filter(F.col("label").isNotNull())
    counts = df.groupBy("member", "label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("member")))


SIGN_CLASS_COUNTS_SQL = """
SELECT member, label, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY member) AS share
FROM sign_pixels WHERE label IS NOT NULL GROUP BY member, label"""


def assign_training_batches(spark: SparkSession, data_dir: str, batch_size: int = 512, epochs: int = 3) -> DataFrame:
    """Seeded batches of 512 over the training member for epochs 0 to 2; membership written as a table."""
    train = sign_rows(spark, data_dir, distinct=False).filter(F.col("member") == TRAIN_MEMBER)
    train = train.select("member", "row_no")
    out = work_dir(spark, "sign_batches")
    for epoch in range(epochs):
        sampling.assign_batches(train, ["member", "row_no"], batch_size, epoch, SEED).write.mode(
            "append"
        ).partitionBy("epoch").parquet(out)
    return spark.read.parquet(out).groupBy(F.col("epoch").cast("int"), "batch_id").agg(F.count(F.lit(1)).alias("rows"))


def augment_pixels(df: DataFrame, key, seed: int = SEED, epoch: int = 0, p_flip: float = 0.1, p_rotate: float = 0.2, max_degrees: float = 180.0) -> DataFrame:
    """Seeded random flip (p 0.1) then rotation (p 0.2, uniform angle), nearest, zero fill.

    The random choices are columns hashed from the key, seed and epoch, so a
    retried task redraws the same ones; the pixel work runs per Arrow batch.
    """
    return augment_packed(packed_pixels(df), key, seed, epoch, p_flip, p_rotate, max_degrees)


def packed_pixels(df: DataFrame) -> DataFrame:
    """The pixel columns as one array column, ``pixels``, beside the other columns; nulls read as 0."""
    return df.select(*[c for c in df.columns if c not in PIXELS], F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in PIXELS]).alias("pixels"))


def augment_packed(df: DataFrame, key, seed: int = SEED, epoch: int = 0, p_flip: float = 0.1, p_rotate: float = 0.2, max_degrees: float = 180.0) -> DataFrame:
    """``augment_pixels`` for rows with the array column ``pixels``."""
    draws = df.withColumns(
        {
            "flipped": seeded_uniform(seed, f"flip:{epoch}", *key) < p_flip,
            "rotated": seeded_uniform(seed, f"rotate:{epoch}", *key) < p_rotate,
            "_a": (seeded_uniform(seed, f"angle:{epoch}", *key) * 2 - 1) * max_degrees,
        }
    ).withColumn("angle", F.when(F.col("rotated"), F.col("_a")).otherwise(F.lit(0.0))).drop("_a")
    packed = draws.select(*[c for c in df.columns if c != "pixels"], "flipped", "angle", "pixels")
    fields = [f for f in packed.schema.fields if f.name != "pixels"]
    out_ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["data array<int>"])
    out_schema = _parse_datatype_string(out_ddl)
    flip_idx = np.array([r * SIDE + (SIDE - 1 - c) for r in range(SIDE) for c in range(SIDE)])

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            px = batch.column("pixels").flatten().to_numpy(zero_copy_only=False).reshape(n, SIDE * SIDE).astype(np.int32)
            flip = batch.column("flipped").to_numpy(zero_copy_only=False)
            angle = batch.column("angle").to_numpy(zero_copy_only=False)
            px = np.where(flip[:, None], px[:, flip_idx], px)
            out = imaging.rotate_nearest_batch(px, SIDE, SIDE, angle)
            out = np.where((angle != 0)[:, None], out, px).astype(np.int32)
            cols = [batch.column(f.name) for f in fields]
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * SIDE * SIDE)
            cols.append(pa.ListArray.from_arrays(offsets, pa.array(out.reshape(-1))))
            yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in fields] + ["data"])

    ship_package(df.sparkSession)
    return images.spread(packed, list(key)).mapInArrow(run, StructType(out_schema.fields))


def augment_sign_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented training-member images for epoch 0 (flip p 0.1, rotate p 0.2)."""
    train = sign_rows(spark, data_dir, distinct=False, row_id=True).filter(F.col("member") == TRAIN_MEMBER)
    return augment_pixels(train, ["member", "row_no", "_row_id"]).select(
        "member", "row_no", "label", "flipped", "angle", "data"
    )


def _pixel_list(expr) -> str:
    return "[" + ", ".join(expr(k) for k in range(1, SIDE * SIDE + 1)) + "]"


_DISTINCT_ROWS = "(SELECT DISTINCT ON (member, row_no) * FROM sign_pixels)"

PACK_SIGN_IMAGES_SQL = (
    "SELECT member, row_no, label, {'height': 28, 'width': 28, 'channels': 1, 'data': "
    + _pixel_list(lambda k: f"CAST(pixel{k} AS FLOAT)")
    + "} AS image FROM " + _DISTINCT_ROWS
)

NORMALIZE_SIGN_IMAGES_SQL = (
    "SELECT member, row_no, label, "
    + _pixel_list(lambda k: f"CAST((pixel{k} / 255.0 - 0.5) / 0.5 AS FLOAT)")
    + " AS data FROM " + _DISTINCT_ROWS
)

FLIP_SIGN_IMAGES_SQL = (
    "SELECT member, row_no, label, "
    + _pixel_list(lambda k: f"pixel{((k - 1) // SIDE) * SIDE + (SIDE - 1 - (k - 1) % SIDE) + 1}")
    + " AS data FROM " + _DISTINCT_ROWS
)


def _rotated_sql(degrees: float) -> str:
    src = imaging.nearest_source_index(SIDE, SIDE, degrees).tolist()
    items = [f"coalesce(pixel{s + 1}, 0)" if s >= 0 else "0" for s in src]
    return "SELECT member, row_no, label, [" + ", ".join(items) + "] AS data FROM " + _DISTINCT_ROWS


ROTATE_SIGN_IMAGES_SQL = _rotated_sql(30.0)

VALIDATE_SIGN_PIXELS_SQL = (
    "SELECT member, row_no, null_pixels, out_of_range_pixels, bad_label FROM ("
    "SELECT member, row_no, CAST(" + " + ".join(f"(pixel{k} IS NULL)::INT" for k in range(1, SIDE * SIDE + 1))
    + " AS INTEGER) AS null_pixels, CAST("
    + " + ".join(f"coalesce((pixel{k} < 0 OR pixel{k} > 255)::INT, 0)" for k in range(1, SIDE * SIDE + 1))
    + " AS INTEGER) AS out_of_range_pixels, (label IS NULL OR label < 0 OR label > 24) AS bad_label FROM "
    + _DISTINCT_ROWS + ") WHERE bad_label OR null_pixels > 0 OR out_of_range_pixels > 0"
)
