"""Image tables: decoding, colour conversion, resizing, affine kernels, scoring.

Decoded pixels never cross a shuffle: each kernel reads the encoded bytes,
decodes and transforms them inside one ``mapInArrow`` task and emits Arrow
batches of at most ``rows_per_batch`` rows (8 by default), so 224x224x3 float
images (600 KB each) cannot blow up a batch. The pixel rows of the sign table are plain
columns, so their flips and fixed rotations are column reorderings that stay
in generated code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from ..functions import imaging
from ..session import ship_package
from .sums import vector_sum

# Recorded normalisation constants of the scan model's inputs (mean, deviation).
SCAN_PIXEL_MEAN = 0.51462
SCAN_PIXEL_STD = 0.24967
SCAN_SIZE = 224
#: Sums of images are shuffled in parts of so many pixels.
PART_PIXELS = 4096


def _to_arrow_type(dt) -> pa.DataType:
    name = dt.simpleString()
    simple = {
        "string": pa.string(),
        "int": pa.int32(),
        "bigint": pa.int64(),
        "boolean": pa.bool_(),
        "double": pa.float64(),
        "float": pa.float32(),
        "binary": pa.binary(),
    }
    if name in simple:
        return simple[name]
    if name.startswith("array<"):
        return pa.list_(_to_arrow_type(dt.elementType))
    raise TypeError(f"unsupported output type {name}")


def _column(values: list, atype: pa.DataType) -> pa.Array:
    if pa.types.is_list(atype):
        vt = atype.value_type
        np_type = {pa.float32(): np.float32, pa.float64(): np.float64, pa.int32(): np.int32, pa.int64(): np.int64}[vt]
        lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int32)
        offsets = np.zeros(len(values) + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        flat = [np.asarray(v, dtype=np_type).reshape(-1) for v in values if v is not None]
        flat_arr = np.concatenate(flat) if flat else np.zeros(0, dtype=np_type)
        mask = pa.array([v is None for v in values])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat_arr, type=vt), mask=mask)
    return pa.array(values, type=atype)


def map_images(
    df: DataFrame,
    kernel: Callable[[np.ndarray], dict],
    out_schema: str,
    keep: Sequence[str],
    content: str = "content",
    keep_failures: bool = False,
    rows_per_batch: int = 8,
    params: Sequence[str] = (),
) -> DataFrame:
    """Decode ``content`` and apply ``kernel`` to every image, one Arrow batch at a time.

    ``kernel(img)`` gets uint8 [C, H, W] and returns the values of the fields
    in ``out_schema``. Columns in ``keep`` pass through. Without
    ``keep_failures`` rows that do not decode are dropped; with it they are
    kept with null outputs, ``ok`` false and the message in ``error``.
    """
    keep = list(keep)
    params = [p for p in params if p not in keep]
    extra = _parse_datatype_string(out_schema)
    fields = list(extra.fields)
    status = ["ok boolean", "error string"] if keep_failures else []
    in_fields = {f.name: f for f in df.schema.fields}
    ddl = ", ".join(
        [f"`{k}` {in_fields[k].dataType.simpleString()}" for k in keep] + status + [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    )
    out_struct = _parse_datatype_string(ddl)
    arrow_schema = pa.schema([pa.field(f.name, _to_arrow_type(f.dataType)) for f in out_struct.fields])
    names = [f.name for f in fields]

    def run(batches):
        for batch in batches:
            cols = {k: batch.column(k) for k in keep + params}
            blobs = batch.column(content).to_pylist()
            for start in range(0, len(blobs), rows_per_batch):
                stop = min(start + rows_per_batch, len(blobs))
                out = {k: [] for k in arrow_schema.names}
                produced = 0
                for i in range(start, stop):
                    try:
                        img = imaging.decode_image(blobs[i])
                        values = kernel(img, **{p: cols[p][i].as_py() for p in params}) if params else kernel(img)
                        err = None
                    except imaging.DecodeError as exc:
                        if not keep_failures:
                            continue
                        values, err = None, str(exc)
                    for k in keep:
                        out[k].append(cols[k][i].as_py())
                    if keep_failures:
                        out["ok"].append(err is None)
                        out["error"].append(err)
                    for n in names:
                        out[n].append(None if values is None else values[n])
                    produced += 1
                if produced:
                    yield pa.RecordBatch.from_arrays(
                        [_column(out[f.name], f.type) for f in arrow_schema], schema=arrow_schema
                    )

    ship_package(df.sparkSession)
    return spread(df.select(*keep, *params, content), keep).mapInArrow(run, StructType(out_struct.fields))


def spread(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Give CPU-heavy image work at least one partition per core.

    A listing of compact encoded files can sit in one file split, or be
    coalesced by adaptive execution into one partition, which would decode
    every image in a single task. When the plan has fewer partitions than the
    session's default parallelism (or always, for a stream's micro-batches),
    rows are hashed by key into that many; only encoded bytes move, never
    decoded pixels.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    cols = [c for c in key if c in df.columns] or df.columns[:1]
    if df.isStreaming:
        return df.repartition(target, *cols)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *cols)


def decode_facts(listing: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Shape facts of every file: ok, height, width, channels, value range, error."""

    def facts(img):
        return {
            "height": int(img.shape[1]),
            "width": int(img.shape[2]),
            "channels": int(img.shape[0]),
            "min_value": int(img.min()),
            "max_value": int(img.max()),
        }

    return map_images(
        listing,
        facts,
        "height int, width int, channels int, min_value int, max_value int",
        keep,
        keep_failures=True,
        rows_per_batch=4096,
    )


def fingerprints(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """SHA-256 of each image's size and RGB pixels as ``picture``: equal for equal pictures in any lossless format."""

    def digest(img):
        return {"picture": hashlib.sha256(repr(img.shape[1:]).encode() + imaging.to_rgb(img).tobytes()).digest()}

    return map_images(df, digest, "picture binary", keep, rows_per_batch=4096)


def to_grey(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One grey channel per image: height, width and row-major 0-255 data."""

    def grey(img):
        g = imaging.to_grey(img)
        return {"height": int(g.shape[1]), "width": int(g.shape[2]), "data": g.reshape(-1).astype(np.int32)}

    return map_images(df, grey, "height int, width int, data array<int>", keep, rows_per_batch=256)


def resize(df: DataFrame, keep: Sequence[str], size: int = SCAN_SIZE) -> DataFrame:
    """Scale to [0, 1], then bilinear resize to size x size; channels as decoded."""

    def run(img):
        out = imaging.resize_bilinear(img.astype(np.float64) / 255.0, size, size)
        return {"channels": int(out.shape[0]), "data": out.astype(np.float32).reshape(-1)}

    return map_images(df, run, "channels int, data array<float>", keep)


def zoom(df: DataFrame, keep: Sequence[str], scale: float = 1.1) -> DataFrame:
    """Zoom about the centre by ``scale`` (above 1 shrinks), bilinear, border padding."""
    matrix = np.array([[scale, 0.0], [0.0, scale]])

    def run(img):
        out = imaging.affine_bilinear_border(img.astype(np.float64) / 255.0, matrix)
        c, h, w = out.shape
        return {"height": h, "width": w, "channels": c, "data": out.astype(np.float32).reshape(-1)}

    return map_images(df, run, "height int, width int, channels int, data array<float>", keep)


def model_input(img: np.ndarray, size: int = SCAN_SIZE, mean: float | None = SCAN_PIXEL_MEAN, std: float | None = SCAN_PIXEL_STD) -> np.ndarray:
    """The shared preprocessing spec: RGB, /255, bilinear size x size, then (x - mean) / std."""
    return imaging.to_rgb(_resized_input(img, size, mean, std))


def _resized_input(img: np.ndarray, size: int, mean: float | None, std: float | None) -> np.ndarray:
    """The same, but a grey image keeps its one channel, so that it is worked on once and not three times."""
    x = imaging.resize_bilinear(img[:3].astype(np.float64) / 255.0, size, size)
    if mean is not None:
        x = (x - mean) / std
    return x


def preprocess(df: DataFrame, keep: Sequence[str], size: int = SCAN_SIZE, mean: float = SCAN_PIXEL_MEAN, std: float = SCAN_PIXEL_STD) -> DataFrame:
    """Model inputs: channel-first, row-major floats of 3 x size x size."""

    def run(img):
        return {"data": model_input(img, size, mean, std).astype(np.float32).reshape(-1)}

    return map_images(df, run, "data array<float>", keep)


def cached_features(df: DataFrame, keep: Sequence[str], size: int = SCAN_SIZE) -> DataFrame:
    """Cache rows: RGB, /255, resized, not normalised, with their shape."""

    def run(img):
        x = model_input(img, size, None, None)
        return {"height": size, "width": size, "channels": 3, "data": x.astype(np.float32).reshape(-1)}

    return map_images(df, run, "height int, width int, channels int, data array<float>", keep)


def pixel_moments(df: DataFrame, keep: Sequence[str], size: int = SCAN_SIZE) -> DataFrame:
    """Per image: value count, sum and sum of squares after RGB, resize, rounding and /255.

    Summing these three columns gives the global mean and population deviation
    in one pass with partial aggregation.
    """

    def run(img):
        x = np.rint(imaging.resize_bilinear(img[:3], size, size)).ravel(order="K")
        copies = 3 if len(img) == 1 else 1  # a grey channel counts three times
        return {"n": x.size * copies, "s": float(x.sum()) * copies / 255.0, "ss": float(x @ x) * copies / 255.0**2}

    return map_images(df, run, "n bigint, s double, ss double", keep, rows_per_batch=1024)


def embed(
    df: DataFrame,
    keep: Sequence[str],
    mean: float = SCAN_PIXEL_MEAN,
    std: float = SCAN_PIXEL_STD,
    grid: int = 8,
    size: int = SCAN_SIZE,
    augment: bool = False,
) -> DataFrame:
    """Frozen embedding: the model-input spec, optional flip/rotate/zoom, then grid x grid average pooling.

    With ``augment`` the rows must carry ``flip`` (boolean), ``angle``
    (degrees) and ``scale``; rotation and zoom resample separately, bilinear
    with border padding. The embedding has 3 * grid * grid values.
    """

    pool = np.repeat(np.eye(grid), size // grid, axis=1) * grid / size

    def run(img, flip=False, angle=0.0, scale=1.0):
        x = _resized_input(img, size, None, None)
        if flip:
            x = imaging.flip_horizontal(x)
        if angle:
            x = imaging.affine_bilinear_border(x, imaging.rotation_matrix(angle))
        if scale != 1.0:
            x = imaging.affine_bilinear_border(x, np.array([[scale, 0.0], [0.0, scale]]))
        # All steps are weighted means, so it is enough to normalise their result.
        pooled = (pool @ x @ pool.T - mean) / std
        return {"embedding": imaging.to_rgb(pooled).reshape(-1)}

    params = ["flip", "angle", "scale"] if augment else []
    return map_images(df, run, "embedding array<double>", keep, rows_per_batch=256, params=params)


def average_images(df: DataFrame, groups: str, size: int = SCAN_SIZE) -> DataFrame:
    """Mean grey image of each group, antialiased to size x size, from ``content`` and the array column ``groups``.

    An image counts once in each of its groups. Every task adds up its own images, and the
    sums are added up in parts of PART_PIXELS, so no task holds the images of others.
    Returns ``group``, ``images`` and ``mean_image``; images that do not decode are left out.
    """

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for blob, names in zip(batch.column("content"), batch.column("groups").to_pylist(), strict=True):
                try:
                    grey = imaging.luma(imaging.decode_image(blob.as_py()))[None] / 255.0
                except imaging.DecodeError:
                    continue
                pixels = np.append(imaging.resize_antialiased(grey, size, size).ravel(), 1.0)  # the last value counts images
                for name in set(names or ()):
                    sums[name] = sums[name] + pixels if name in sums else pixels
        for name, values in sums.items():
            parts = np.array_split(values[:-1], -(-size * size // PART_PIXELS))
            yield pa.RecordBatch.from_pydict(
                {"group": [name] * len(parts), "part": pa.array(range(len(parts)), pa.int32()), "values": [np.append(p, values[-1]) for p in parts]}
            )

    ship_package(df.sparkSession)
    parts = spread(df.select("content", F.col(groups).alias("groups")), ["content"]).mapInArrow(run, "group string, part int, values array<double>")
    parts = parts.groupBy("group", "part").agg(vector_sum("values").alias("values")).withColumn("images", F.element_at("values", -1))
    means = F.transform(F.slice("values", 1, F.size("values") - 1), lambda v: v / F.col("images"))
    rows = parts.select("group", "images", F.struct("part", means.alias("mean")).alias("piece")).groupBy("group", "images").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return rows.select("group", F.col("images").cast("bigint").alias("images"), F.flatten(F.col("pieces.mean")).alias("mean_image"))


def score_brightness(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Stand-in scorer: logit 10 m - 5 from the mean RGB value m in [0, 1]; failures kept."""

    def run(img):
        m = float(imaging.to_rgb(img).astype(np.float64).mean() / 255.0)
        return {"logit": 10.0 * m - 5.0}

    return map_images(df, run, "logit double", keep, keep_failures=True, rows_per_batch=4096)


# Sign images: 28 x 28 one-channel pixel columns pixel1..pixel784.
SIGN_SIDE = 28


def pixel_columns(prefix: str = "pixel", count: int = SIGN_SIDE * SIGN_SIDE) -> list[str]:
    return [f"{prefix}{k}" for k in range(1, count + 1)]


def pack_pixels(prefix: str = "pixel", side: int = SIGN_SIDE) -> Column:
    """Wide pixel columns to struct<height, width, channels, data array<float>>."""
    data = F.array(*[F.col(c).cast("float") for c in pixel_columns(prefix, side * side)])
    return F.struct(
        F.lit(side).alias("height"), F.lit(side).alias("width"), F.lit(1).alias("channels"), data.alias("data")
    )


def normalized_pixels(mean: float = 0.5, std: float = 0.5, prefix: str = "pixel", side: int = SIGN_SIDE) -> Column:
    """(pixel / 255 - mean) / std per pixel, as floats; nulls stay null."""
    return F.array(
        *[((F.col(c).cast("double") / 255.0 - mean) / std).cast("float") for c in pixel_columns(prefix, side * side)]
    )


def flipped_pixels(prefix: str = "pixel", side: int = SIGN_SIDE) -> Column:
    """Row-major pixels mirrored left to right."""
    return F.array(*[F.col(f"{prefix}{r * side + (side - 1 - c) + 1}") for r in range(side) for c in range(side)])


def rotated_pixels(degrees: float, prefix: str = "pixel", side: int = SIGN_SIDE) -> Column:
    """Row-major pixels rotated counter-clockwise, nearest, zero fill; nulls read as 0."""
    src = imaging.nearest_source_index(side, side, degrees)
    return F.array(
        *[F.coalesce(F.col(f"{prefix}{s + 1}"), F.lit(0)) if s >= 0 else F.lit(0) for s in src.tolist()]
    )
