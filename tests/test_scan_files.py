"""Jobs over scan folders that meet copies, missing files and interrupted runs. All files are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import scan
from tessera.session import work_dir

from .pngs import png_bytes
from .test_image_formats import encoded, picture

FILES = "file_name string, content binary"


def test_copies_are_found_in_any_format(spark):
    grey, colour = picture(20, 30, 1), picture(20, 30, 3)
    rows = [
        ("b.png", png_bytes(grey)),
        ("a.bmp", encoded(spark, grey, "bmp")),
        ("c.png", png_bytes(np.dstack([grey] * 3))),
        ("d.png", png_bytes(colour)),
        ("e.tif", encoded(spark, colour, "tiff", "LZW")),
        ("f.png", png_bytes(grey.reshape(30, 20))),
        ("g.png", b"no image"),
        ("h.png", b"no image"),
    ]
    lists = [("train_val_list.txt", "b.png"), ("test_list.txt", "c.png"), ("test_list.txt", "d.png"), ("test_list.txt", "e.tif")]
    files = spark.createDataFrame([(name, bytearray(data)) for name, data in rows], FILES)
    found = scan.duplicate_pictures(files, spark.createDataFrame(lists, "list_name string, image_index string"))
    want = [(name, "a.bmp", 3, True) for name in ("a.bmp", "b.png", "c.png")] + [(name, "d.png", 2, False) for name in ("d.png", "e.tif")]
    assert sorted(map(tuple, found.collect())) == want


def test_features_are_computed_once_per_name(spark):
    pictures = {f"{k}.png": png_bytes(np.full((4, 4), k)) for k in range(12)} | {"bad.png": b"cut off"}
    files = spark.createDataFrame([(name, bytearray(data)) for name, data in pictures.items()] * 2, "image_index string, content binary")
    names, cache = files.select("image_index"), work_dir(spark, "test-features")
    assert scan.materialize_features(names.filter("image_index < '3'"), files, cache) == 5
    first = {r.f for r in spark.read.parquet(cache).select(F.input_file_name().alias("f")).collect()}
    assert scan.materialize_features(names, files, cache) == 8
    assert scan.materialize_features(names, files, cache) == 1
    rows = spark.read.parquet(cache).select("image_index", F.input_file_name().alias("f"), F.size("data").alias("n"), F.col("data")[77].alias("v")).collect()
    assert sorted(r.image_index for r in rows) == sorted(set(pictures) - {"bad.png"})
    assert first <= {r.f for r in rows}
    assert all(r.n == 3 * 224 * 224 and r.v == pytest.approx(int(r.image_index[:-4]) / 255) for r in rows)
