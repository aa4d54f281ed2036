"""Image facts and pixel statistics of the scan jobs, against a plain loop over the files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.imaging import DecodeError, decode_image
from tessera.plans import scan
from tessera.session import read_table, work_dir

from .pngs import png_bytes


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    """Pixels of every top-level file that decodes, by file name."""
    found = {}
    for row in read_table(spark, sf001, "scan_files").select("path", "content").collect():
        name = row.path.removeprefix(scan.SCAN_FOLDER)
        if "/" not in name:
            try:
                found[name] = decode_image(row.content)
            except DecodeError:
                pass
    return found


def test_attached_images_have_the_shape_of_their_file(spark, sf001, decoded):
    manifest = scan.scan_manifest(spark, sf001).select("image_index", "split").collect()
    want = sorted((r.image_index, r.split, *decoded[r.image_index].shape) for r in manifest if r.image_index in decoded)
    got = scan.attach_scan_images(spark, sf001).select("image_index", "split", "channels", "height", "width").collect()
    assert want and sorted(map(tuple, got)) == want


def test_image_profile_counts_every_decodable_file(spark, sf001, decoded):
    got = scan.scan_image_profile(spark, sf001).agg(F.sum("images"), F.min("min_value"), F.max("max_value")).first()
    assert got[0] == len(decoded)
    assert got[1] == min(i.min() for i in decoded.values()) and got[2] == max(i.max() for i in decoded.values())


def test_scores_are_written_by_several_tasks(spark):
    images = [(f"{scan.SCAN_FOLDER}{k}.png", bytearray(png_bytes(np.full((8, 8), k)))) for k in range(40)]
    out = work_dir(spark, "test-scores")
    scored = scan.score_directory(spark.createDataFrame(images, "path string, content binary"), scan.SCAN_FOLDER, f"{out}/scores")
    written = spark.read.csv(f"{out}/scores", header=True, schema=scored.schema)
    assert sorted(written.collect()) == sorted(scored.collect())
    assert written.select(F.input_file_name()).distinct().count() > 1
