"""Image decoding and kernels against brute-force references, and the kernel laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import imaging
from tessera.operators import images

from .pngs import png_bytes

RNG = np.random.default_rng(7)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
@pytest.mark.parametrize("channels", [1, 3])
def test_png_round_trip(filters, channels):
    shape = (9, 7) if channels == 1 else (9, 7, 3)
    img = RNG.integers(0, 256, size=shape, dtype=np.uint8)
    out = imaging.decode_png(png_bytes(img, filters))
    want = img[None] if channels == 1 else img.transpose(2, 0, 1)
    assert np.array_equal(out, want)


def test_truncated_and_foreign_bytes_fail():
    good = png_bytes(RNG.integers(0, 256, size=(5, 5), dtype=np.uint8))
    for bad in (good[: len(good) // 2], b"", b"<html><body>made up for the test</body></html>", good[:8]):
        with pytest.raises(imaging.DecodeError):
            imaging.decode_image(bad)


def _brute_resize(img, out):
    c, h, w = img.shape
    res = np.zeros((c, out, out))
    for i in range(out):
        sy = max((i + 0.5) * h / out - 0.5, 0.0)
        y0 = min(int(math.floor(sy)), h - 1)
        y1 = min(y0 + 1, h - 1)
        fy = sy - math.floor(sy)
        for j in range(out):
            sx = max((j + 0.5) * w / out - 0.5, 0.0)
            x0 = min(int(math.floor(sx)), w - 1)
            x1 = min(x0 + 1, w - 1)
            fx = sx - math.floor(sx)
            top = img[:, y0, x0] * (1 - fx) + img[:, y0, x1] * fx
            bot = img[:, y1, x0] * (1 - fx) + img[:, y1, x1] * fx
            res[:, i, j] = top * (1 - fy) + bot * fy
    return res


def test_resize_matches_brute_force():
    img = RNG.random((3, 5, 7))
    assert np.allclose(imaging.resize_bilinear(img, 11, 11), _brute_resize(img, 11))


def test_resize_widens_a_row():
    out = imaging.resize_bilinear(np.array([[[0.0, 4.0]]]), 1, 4)
    assert np.allclose(out[0, 0], [0, 1, 3, 4])


def test_kernel_laws():
    img = RNG.random((1, 6, 8))
    assert np.array_equal(imaging.flip_horizontal(imaging.flip_horizontal(img)), img)
    assert np.allclose(imaging.affine_bilinear_border(img, imaging.rotation_matrix(0.0)), img)
    assert np.allclose(imaging.affine_bilinear_border(img, np.eye(2)), img)
    flat = (RNG.random((2, 28 * 28)) * 255).astype(np.int32)
    assert np.array_equal(imaging.rotate_nearest_batch(flat, 28, 28, np.zeros(2)), flat)


def test_rotation_index_matches_definition():
    a = math.radians(30)
    idx = imaging.nearest_source_index(28, 28, 30.0)
    for i in (0, 5, 13, 27):
        for j in (0, 9, 14, 27):
            x, y = (2 * j + 1) / 28 - 1, (2 * i + 1) / 28 - 1
            sx = ((x * math.cos(a) - y * math.sin(a) + 1) * 28 - 1) / 2
            sy = ((x * math.sin(a) + y * math.cos(a) + 1) * 28 - 1) / 2
            cx, cy = round(sx), round(sy)
            want = cy * 28 + cx if 0 <= cx < 28 and 0 <= cy < 28 else -1
            assert idx[i * 28 + j] == want


def test_grey_weights():
    img = np.array([[[200]], [[100]], [[50]]], dtype=np.uint8)
    assert imaging.to_grey(img)[0, 0, 0] == round(0.299 * 200 + 0.587 * 100 + 0.114 * 50)


def test_decode_facts_keeps_failures(spark):
    grey = png_bytes(RNG.integers(0, 256, size=(4, 6), dtype=np.uint8))
    rgb = png_bytes(RNG.integers(0, 256, size=(3, 2, 3), dtype=np.uint8))
    rows = [("a.png", bytearray(grey)), ("b.png", bytearray(rgb)), ("c.png", bytearray(b"")), ("d.png", bytearray(grey[:30]))]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r["path"]: r for r in images.decode_facts(df).collect()}
    assert (got["a.png"]["height"], got["a.png"]["width"], got["a.png"]["channels"]) == (4, 6, 1)
    assert (got["b.png"]["height"], got["b.png"]["width"], got["b.png"]["channels"]) == (3, 2, 3)
    assert not got["c.png"]["ok"] and not got["d.png"]["ok"] and got["d.png"]["height"] is None


def test_sign_flip_twice_is_identity(spark):
    cols = {f"pixel{k}": k % 256 for k in range(1, 785)}
    df = spark.createDataFrame([cols])
    once = df.select(images.flipped_pixels().alias("d")).first()["d"]
    assert once[0] == cols["pixel28"] and once[27] == cols["pixel1"]
    assert [once[r * 28 + (27 - c)] for r in range(28) for c in range(28)] == [cols[f"pixel{k}"] for k in range(1, 785)]


def test_grey_scans_are_embedded_in_one_channel(monkeypatch):
    grey, seen, resample = RNG.integers(0, 256, size=(1, 9, 7), dtype=np.uint8), [], imaging.affine_bilinear_border
    monkeypatch.setattr(images, "map_images", lambda df, kernel, *args, **kwargs: kernel)
    monkeypatch.setattr(imaging, "affine_bilinear_border", lambda img, matrix: seen.append(len(img)) or resample(img, matrix))
    embed = images.embed(None, [], augment=True)
    found, copied = (embed(img, flip=True, angle=7.0, scale=1.05)["embedding"] for img in (grey, imaging.to_rgb(grey)))
    assert found == pytest.approx(copied) and len(found) == 3 * 8 * 8
    assert seen == [1, 1, 3, 3]


def test_rotation_matches_brute_force():
    img, matrix = RNG.random((2, 70, 61)), imaging.rotation_matrix(25.0)
    found = imaging.affine_bilinear_border(img, matrix)
    for i, j in [(0, 0), (0, 60), (69, 0), (69, 60), (55, 3), (56, 40), (31, 30)]:
        x, y = matrix @ [(2 * j + 1) / 61 - 1, (2 * i + 1) / 70 - 1]
        sx, sy = min(max(((x + 1) * 61 - 1) / 2, 0), 60), min(max(((y + 1) * 70 - 1) / 2, 0), 69)
        near = [(a, b, (1 - abs(sy - a)) * (1 - abs(sx - b))) for a in range(70) for b in range(61) if abs(sy - a) < 1 and abs(sx - b) < 1]
        assert found[:, i, j] == pytest.approx(sum(img[:, a, b] * weight for a, b, weight in near))


def test_pixels_of_grey_scans_are_measured_in_one_channel(monkeypatch):
    grey, copied = RNG.integers(0, 256, size=(1, 9, 7), dtype=np.uint8), []
    monkeypatch.setattr(images, "map_images", lambda df, kernel, *args, **kwargs: kernel)
    measure = images.pixel_moments(None, [], 14)
    of_copies = measure(imaging.to_rgb(grey))
    monkeypatch.setattr(imaging, "to_rgb", lambda img: copied.append(img.shape) or np.repeat(img, 3, axis=0))
    assert measure(grey) == pytest.approx(of_copies) and of_copies["n"] == 3 * 14 * 14
    assert not copied
