"""Splits of whole groups, and average images. All rows are made up for the tests but those of the scan tables."""

import numpy as np
import pytest

from tessera.functions import imaging
from tessera.operators import images, sampling
from tessera.plans import scan

from .pngs import png_bytes


def test_quotas_worked_out_by_hand():
    # Ten patients with one negative image, five with two positive ones: a fifth is two and one.
    assert sampling.balanced_quotas({(1, 0): 10, (0, 2): 5}, 0.2) == {(1, 0): 2, (0, 2): 1}


@pytest.mark.parametrize("seed", range(30))
def test_both_classes_get_their_share(seed):
    rng = np.random.default_rng(seed)
    types = {}
    for _ in range(rng.integers(1, 60)):
        kind = tuple(rng.integers(0, rng.integers(2, 30), 2).tolist())
        if sum(kind):
            types[kind] = types.get(kind, 0) + int(rng.integers(1, 9))
    quotas = sampling.balanced_quotas(types, 0.2) if types else {}
    assert all(0 <= quotas[t] <= types[t] for t in types)
    for c in (0, 1):
        missed = sum((quotas[t] - 0.2 * types[t]) * t[c] for t in types)
        assert abs(missed) <= max(map(sum, types)) + 1e-6


def test_no_patient_is_in_two_splits(spark, sf001):
    found = scan.split_scans_by_patient(spark, sf001).toPandas()
    manifest = scan.scan_manifest(spark, sf001).toPandas()
    assert found.image_index.is_unique and set(found.image_index) == set(manifest.image_index)
    assert (found.groupby("patient")["split"].nunique() == 1).all()
    listed = set(manifest[manifest["split"] == "test"].image_index)
    assert set(found[found["split"] == "test"].patient) == {name.split("_")[0] for name in listed}
    rest = found[found["split"] != "test"]
    largest = rest.groupby("patient").size().max()
    for _, part in rest.groupby("target"):
        assert abs((part["split"] == "valid").sum() - 0.2 * len(part)) <= largest
    again = scan.split_by_patient(scan.scan_manifest(spark, sf001).repartition(5)).toPandas()
    assert dict(zip(again.image_index, again["split"], strict=True)) == dict(zip(found.image_index, found["split"], strict=True))


def _resized(row, out):
    """The weights by reach, pixel by pixel."""
    n, made = len(row), []
    for d in range(out):
        centre, reach = (d + 0.5) * n / out, max(n / out, 1)
        weights = [max(0.0, 1 - abs(s + 0.5 - centre) / reach) for s in range(n)]
        made.append(sum(w * v for w, v in zip(weights, row, strict=True)) / sum(weights))
    return made


def test_antialiased_resize_equals_plain_loops():
    img = np.random.default_rng(3).random((1, 11, 3))
    rows = np.array([_resized(r, 5) for r in img[0]])
    want = np.array([_resized(c, 4) for c in rows.T]).T
    assert np.allclose(imaging.resize_antialiased(img, 4, 5)[0], want)


def test_average_images(spark, monkeypatch):
    monkeypatch.setattr(images, "PART_PIXELS", 3)
    grey, colour = np.full((9, 3), 51, np.uint8), np.full((2, 6, 3), [255, 0, 0], np.uint8)
    rows = [(png_bytes(grey), ["a", "a", "b"]), (png_bytes(colour), ["a"]), (b"no image", ["a", "c"]), (png_bytes(grey), None)]
    found = images.average_images(spark.createDataFrame(rows, "content binary, findings array<string>"), "findings", size=4).collect()
    got = {r.group: (r.images, r.mean_image) for r in found}
    assert got == {"a": (2, pytest.approx([(0.2 + 0.299) / 2] * 16)), "b": (1, pytest.approx([0.2] * 16))}
