"""Labels that most runs contradict. All rows are made up for the test."""

import pytest

from tessera.plans.evaluation import suspect_labels


def test_each_run_votes_once(spark):
    yes, no = [3.0], [-3.0]
    rows = [(1, "a.png", 0, yes), (2, "a.png", 0, yes), (3, "a.png", 0, no), (3, "a.png", 0, no), (3, "a.png", 0, no)]
    rows += [(run, "b.png", 1, yes) for run in (1, 2, 3)] + [(run, "c.png", 1, no) for run in (1, 1, 2)]
    rows += [(1, "d.png", 1, no), (2, "d.png", 1, no), (3, "d.png", 1, [float("nan")]), (4, "d.png", 1, [None]), (5, "d.png", 1, []), (6, "d.png", 1, no * 2)]
    rows += [(run, "e.png", 0, yes if run < 3 else no) for run in (1, 2, 3, 4)] + [(run, "f.png", 1, no) for run in (1, 2, 3)]
    outputs = spark.createDataFrame(rows, "run_id long, sample_key string, label int, logits array<float>")
    meta = spark.createDataFrame([(9, "a.png", "late"), (2, "a.png", "Mass"), (3, "f.png", None)], "row_no long, image_index string, finding_labels string")
    got = {r.sample_key: tuple(r)[1:] for r in suspect_labels(outputs, meta).collect()}
    p = 1 / (1 + 2.718281828459045**-3)
    assert got == {"a.png": (0, 3, 2, pytest.approx((p + 1) / 3), "Mass"), "f.png": (1, 3, 3, pytest.approx(1 - p), None)}
