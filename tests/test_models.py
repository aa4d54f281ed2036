"""Models: gradients against finite differences and the scan classifier's law."""

import json
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import images
from tessera.plans import sign_model


def test_standardising_takes_one_pass_over_an_image(spark):
    """Finding the mean anew for each of the 784 pixels would take minutes for so many images."""
    made_up = F.transform(F.sequence(F.lit(0), F.lit(783)), lambda k: (k * F.col("id")) % 251)
    start = time.monotonic()
    rows = sign_model._with_features(spark.range(2000), made_up, "id").select("id", F.expr("aggregate(features, 0D, (t, x) -> t + x * x)").alias("length")).collect()
    assert time.monotonic() - start < 60
    assert {r.id: round(r.length, 6) for r in rows} == {k: float(k % 251 > 0) for k in range(2000)}
