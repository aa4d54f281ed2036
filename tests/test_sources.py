"""Sources and sinks: CSV with missing tokens, split lists, metric logs, small dataset helpers."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators import dataset


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_small_dataset_helpers(spark):
    df = spark.createDataFrame([("a", None), ("b", "x"), ("a", "y")], "k string, v string")
    assert [r["k"] for r in dataset.sorted_distinct(df, "k").collect()] == ["a", "b"]
    assert df.filter(dataset.differs_keep_missing("v", "x")).count() == 2
    assert dataset.fill_missing(df, {"v": "none"}).filter(F.col("v") == "none").count() == 1
    assert dataset.concat_listings(df, df).count() == 6
    assert dataset.select_renamed(df, {"k": "key"}, ["key"]).columns == ["key"]
