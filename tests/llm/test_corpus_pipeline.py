"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline
from tessera.session import work_dir


def test_leaks_without_an_id_are_dropped(spark):
    item = " ".join(f"w{k}" for k in range(20))
    folder = work_dir(spark, "test-leaks")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = [(None, "nothing of it"), (None, None), (1, "nor here"), (2, None)]
    docs = spark.createDataFrame([*clean, (None, f"see {item}"), (1, item), (3, item)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(clean, key=str)
