"""Turn a raw document table into token ids for language-model training.

Each stage takes what the one before it kept: toxic documents go, then those of low
quality, then all but one of each group of near duplicates, then those that leak
benchmark items; the rest are encoded. A stage is written as Parquet before the next
one reads it, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, quality, toxicity
from tessera.llm.components import saved
from tessera.llm.contamination import contaminated_passages
from tessera.llm.jaccard import near_duplicate_classes
from tessera.llm.queries import document_labels
from tessera.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity below 0.5; the model learns from all labelled documents."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), document_labels(spark, data_dir, "toxic"))
    return toxicity.score_toxicity(spark, docs, model).filter("toxicity < 0.5").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose quality score is 0.5 or more; the model learns from all labelled documents."""
    model = quality.fit_quality(read_table(spark, data_dir, "documents"), document_labels(spark, data_dir, "quality"))
    return quality.score_quality(spark, docs, model).filter("quality_score >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Rows that repeat both id and text become one; texts that share an id stay or go
    together. Documents with a null id are in no class and stay.
    """
    classes = near_duplicate_classes(spark, docs)
    others = saved(spark, classes.filter("component_id <> doc_id").select("doc_id").distinct(), "copies")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(spark, docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, those with a null id too.

    Texts that share an id are judged one by one.
    """
    leaks = contaminated_passages(spark, docs.select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leak_id"), F.col("text").alias("leak_text"))
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.col("text") == F.col("leak_text")), "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, the token ids as little-endian 32-bit integers, and drop the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = bpe.encode(spark, docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))
    return coded.drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
