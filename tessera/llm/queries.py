"""The operators of this package applied to the corpus tables of a data folder.

Every function takes (spark, data_dir), reads whole tables and returns a DataFrame.
Where a model is learned, documents that a checksum of their id holds out are never
learned from, so a result's ``held_out`` rows measure it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, hosts, language, pieces, quality, toxicity, warc
from tessera.llm.contamination import contaminated_passages
from tessera.llm.jaccard import near_duplicate_classes
from tessera.llm.vectors import near_duplicate_vectors as vector_links
from tessera.session import read_table, work_dir

#: Domains and sections that are allowed or blocked whatever their reputation.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def remainder(key: str, parts: int) -> Column:
    """The key's checksum modulo ``parts``; it decides which rows are held out."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))


def document_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """doc_id and, as ``label``, the column ``name`` of the table of labels."""
    return read_table(spark, data_dir, "labels").select("doc_id", F.col(name).alias("label"))


def _judged(scored: DataFrame, held_out: Column, score: str, *more: str) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"), *more)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents.filter(remainder("doc_id", 3) != 1), document_labels(spark, data_dir, "quality"))
    return _judged(quality.score_quality(spark, documents, model, keep=["doc_id"]), remainder("doc_id", 3) == 1, "quality_score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page's number in its URL is its document, whose labels say how the page turned
    out: good if of quality and not toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    number = F.expr("try_cast(regexp_extract(path, '/([0-9]+)', 1) as bigint)")
    known = pages.select(hosts.url_host(F.col("url")).alias("host"), hosts.url_path(F.col("url")).alias("path"))
    outcomes = known.select("host", number.alias("doc_id")).join(labels, "doc_id").select("host", "good")
    return hosts.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "good_share", "good_bound")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that have one."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = language.fit_languages(documents.filter(remainder("doc_id", 4) != 2).select("text", F.col("lang").alias("label")))
    found = language.identify_languages(spark, documents, net, keep=["doc_id"])
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return vector_links(spark, read_table(spark, data_dir, "embeddings"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads once, and read the archives back."""
    path = work_dir(spark, "archive")
    warc.write_archive(spark, read_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and toxic spans of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents.filter(remainder("doc_id", 5) != 0), document_labels(spark, data_dir, "toxic"))
    return _judged(toxicity.score_toxicity(spark, documents, model, keep=["doc_id"]), remainder("doc_id", 5) == 0, "toxicity", "toxic_spans")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, described by number and digest, and the digest of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = bpe.encode(spark, documents, ranks, keep=["doc_id"], decoded="decoded")
    count = (F.octet_length("ids") / 4).cast("bigint")
    return both.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, described by number and digest, and the digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = pieces.encode(spark, read_table(spark, data_dir, "documents"), model, keep=["doc_id"])
    both = pieces.decode(spark, coded, model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the place and length of each passage."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contaminated_passages(spark, documents, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "start", "words", "matched")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_duplicate_classes(spark, read_table(spark, data_dir, "documents"), width=4, percent=85)
