"""Dataset building: file keys, metadata joins, first rows, split lists and manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    file_extension,
    file_name,
    file_stem,
    has_image_extension,
    is_top_level,
    strip_whitespace,
)

NO_FINDING = "No Finding"
# Split file name -> split value of the manifest.
SPLIT_LISTS = {"train_val_list.txt": "train_val", "test_list.txt": "test"}


def file_keys(listing: DataFrame, folder: str, path: str = "path") -> DataFrame:
    """Add file_name, stem, extension and top_level columns from the path."""
    name = file_name(F.col(path))
    return (
        listing.withColumn("file_name", name)
        .withColumn("stem", file_stem(F.col("file_name")))
        .withColumn("extension", file_extension(F.col("file_name")))
        .withColumn("top_level", is_top_level(F.col(path), folder))
    )


def list_images(listing: DataFrame, folder: str, extensions=None) -> DataFrame:
    """Top-level files whose name has an image extension in lower or upper case."""
    keyed = file_keys(listing, folder)
    ext = has_image_extension(F.col("file_name")) if extensions is None else has_image_extension(
        F.col("file_name"), extensions
    )
    return keyed.filter(F.col("top_level") & ext)


def top_level_png_names(listing: DataFrame, folder: str) -> DataFrame:
    """Distinct names of top-level files ending in '.png' (case-sensitive)."""
    keyed = file_keys(listing.select("path"), folder)
    return keyed.filter(F.col("top_level") & F.col("file_name").endswith(".png")).select("file_name").distinct()


def clean_id_lists(lines: DataFrame, name_col: str = "image_index") -> DataFrame:
    """Stripped, non-empty, distinct names per list."""
    return (
        lines.select("list_name", strip_whitespace(F.col("line")).alias(name_col))
        .filter(F.col(name_col) != "")
        .distinct()
    )


def keep_existing(meta: DataFrame, files: DataFrame, meta_key: str, file_key: str) -> DataFrame:
    """Metadata rows whose file exists (semi join); repeated rows all kept."""
    return meta.join(files.select(F.col(file_key).alias(meta_key)), meta_key, "left_semi")


def first_per_key(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, plus ``rows``, the key's row count.

    A min over a struct led by the order column: partial aggregation keeps one
    candidate per key per task, so a key holding a third of the rows costs no
    more than any other.
    """
    pick = F.min(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_first")
    return df.groupBy(key).agg(pick, F.count(F.lit(1)).alias("rows")).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in [order, *cols]], "rows"
    )


def attach_labels(
    files: DataFrame,
    first_meta: DataFrame,
    file_key: str,
    meta_key: str,
    label: str,
    default: str = NO_FINDING,
) -> DataFrame:
    """Left join from files to one metadata row each; a missing label gets ``default``."""
    m = first_meta.select(F.col(meta_key).alias(file_key), F.col(label).alias("_label"))
    return (
        files.join(m, file_key, "left")
        .withColumn("label_missing", F.col("_label").isNull())
        .withColumn("finding_label", F.coalesce(F.col("_label"), F.lit(default)))
        .drop("_label")
    )


def binary_target(label: str, negative: str = NO_FINDING):
    """1 when the label differs from the negative value (exact text), else 0."""
    return F.when(F.col(label) == F.lit(negative), F.lit(0)).otherwise(F.lit(1)).cast("int")


def split_by_lists(df: DataFrame, key: str, lists: DataFrame, split_names: dict = SPLIT_LISTS) -> DataFrame:
    """Inner join to distinct (name, split) rows: a name in two lists lands in both."""
    mapping = F.create_map(*[x for k, v in split_names.items() for x in (F.lit(k), F.lit(v))])
    l2 = lists.select(F.col("image_index").alias(key), mapping[F.col("list_name")].alias("split")).filter(
        F.col("split").isNotNull()
    )
    return df.join(l2.distinct(), key)


def build_manifest(
    listing: DataFrame,
    meta: DataFrame,
    lines: DataFrame,
    folder: str,
    negative: str = NO_FINDING,
) -> DataFrame:
    """Labelled manifest: image_index, finding_label, target, split (plus label_missing).

    Files are top-level '.png' names; each takes the first metadata row of its
    name; a file without one, or with a null label, is ``negative``. The split
    comes from the cleaned split lists.
    """
    files = top_level_png_names(listing, folder).withColumnRenamed("file_name", "image_index")
    first = first_per_key(meta, "image_index", "row_no", ["finding_labels"])
    labelled = attach_labels(files, first, "image_index", "image_index", "finding_labels", negative)
    labelled = labelled.withColumn("target", binary_target("finding_label", negative))
    lists = clean_id_lists(lines)
    return split_by_lists(labelled, "image_index", lists).select(
        "image_index", "finding_label", "target", "split", "label_missing"
    )


def manifest_report(manifest: DataFrame) -> DataFrame:
    """Rows per split and target, with each split's size."""
    counts = manifest.groupBy("split", "target").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("split")
    return counts.withColumn("split_rows", F.sum("rows").over(w))


def first_per_class(df: DataFrame, label: str, order: str, cols: Sequence[str]) -> DataFrame:
    """One example row per class: the one with the smallest ``order``."""
    pick = F.min(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_first")
    return df.groupBy(label).agg(pick).select(label, *[F.col(f"_first.{c}").alias(c) for c in [order, *cols]])


def preview(df: DataFrame, by: str, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows per group by ``order``, with a 1-based ``rank``.

    Spark plans a row_number filter as a group limit, so each task keeps only
    n candidates per group before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``tiebreak`` ascending."""
    return df.orderBy(F.col(by).desc(), *tiebreak).limit(k)


def select_renamed(df: DataFrame, renames: dict, columns: Sequence[str]) -> DataFrame:
    """Rename columns, then keep the export columns in order."""
    return df.withColumnsRenamed(renames).select(*columns)


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls per column with a default value."""
    return df.fillna(defaults)


def differs_keep_missing(column: str, value) -> Column:
    """pandas-style ``!=``: true when the value differs, and also when it is missing."""
    return ~F.col(column).eqNullSafe(F.lit(value))


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column in ascending order."""
    return df.select(column).distinct().orderBy(column)


def concat_listings(*listings: DataFrame) -> DataFrame:
    """Union of listings by column name, duplicates kept."""
    out = listings[0]
    for other in listings[1:]:
        out = out.unionByName(other)
    return out
