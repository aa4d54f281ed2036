"""Scan image folder jobs: listing, decoding, manifest, splits, preprocessing and scoring.

The folder arrives as a binary file listing (path, modification_time, length,
content), the shape Spark's ``binaryFile`` source produces; the metadata
export and the two split lists arrive as tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import seeded_uniform, sigmoid, strip_whitespace, threshold
from ..operators import dataset, images, sampling
from ..session import read_table, read_wide_arrays, work_dir
from ..sources.files import KEEP_SPACES, append_parts, write_csv

SEED = sampling.DEFAULT_SEED
#: The scan folder that the listing describes; files in folders below it are not top-level.
SCAN_FOLDER = "file:/mnt/scans/images/"


def _listing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_table(spark, data_dir, "scan_files"), SCAN_FOLDER


def _with_folder(sql: str) -> str:
    return sql.replace("__FOLDER__", f"'{SCAN_FOLDER}'")


def clean_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, stripped, non-empty file names per split list."""
    return dataset.clean_id_lists(read_table(spark, data_dir, "id_lists"))


CLEAN_ID_LISTS_SQL = r"""
SELECT DISTINCT list_name, image_index FROM (
  SELECT list_name, regexp_replace(line,
    '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g') AS image_index
  FROM id_lists) WHERE image_index <> ''
"""


def scan_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name, stem, extension and top-level flag of every listed file."""
    listing, folder = _listing(spark, data_dir)
    return dataset.file_keys(listing.select("path"), folder).select(
        "path", "file_name", "stem", "extension", "top_level"
    )


SCAN_FILE_KEYS_SQL = _with_folder(r"""
SELECT path,
  regexp_extract(path, '[^/]*$') AS file_name,
  CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.')
       THEN regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\.[^.]*$', 1)
       ELSE regexp_extract(path, '[^/]*$') END AS stem,
  regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1) AS extension,
  starts_with(path, __FOLDER__)
    AND NOT contains(substr(path, length(__FOLDER__) + 1), '/') AS top_level
FROM scan_files
""")


def list_scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level files with an image extension in lower or upper case."""
    listing, folder = _listing(spark, data_dir)
    return dataset.list_images(listing.select("path", "length"), folder).select("path", "file_name", "length")


LIST_SCAN_IMAGES_SQL = _with_folder(r"""
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length FROM scan_files
WHERE starts_with(path, __FOLDER__)
  AND NOT contains(substr(path, length(__FOLDER__) + 1), '/')
  AND regexp_matches(path, '\.(jpg|jpeg|png|bmp|tiff|tif|JPG|JPEG|PNG|BMP|TIFF|TIF)$')
""")


def decode_scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape facts of every listed file; files that do not decode are rows with ok false."""
    listing = read_table(spark, data_dir, "scan_files")
    return images.decode_facts(listing).select("path", "ok", "height", "width", "channels")


def meta_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata rows whose image exists as a top-level '.png' file."""
    listing, folder = _listing(spark, data_dir)
    meta = read_table(spark, data_dir, "scan_meta")
    names = dataset.top_level_png_names(listing, folder)
    return dataset.keep_existing(meta, names, "image_index", "file_name").select(
        "row_no", "image_index", "finding_labels"
    )


META_WITH_FILES_SQL = _with_folder(r"""
SELECT row_no, image_index, finding_labels FROM scan_meta
WHERE image_index IN (
  SELECT regexp_extract(path, '[^/]*$') FROM scan_files
  WHERE starts_with(path, __FOLDER__)
    AND NOT contains(substr(path, length(__FOLDER__) + 1), '/')
    AND ends_with(path, '.png'))
""")


def first_meta_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first metadata row per image in file order, with the image's row count."""
    meta = read_table(spark, data_dir, "scan_meta")
    return dataset.first_per_key(meta, "image_index", "row_no", ["finding_labels", "patient_id"])


FIRST_META_PER_IMAGE_SQL = r"""
SELECT image_index, min(row_no) AS row_no,
  arg_min(finding_labels, row_no) AS finding_labels, arg_min(patient_id, row_no) AS patient_id,
  count(*) AS rows
FROM scan_meta GROUP BY image_index
"""


def distinct_finding_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct single findings with how many metadata rows name each."""
    meta = read_table(spark, data_dir, "scan_meta")
    findings = meta.select(F.explode(F.array_distinct(F.split("finding_labels", r"\|", -1))).alias("finding"))
    counts = findings.groupBy("finding").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    return counts.select(
        F.row_number().over(Window.orderBy("finding")).cast("int").alias("position"), "finding", "rows"
    )


DISTINCT_FINDING_LABELS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY finding) AS INTEGER) AS position, finding, rows FROM (
  SELECT finding, count(*) AS rows FROM (
    SELECT DISTINCT row_no, unnest(string_split(finding_labels, '|')) AS finding
    FROM scan_meta WHERE finding_labels IS NOT NULL)
  GROUP BY finding)
"""


def scan_meta_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, conflicting labels, null labels and rows or files without a partner."""
    listing, folder = _listing(spark, data_dir)
    meta = read_table(spark, data_dir, "scan_meta").select("image_index", "finding_labels")
    names = dataset.top_level_png_names(listing, folder).withColumnRenamed("file_name", "image_index")
    per_image = meta.groupBy("image_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.coalesce("finding_labels", F.lit("\u0000null"))).alias("variants"),
        F.count_if(F.col("finding_labels").isNull()).alias("nulls"),
    )
    flagged = per_image.join(names.withColumn("has_file", F.lit(True)), "image_index", "full_outer")
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("meta_rows"),
        F.count_if(F.col("n").isNotNull()).alias("images"),
        F.count_if(F.col("n") > 1).alias("repeated_images"),
        F.count_if(F.col("variants") > 1).alias("conflicting_images"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_labels"),
        F.coalesce(F.sum(F.when(F.col("has_file").isNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "rows_without_file"
        ),
        F.count_if(F.col("n").isNull() & F.col("has_file")).alias("files_without_meta"),
    )


SCAN_META_QUALITY_REPORT_SQL = _with_folder(r"""
WITH files AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS image_index FROM scan_files
  WHERE starts_with(path, __FOLDER__)
    AND NOT contains(substr(path, length(__FOLDER__) + 1), '/')
    AND ends_with(path, '.png')),
per AS (
  SELECT image_index, count(*) AS n,
    count(DISTINCT coalesce(finding_labels, chr(0) || 'null')) AS variants,
    count(*) FILTER (WHERE finding_labels IS NULL) AS nulls
  FROM scan_meta GROUP BY image_index)
SELECT
  (SELECT count(*) FROM scan_meta) AS meta_rows,
  (SELECT count(*) FROM per) AS images,
  (SELECT count(*) FROM per WHERE n > 1) AS repeated_images,
  (SELECT count(*) FROM per WHERE variants > 1) AS conflicting_images,
  (SELECT count(*) FROM scan_meta WHERE finding_labels IS NULL) AS null_labels,
  (SELECT count(*) FROM scan_meta WHERE image_index NOT IN (SELECT image_index FROM files)) AS rows_without_file,
  (SELECT count(*) FROM files WHERE image_index NOT IN (SELECT image_index FROM per)) AS files_without_meta
""")


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled manifest of both splits (see ``dataset.build_manifest``)."""
    listing, folder = _listing(spark, data_dir)
    return dataset.build_manifest(
        listing.select("path"), read_table(spark, data_dir, "scan_meta"), read_table(spark, data_dir, "id_lists"), folder
    )


def write_manifest(manifest: DataFrame, out_dir: str) -> str:
    """Write the manifest as CSV with header image_index, finding_label, target, one folder per split.

    One pass writes ``split=train_val`` and ``split=test``; the class report
    is computed from the written files.
    """
    path = f"{out_dir}/manifest"
    manifest.select("image_index", "finding_label", "target", "split").write.partitionBy("split").option(
        "header", True
    ).options(**KEEP_SPACES).csv(path)
    return path


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A written manifest, with ``split`` from its folder."""
    return spark.read.csv(path, header=True, schema="image_index string, finding_label string, target int, split string")


def build_scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest, write its split files and class report, and return its rows."""
    out = work_dir(spark, "scan_manifest")
    written = read_manifest(spark, write_manifest(scan_manifest(spark, data_dir), out))
    dataset.manifest_report(written).write.parquet(f"{out}/report")
    return written


BUILD_SCAN_MANIFEST_SQL = _with_folder(r"""
WITH files AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS image_index FROM scan_files
  WHERE starts_with(path, __FOLDER__)
    AND NOT contains(substr(path, length(__FOLDER__) + 1), '/')
    AND ends_with(path, '.png')),
first AS (SELECT image_index, arg_min(finding_labels, row_no) AS fl FROM scan_meta GROUP BY image_index),
lists AS (
  SELECT DISTINCT CASE list_name WHEN 'train_val_list.txt' THEN 'train_val' WHEN 'test_list.txt' THEN 'test' END AS split,
    regexp_replace(line,
    '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g') AS image_index
  FROM id_lists WHERE list_name IN ('train_val_list.txt', 'test_list.txt'))
SELECT f.image_index, coalesce(m.fl, 'No Finding') AS finding_label,
  CAST(CASE WHEN coalesce(m.fl, 'No Finding') = 'No Finding' THEN 0 ELSE 1 END AS INTEGER) AS target,
  l.split
FROM files f LEFT JOIN first m USING (image_index) JOIN lists l USING (image_index)
""")


def first_scan_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example manifest row per target: the smallest image_index."""
    manifest = scan_manifest(spark, data_dir)
    return dataset.first_per_class(manifest, "target", "image_index", ["finding_label"])


FIRST_SCAN_PER_CLASS_SQL = (
    "SELECT target, min(image_index) AS image_index, arg_min(finding_label, image_index) AS finding_label "
    "FROM (" + BUILD_SCAN_MANIFEST_SQL + ") GROUP BY target"
)


def _decodable_top_level(spark, data_dir):
    listing, folder = _listing(spark, data_dir)
    return dataset.file_keys(listing, folder).filter("top_level")


def attach_scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows with the decoded shape of their file; undecodable files drop out."""
    manifest = scan_manifest(spark, data_dir)
    files = _decodable_top_level(spark, data_dir).select(F.col("file_name").alias("image_index"), "content")
    # Decoded where they are read, so the join moves a few numbers per file and no images.
    facts = images.decode_facts(files, keep=["image_index"]).filter("ok").dropDuplicates(["image_index"])
    return manifest.join(facts, "image_index").select("image_index", "split", "target", "height", "width", "channels")


def scan_image_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable top-level images per shape and channel count, with their value range."""
    files = _decodable_top_level(spark, data_dir).select("path", "content")
    facts = images.decode_facts(files).filter("ok")
    return facts.groupBy("height", "width", "channels").agg(
        F.count(F.lit(1)).alias("images"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")
    )


def scan_images_to_grey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable top-level images as one grey channel."""
    return images.to_grey(_decodable_top_level(spark, data_dir), ["file_name"])


def resize_scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable top-level images scaled to [0, 1] and resized to 224 x 224."""
    return images.resize(_decodable_top_level(spark, data_dir), ["file_name"])


def zoom_scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable top-level images zoomed by 1.1 about the centre."""
    return images.zoom(_decodable_top_level(spark, data_dir), ["file_name"], 1.1)


def preprocess_scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable top-level images as model inputs (RGB, 224 x 224, normalised)."""
    return images.preprocess(_decodable_top_level(spark, data_dir), ["file_name"])


def train_val_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Row-level stratified 80/20 split of the manifest's train_val rows."""
    manifest = scan_manifest(spark, data_dir).filter(F.col("split") == "train_val").drop("split")
    return sampling.stratified_split(manifest, ["image_index"], "target", 0.2, seed, "train_valid")


def split_by_patient(manifest: DataFrame, seed: int = SEED) -> DataFrame:
    """Split manifest images into train, valid and test so that no patient is in two of them.

    Patients with an image in the published test list are test patients. Of the others,
    whole patients that hold a fifth of the images of each target go to ``valid``.
    Returns image_index, patient, target and split.
    """
    images_ = manifest.groupBy("image_index", "target").agg(F.max((F.col("split") == "test").cast("int")).alias("listed"))
    images_ = images_.withColumn("patient", F.substring_index("image_index", "_", 1))
    tested = images_.filter("listed = 1").select("patient").distinct()
    test = images_.join(tested, "patient", "left_semi").withColumn("split", F.lit("test"))
    rest = sampling.grouped_split(images_.join(tested, "patient", "left_anti"), "patient", "target", 0.2, seed, "patients")
    columns = ["image_index", "patient", "target", "split"]
    return test.select(columns).union(rest.select(columns))


def split_scans_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-wise train, valid and test images, written as a table beside a report per split."""
    out = work_dir(spark, "patient_split")
    manifest = scan_manifest(spark, data_dir)
    manifest.write.parquet(f"{out}/manifest")
    split_by_patient(spark.read.parquet(f"{out}/manifest")).write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    report = split.groupBy("split").agg(F.count(F.lit(1)).alias("images"), F.count_distinct("patient").alias("patients"), F.avg("target").alias("positive_share"))
    report.write.parquet(f"{out}/report")
    return split


def split_class_table(split: DataFrame, splits=("train", "valid"), targets=(0, 1)) -> DataFrame:
    """Rows per (split, target), zero counts included, with the training pos_weight."""
    spark = split.sparkSession
    grid = spark.createDataFrame([(s, t) for s in splits for t in targets], "split string, target int")
    counts = split.groupBy("split", "target").agg(F.count(F.lit(1)).alias("rows"))
    table = grid.join(counts, ["split", "target"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    weight = split.filter(F.col("split") == "train").agg(
        (F.count_if(F.col("target") == 0).cast("double") / F.nullif(F.count_if(F.col("target") == 1), F.lit(0))).alias(
            "pos_weight"
        )
    )
    # ``weight`` is one row: broadcast it against the small count table.
    return (
        table.withColumn("_one", F.lit(1))
        .join(F.broadcast(weight.withColumn("_one", F.lit(1))), "_one")
        .select("split", "target", "rows", "pos_weight")
    )


def prepare_scan_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified train/valid counts per target and the positive-class weight.

    The row-level assignment is written as a table first, so later steps read
    one fixed split.
    """
    split = train_val_split(spark, data_dir)
    out = work_dir(spark, "scan_split")
    split.select("image_index", "target", "split").write.parquet(out)
    return split_class_table(spark.read.parquet(out))


def patient_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with names in both the train_val and the test list."""
    lists = dataset.clean_id_lists(read_table(spark, data_dir, "id_lists"))
    per = lists.withColumn("patient", F.substring_index("image_index", "_", 1)).groupBy("patient").agg(
        F.count_if(F.col("list_name") == "train_val_list.txt").alias("train_val_names"),
        F.count_if(F.col("list_name") == "test_list.txt").alias("test_names"),
    )
    return per.filter((F.col("train_val_names") > 0) & (F.col("test_names") > 0))


PATIENT_LEAK_CHECK_SQL = r"""
WITH l AS (SELECT DISTINCT list_name, regexp_replace(line,
    '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g') AS name FROM id_lists)
SELECT split_part(name, '_', 1) AS patient,
  count(*) FILTER (WHERE list_name = 'train_val_list.txt') AS train_val_names,
  count(*) FILTER (WHERE list_name = 'test_list.txt') AS test_names
FROM l WHERE name <> '' GROUP BY 1
HAVING train_val_names > 0 AND test_names > 0
"""


def stratified_sample_scans(spark: SparkSession, data_dir: str, size: int = 6000) -> DataFrame:
    """Exactly min(6000, n) train_val rows with class shares kept; counts per (sampled, target)."""
    manifest = scan_manifest(spark, data_dir).filter(F.col("split") == "train_val").drop("split")
    drawn = sampling.stratified_sample(manifest, ["image_index"], "target", size, SEED, "quick_train")
    out = work_dir(spark, "scan_sample")
    drawn.select("image_index", "target", "sampled").write.parquet(out)
    table = split_class_table(
        spark.read.parquet(out).withColumn("split", F.when(F.col("sampled"), F.lit("t")).otherwise(F.lit("f"))), ("t", "f")
    )
    return table.select((F.col("split") == "t").alias("sampled"), "target", "rows")


def sample_scan_rows(spark: SparkSession, data_dir: str, n: int = 3000) -> DataFrame:
    """Exactly min(3000, n) test manifest rows, fixed by the seed."""
    manifest = scan_manifest(spark, data_dir).filter(F.col("split") == "test")
    return sampling.sample_n(manifest, ["image_index"], n, SEED, "test_sample").select("image_index", "target")


def score_files(listing: DataFrame, folder: str, cut: float = 0.5) -> DataFrame:
    """Score every top-level image file; a file that fails gives an error row.

    Columns: filename, probability, prediction, status.
    """
    files = dataset.list_images(listing.select("path", "content"), folder)
    scored = images.score_brightness(files, ["file_name"])
    prob = sigmoid(F.col("logit"))
    return scored.select(
        F.col("file_name").alias("filename"),
        F.when(F.col("ok"), prob).alias("probability"),
        F.when(F.col("ok"), threshold(prob, cut)).cast("int").alias("prediction"),
        F.when(F.col("ok"), F.lit("success")).otherwise(F.concat(F.lit("error: "), F.col("error"))).alias("status"),
    )


def score_directory(listing: DataFrame, folder: str, output_csv: str, cut: float = 0.5) -> DataFrame:
    """Score a folder and write all rows to a CSV folder; each task writes a part with a header."""
    scored = score_files(listing, folder, cut)
    write_csv(scored, output_csv)
    return scored


def score_scan_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every image file of the folder with the stand-in model and write the CSV."""
    listing, folder = _listing(spark, data_dir)
    out = work_dir(spark, "scan_scores")
    score_directory(listing, folder, f"{out}/inference_results.csv")
    return spark.read.csv(
        f"{out}/inference_results.csv", header=True, schema="filename string, probability double, prediction int, status string"
    )


def scoring_summary(scored: DataFrame) -> DataFrame:
    """Files, successes, errors, mean probability and images per predicted class."""
    ok = F.col("status") == "success"
    return scored.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok | F.col("status").isNull()).alias("errors"),
        F.avg(F.when(ok, F.col("probability"))).alias("mean_probability"),
        F.count_if(ok & (F.col("prediction") == 0)).alias("class_0"),
        F.count_if(ok & (F.col("prediction") == 1)).alias("class_1"),
    )


def scan_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of a whole-folder scoring run."""
    listing, folder = _listing(spark, data_dir)
    return scoring_summary(score_files(listing, folder))


def scoring_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five successes and first five errors of a scoring run, by file name."""
    listing, folder = _listing(spark, data_dir)
    scored = score_files(listing, folder).withColumn(
        "kind", F.when(F.col("status") == "success", F.lit("success")).otherwise(F.lit("error"))
    )
    return dataset.preview(scored, "kind", ["filename"], 5).select(
        "kind", F.col("rank").cast("int"), "filename", "probability", "prediction", "status"
    )


def scan_pixel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation over all pixels of the train_val images."""
    manifest = scan_manifest(spark, data_dir).filter(F.col("split") == "train_val").select("image_index").distinct()
    files = _decodable_top_level(spark, data_dir).select(F.col("file_name").alias("image_index"), "content")
    # Measured where they are read, so the join moves three sums per file and no images.
    moments = images.pixel_moments(files, ["image_index"]).dropDuplicates(["image_index"]).join(manifest, "image_index", "left_semi")
    agg = moments.agg(F.count(F.lit(1)).alias("images"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    mean = F.col("s") / F.col("n")
    return agg.select(
        "images",
        F.when(F.col("images") > 0, mean).alias("pixel_mean"),
        F.when(F.col("images") > 0, F.sqrt(F.greatest(F.col("ss") / F.col("n") - mean * mean, F.lit(0.0)))).alias(
            "pixel_std"
        ),
    )


def average_scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average image of each finding over all labelled scans, 224 x 224 and grey."""
    manifest = scan_manifest(spark, data_dir).select("image_index", F.split("finding_label", r"\|", -1).alias("findings")).distinct()
    files = _decodable_top_level(spark, data_dir).select(F.col("file_name").alias("image_index"), "content")
    means = images.average_images(files.join(manifest, "image_index"), "findings")
    return means.select(F.col("group").alias("finding"), "images", "mean_image")


#: Files whose features one task computes and writes; as floats they take 120 MB.
FILES_PER_PART = 200


def materialize_features(names: DataFrame, files: DataFrame, cache_path: str) -> int:
    """Append the preprocessed images of ``names`` that are not in the cache yet; returns how many were missing.

    One job reads the files once. Its tasks write their part when they are done, so a run
    that stops loses only unfinished parts, and the next run computes just those. Encoded
    files are hashed by name over the tasks; decoded pixels stay in the task that writes
    them. Files that do not decode have no row and are tried again by each run.
    """
    spark = files.sparkSession
    todo = names.select("image_index").distinct().join(_cached_names(spark, cache_path), "image_index", "left_anti")
    # Written down: the cache must not be read while it grows.
    listed = work_dir(spark, "features_to_do")
    todo.write.parquet(listed)
    todo = spark.read.parquet(listed)
    missing = todo.count()
    if missing:
        parts = max(spark.sparkContext.defaultParallelism, -(-missing // FILES_PER_PART))
        wanted = files.select("image_index", "content").join(todo, "image_index", "left_semi")
        wanted = wanted.repartition(parts, "image_index").dropDuplicates(["image_index"])
        append_parts(images.cached_features(wanted, ["image_index"]), cache_path)
    return missing


def _cached_names(spark: SparkSession, cache_path: str) -> DataFrame:
    try:
        return spark.read.schema("image_index string").parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "image_index string")


def materialize_scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a feature cache with the manifest's images."""
    files = _decodable_top_level(spark, data_dir).select(F.col("file_name").alias("image_index"), "content")
    cache = work_dir(spark, "scan_feature_cache")
    materialize_features(scan_manifest(spark, data_dir), files, cache)
    return read_wide_arrays(spark, cache)


def duplicate_pictures(files: DataFrame, lists: DataFrame) -> DataFrame:
    """Files (``file_name``, ``content``) that show the same picture as another one, whatever their format.

    ``lists`` has the cleaned names of each split list. Returns file_name, ``picture``
    (the smallest name that shows it), ``copies`` and ``crosses_split``: whether copies
    are in both the training and the test list. Only names and digests are shuffled.
    """
    prints = images.fingerprints(files, ["file_name"]).distinct()
    listed = lists.groupBy("image_index").agg(
        F.bool_or(F.col("list_name") == "train_val_list.txt").alias("trained"), F.bool_or(F.col("list_name") == "test_list.txt").alias("tested")
    )
    out = work_dir(listed.sparkSession, "fingerprints")
    prints.join(listed, prints["file_name"] == listed["image_index"], "left").drop("image_index").write.parquet(out)
    prints = listed.sparkSession.read.parquet(out)
    crosses = F.coalesce(F.bool_or("trained") & F.bool_or("tested"), F.lit(False))
    groups = prints.groupBy("picture").agg(F.min("file_name").alias("first"), F.count(F.lit(1)).alias("copies"), crosses.alias("crosses_split"))
    found = prints.join(groups.filter("copies > 1"), "picture")
    return found.select("file_name", F.col("first").alias("picture"), "copies", "crosses_split")


def find_duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans stored more than once, and whether their copies leak between the split lists."""
    files = _decodable_top_level(spark, data_dir).select("file_name", "content")
    return duplicate_pictures(files, dataset.clean_id_lists(read_table(spark, data_dir, "id_lists")))
