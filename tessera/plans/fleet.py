"""The vehicle fleet table: profile, roles, categories, exact holdout and deduplication."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, sampling
from ..session import read_table, work_dir

SEED = sampling.DEFAULT_SEED


@dataclass(frozen=True)
class Roles:
    """Modelling roles of the fleet columns; every other column is a numeric feature."""

    dropped: tuple = ("car_id",)
    targets: tuple = ("target_class", "target_reg")
    categorical: tuple = ("model", "car_type", "fuel_type")
    label: str = "target_class"
    extra: dict = field(default_factory=dict)

    def role(self, column: str) -> str:
        if column in self.dropped:
            return "dropped"
        if column in self.targets:
            return "target"
        if column in self.categorical:
            return "categorical"
        return "numeric"

    def numeric(self, columns) -> list:
        return [c for c in columns if self.role(c) == "numeric"]

    def features(self, columns) -> list:
        return [c for c in columns if self.role(c) in ("categorical", "numeric")]


ROLES = Roles()
# Histogram bin counts of the profiled fleet columns.
HISTOGRAM_BINS = {"year_to_work": 9, "car_rating": 30, "riders": 30, "target_reg": 30}


def fleet(spark: SparkSession, data_dir: str, row_id: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "fleet", row_id=row_id)


def fleet_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) in every fleet column."""
    return profile.missing_counts(fleet(spark, data_dir))


def fleet_target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each fault class."""
    return profile.value_counts(fleet(spark, data_dir), "target_class")


FLEET_TARGET_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, target_class) AS INTEGER) AS rank, target_class, count,
  count / sum(count) OVER () AS proportion
FROM (SELECT target_class, count(*) AS count FROM fleet WHERE target_class IS NOT NULL GROUP BY target_class)"""


def count_target_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct fault classes."""
    return fleet(spark, data_dir).agg(F.count_distinct("target_class").alias("n_classes"))


COUNT_TARGET_CLASSES_SQL = "SELECT count(DISTINCT target_class) AS n_classes FROM fleet"


def fleet_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of year_to_work (9 bins) and car_rating, riders, target_reg (30 bins)."""
    return profile.histogram(fleet(spark, data_dir), HISTOGRAM_BINS)


def _hist_sql(col, k):
    return f"""SELECT '{col}' AS column_name, CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / {k} AS lower,
  CASE WHEN b = {k} THEN hi ELSE lo + b * (hi - lo) / {k} END AS upper,
  (SELECT count(*) FROM fleet WHERE {col} IS NOT NULL AND NOT isnan({col})
     AND (CASE WHEN hi = lo THEN 1 ELSE least(floor(({col} - lo) / ((hi - lo) / {k})) + 1, {k}) END) = b) AS rows
FROM (SELECT min(CAST({col} AS DOUBLE)) AS lo, max(CAST({col} AS DOUBLE)) AS hi FROM fleet WHERE {col} IS NOT NULL AND NOT isnan({col})),
  range(1, {k} + 1) t(b)"""


FLEET_HISTOGRAMS_SQL = "\nUNION ALL\n".join(_hist_sql(c, k) for c, k in HISTOGRAM_BINS.items())


def fleet_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of the histogram columns on 200 points."""
    return profile.density_curves(fleet(spark, data_dir), list(HISTOGRAM_BINS), 200)


def fleet_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot figures of target_reg per car_type."""
    return profile.box_stats(fleet(spark, data_dir), "car_type", "target_reg", exact=True)


FLEET_BOX_STATS_SQL = """
WITH q AS (SELECT car_type, count(*) AS n, max(target_reg) AS maximum,
  quantile_cont(target_reg, 0.25) AS q1, quantile_cont(target_reg, 0.5) AS median, quantile_cont(target_reg, 0.75) AS q3
  FROM fleet WHERE car_type IS NOT NULL AND target_reg IS NOT NULL AND NOT isnan(target_reg) GROUP BY car_type)
SELECT q.car_type, n, q1, median, q3,
  min(target_reg) FILTER (WHERE target_reg BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  max(target_reg) FILTER (WHERE target_reg BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE NOT target_reg BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers, maximum
FROM q JOIN fleet f ON f.car_type = q.car_type AND f.target_reg IS NOT NULL AND NOT isnan(f.target_reg)
GROUP BY q.car_type, n, q1, median, q3, maximum"""


def approx_fleet_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures with approximate quartiles (rank error at most n / 10000)."""
    return profile.box_stats(fleet(spark, data_dir), "car_type", "target_reg", exact=False)


def fleet_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet column's modelling role, from the schema."""
    cols = fleet(spark, data_dir).columns
    return spark.createDataFrame(
        [(i + 1, c, ROLES.role(c)) for i, c in enumerate(cols)], "position int, column_name string, role string"
    )


def stringify_categories(df: DataFrame, columns, missing: str = "nan") -> DataFrame:
    """Categorical columns as text; a missing value becomes the category ``missing``."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(missing)) for c in columns})


def stringify_fleet_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet categories as text, null read as 'nan'."""
    return stringify_categories(fleet(spark, data_dir), ROLES.categorical).select("car_id", *ROLES.categorical)


STRINGIFY_FLEET_CATEGORIES_SQL = """
SELECT car_id, coalesce(model, 'nan') AS model, coalesce(car_type, 'nan') AS car_type, coalesce(fuel_type, 'nan') AS fuel_type FROM fleet"""


def holdout(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Row-level 80/20 holdout of all fleet rows; identical copies are interchangeable."""
    rows = fleet(spark, data_dir, row_id=True)
    return sampling.random_split(rows, ["car_id", "_row_id"], 0.2, seed, "fleet_holdout")


def fleet_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split of the exact 80/20 holdout; the assignment is written as a table."""
    out = work_dir(spark, "fleet_holdout")
    holdout(spark, data_dir).select("car_id", "_row_id", "split").write.parquet(out)
    return spark.read.parquet(out).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def fleet_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share of all rows and real feature count per split."""
    split = holdout(spark, data_dir)
    n_features = len(ROLES.features(fleet(spark, data_dir).columns))
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    return counts.select(
        "split",
        "rows",
        (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
        F.lit(n_features).cast("int").alias("features"),
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal nulls, NaN equals NaN) with its ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_fleet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated fleet table and return car_id with copy counts."""
    out = work_dir(spark, "fleet_dedup")
    dedupe_rows(fleet(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("car_id", "copies")


DEDUPE_FLEET_ROWS_SQL = "SELECT car_id, count(*) AS copies FROM fleet GROUP BY ALL"


# Fleet columns in table order, as the missing-count report lists them.
FLEET_COLUMNS = [
    "car_id", "model", "car_type", "fuel_type", "car_rating", "year_to_start", "riders", "year_to_work",
    "target_reg", "target_class", "mean_trip_rating", "total_distance_km", "min_trip_rating", "top_speed",
    "ride_quality_p50", "sharp_turns", "distinct_drivers",
]
_FLOATING = {"car_rating", "target_reg", "mean_trip_rating", "total_distance_km", "min_trip_rating", "top_speed", "ride_quality_p50"}
FLEET_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _FLOATING else "")
    + ") AS missing FROM fleet"
    for c in FLEET_COLUMNS
)
