"""Exact, seeded and repeatable splits, samples and batches.

Every row gets a draw u in [0, 1) from a hash of its key (see
``seeded_uniform``), so membership never depends on partitioning or retries.
Exact sizes need ranks by u. A window over a whole class would run in one
task, so ranks are computed in buckets of u: count rows per (group, bucket),
take prefix sums on that small table, and rank only inside buckets. To cut a
quota, only the one bucket that straddles the cut is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import seeded_uniform

DEFAULT_SEED = 127
#: One task sorts the rows of a bucket. A cut moves and sorts one bucket per group and leaves all other rows where they are.
ROWS_PER_BUCKET = 20_000


def largest_remainder(counts: dict, total: int, n: int | None = None) -> dict:
    """Integer quotas proportional to ``counts`` that add up to ``total``.

    Each class gets floor(n_c * total / n); leftover places go one each to the
    classes with the largest fractional remainders, ties to the lower class.
    """
    n = sum(counts.values()) if n is None else n
    if n == 0:
        return {k: 0 for k in counts}
    quotas = {k: (c * total) // n for k, c in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda k: (-((counts[k] * total) % n), k))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def _bucket_count(largest_group: int, rows_per_bucket: int) -> int:
    return int(max(1, min(1 << 20, math.ceil(largest_group / max(1, rows_per_bucket)))))


def _with_bucket(df: DataFrame, draw: str, buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.least(F.floor(F.col(draw) * buckets), F.lit(buckets - 1)).cast("int"))


def _bucket_starts(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_start", F.coalesce(F.sum("_in_bucket").over(w), F.lit(0)))


def take_lowest(
    df: DataFrame,
    draw: str,
    quotas: DataFrame,
    groups: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    largest_group: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    flag: str = "selected",
) -> DataFrame:
    """Flag, per group, exactly ``quota`` rows with the smallest draw.

    ``quotas`` holds the group columns and an integer ``quota``; groups absent
    from it select nothing. Ties in the draw break on ``tiebreak``.
    """
    groups = list(groups)
    if largest_group is None:
        largest_group = df.count()
    buckets = _bucket_count(largest_group, rows_per_bucket)
    b = _with_bucket(df, draw, buckets)
    starts = _bucket_starts(b, groups)
    q = quotas.select(*groups, F.col("quota").cast("long").alias("_quota"))
    if not groups:
        starts = starts.withColumn("_all", F.lit(1))
        q = q.withColumn("_all", F.lit(1))
    on = groups or ["_all"]
    status = (
        starts.join(q, on, "left")
        .withColumn("_quota", F.coalesce("_quota", F.lit(0)))
        .withColumn(
            "_state",
            F.when(F.col("_start") + F.col("_in_bucket") <= F.col("_quota"), F.lit("all"))
            .when(F.col("_start") >= F.col("_quota"), F.lit("none"))
            .otherwise(F.lit("cut")),
        )
        .withColumn("_need", F.col("_quota") - F.col("_start"))
        .select(*groups, "_bucket", "_state", "_need")
    )
    # One row per group and bucket. Without the hint Spark may broadcast or shuffle the rows themselves.
    tagged = b.join(F.broadcast(status), groups + ["_bucket"])
    settled = tagged.filter(F.col("_state") != "cut").withColumn(flag, F.col("_state") == "all")
    w = Window.partitionBy(*groups, "_bucket").orderBy(draw, *tiebreak)
    cut = tagged.filter(F.col("_state") == "cut").withColumn(flag, F.row_number().over(w) <= F.col("_need"))
    return settled.unionByName(cut).drop("_bucket", "_state", "_need")


def rank_by_draw(
    df: DataFrame,
    draw: str,
    groups: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    largest_group: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    rank: str = "rank",
) -> DataFrame:
    """Exact 1-based rank of every row by (draw, tiebreak) within its group."""
    groups = list(groups)
    if largest_group is None:
        largest_group = df.count()
    buckets = _bucket_count(largest_group, rows_per_bucket)
    b = _with_bucket(df, draw, buckets)
    starts = _bucket_starts(b, groups).select(*groups, "_bucket", "_start")
    w = Window.partitionBy(*groups, "_bucket").orderBy(draw, *tiebreak)
    return (
        b.join(F.broadcast(starts), groups + ["_bucket"])
        .withColumn(rank, (F.col("_start") + F.row_number().over(w)).cast("long"))
        .drop("_bucket", "_start")
    )


def random_split(
    df: DataFrame,
    key: Sequence[str],
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
    purpose: str = "holdout",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Seeded holdout of exact size: ceil(test_size * n) rows get the second name.

    ``key`` must tell rows apart; only identical rows may share it.
    Returns the input with a ``split`` column.
    """
    key = list(key)
    n = df.count()
    n_test = math.ceil(round(test_size * n, 9))
    spark = df.sparkSession
    quotas = spark.createDataFrame([(n_test,)], "quota long")
    drawn = df.withColumn("_u", seeded_uniform(seed, purpose, *key))
    flagged = take_lowest(drawn, "_u", quotas, (), key, n, rows_per_bucket, "_test")
    return flagged.withColumn("split", F.when(F.col("_test"), F.lit(names[1])).otherwise(F.lit(names[0]))).drop(
        "_u", "_test"
    )


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class, collected: one small row per class."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
    purpose: str = "stratified",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    names: tuple[str, str] = ("train", "valid"),
) -> DataFrame:
    """Holdout that keeps class shares, with exact sizes.

    The held-out part gets ceil(test_size * n) rows; the kept part's class
    quotas are floor(n_c * n_keep / n) plus largest remainders. Returns the
    input with a ``split`` column.
    """
    key = list(key)
    counts = class_counts(df, label)
    n = sum(counts.values())
    n_test = math.ceil(round(test_size * n, 9))
    keep = largest_remainder(counts, n - n_test, n)
    held = [(k, counts[k] - keep[k]) for k in counts]
    return _split_by_quota(df, key, label, held, counts, seed, purpose, rows_per_bucket, names)


def stratified_sample(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    size: int,
    seed: int = DEFAULT_SEED,
    purpose: str = "sample",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Exactly min(size, n) rows with class shares kept, flagged in ``sampled``."""
    key = list(key)
    counts = class_counts(df, label)
    n = sum(counts.values())
    s = min(size, n)
    quotas = largest_remainder(counts, s, n)
    out = _split_by_quota(df, key, label, list(quotas.items()), counts, seed, purpose, rows_per_bucket, ("rest", "drawn"))
    return out.withColumn("sampled", F.col("split") == "drawn").drop("split")


def _split_by_quota(df, key, label, quota_rows, counts, seed, purpose, rows_per_bucket, names):
    spark = df.sparkSession
    label_type = df.schema[label].dataType.simpleString()
    quotas = spark.createDataFrame(quota_rows, f"{label} {label_type}, quota long")
    drawn = df.withColumn("_u", seeded_uniform(seed, purpose, *key))
    largest = max(counts.values()) if counts else 0
    flagged = take_lowest(drawn, "_u", quotas, [label], key, largest, rows_per_bucket, "_held")
    return flagged.withColumn("split", F.when(F.col("_held"), F.lit(names[1])).otherwise(F.lit(names[0]))).drop(
        "_u", "_held"
    )


def balanced_quotas(types: dict[tuple, int], share: float) -> dict[tuple, int]:
    """How many groups of each type to take so that every class gets its share.

    ``types`` counts groups by type, a group's rows per class. A type's share of its groups
    is rarely whole. While more types than classes are left with a fraction, some can be
    moved up and others down with all classes' totals unchanged until one becomes whole;
    the last few are rounded. So a class misses its share by half the rows of at most as
    many groups as there are classes.
    """
    names = sorted(types)
    rows = np.array(names, dtype=float).T
    wanted = np.array([types[t] * share for t in names])
    taken = np.floor(wanted + 1e-9)
    part = np.maximum(wanted - taken, 0.0)
    part[part < 1e-9] = 0.0
    while len(open_ := np.flatnonzero((part > 0) & (part < 1))[: len(rows) + 1]) > len(rows):
        step = np.linalg.svd(rows[:, open_])[2][-1]  # rows[:, open_] @ step is zero
        step = step if abs(step.max()) > 1e-12 else -step
        room = np.where(step > 1e-12, (1 - part[open_]) / np.where(step > 1e-12, step, 1), np.inf)
        room = np.minimum(room, np.where(step < -1e-12, part[open_] / np.where(step < -1e-12, -step, 1), np.inf))
        part[open_] += room.min() * step
        part[open_[room.argmin()]] = np.rint(part[open_[room.argmin()]])
        part = np.where(part < 1e-9, 0.0, np.where(part > 1 - 1e-9, 1.0, part))
    return {t: int(k) for t, k in zip(names, taken + np.rint(part), strict=True)}


def grouped_split(
    df: DataFrame, group: str, label: str, share: float = 0.2, seed: int = DEFAULT_SEED, purpose: str = "groups", names: tuple[str, str] = ("train", "valid")
) -> DataFrame:
    """Hold out whole groups so that every class gives up ``share`` of its rows.

    With two classes, each is met within the rows of the largest group. Which groups of
    the same make-up go where depends on the seed and the group's name alone. Only the
    counts of groups by make-up reach the driver. Returns ``df`` with a ``split`` column.
    """
    labels = sorted(r[0] for r in df.select(label).distinct().collect())
    columns = [f"_rows_{k}" for k in range(len(labels))]
    groups = df.groupBy(group).agg(*(F.count_if(F.col(label) == v).alias(c) for v, c in zip(labels, columns, strict=True)))
    types = {tuple(r[:-1]): r[-1] for r in groups.groupBy(columns).count().collect()}
    quotas = df.sparkSession.createDataFrame(
        [(*t, k) for t, k in (balanced_quotas(types, share) if types else {}).items()], ", ".join(f"{c} long" for c in [*columns, "quota"])
    )
    drawn = groups.withColumn("_u", seeded_uniform(seed, purpose, group))
    held = take_lowest(drawn, "_u", quotas, columns, [group], max(types.values(), default=0), flag="_held")
    return df.join(held.select(group, F.when(F.col("_held"), names[1]).otherwise(names[0]).alias("split")), group)


def sample_n(
    df: DataFrame,
    key: Sequence[str],
    n: int,
    seed: int = DEFAULT_SEED,
    purpose: str = "sample_n",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, fixed by the seed."""
    key = list(key)
    total = df.count()
    quotas = df.sparkSession.createDataFrame([(min(n, total),)], "quota long")
    drawn = df.withColumn("_u", seeded_uniform(seed, purpose, *key))
    flagged = take_lowest(drawn, "_u", quotas, (), key, total, rows_per_bucket, "_take")
    return flagged.filter("_take").drop("_u", "_take")


def assign_batches(
    df: DataFrame,
    key: Sequence[str],
    batch_size: int,
    epoch: int = 0,
    seed: int = DEFAULT_SEED,
    shuffle: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Fixed-size batches from a seeded order that changes with the epoch.

    ``batch_id = floor((rank - 1) / batch_size)``; the last batch keeps the
    remainder. Without ``shuffle`` the order is the key order.
    """
    key = list(key)
    draw = seeded_uniform(seed, f"batches:{epoch}", *key) if shuffle else F.lit(0.0)
    ranked = rank_by_draw(df.withColumn("_u", draw), "_u", (), key, None, rows_per_bucket, "_rank")
    return (
        ranked.withColumn("epoch", F.lit(epoch))
        .withColumn("batch_id", F.floor((F.col("_rank") - 1) / batch_size).cast("int"))
        .drop("_u", "_rank")
    )
