"""Training-log analysis: latest values, epoch rollups, curves, best epochs and early stopping.

Windows here are partitioned by run (or run and curve) and ordered by epoch
or iteration, so each window holds one run's epochs -- a few hundred rows at
most, whatever the size of the log. Per-batch rows are first reduced by
aggregation with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_KEY = ["run_id", "phase", "epoch", "batch_idx", "metric"]
EPOCH_METRICS = ["acc", "auc", "f1", "loss", "recall", "spec"]
EPOCH_COLUMNS = [f"{p}_{m}" for p in ("train", "valid") for m in EPOCH_METRICS]


def latest_batch_values(log: DataFrame, key: Sequence[str] = BATCH_KEY) -> DataFrame:
    """One row per batch key: latest logged_at, then latest ingested_at, then highest value.

    Spark orders null below and NaN above every number, which is the tie rule
    for values. Exact repeats collapse. A restart's re-logged batches win
    because they are logged later; late-arriving rows are kept like any other.
    """
    pick = F.max(
        F.struct("logged_at", "ingested_at", "value", "step", "batch_size")
    ).alias("_w")
    return log.groupBy(*key).agg(pick).select(
        *key, "_w.step", "_w.value", "_w.batch_size", "_w.logged_at", "_w.ingested_at"
    )


def rollup_batches(curated: DataFrame, by: Sequence[str] = ("run_id", "epoch", "phase", "metric")) -> DataFrame:
    """Batch-size-weighted mean of batch values per group.

    value is NaN when any value is NaN and null when none is non-null;
    ``batches`` counts kept batches and ``rows_seen`` sums their sizes.
    """
    has = F.col("value").isNotNull()
    return curated.groupBy(*by).agg(
        F.try_divide(
            F.sum(F.when(has, F.col("value") * F.col("batch_size"))), F.sum(F.when(has, F.col("batch_size"))).cast("double")
        ).alias("value"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_size").cast("long").alias("rows_seen"),
    )


def latest_epoch_values(log: DataFrame, columns: Sequence[str] = EPOCH_COLUMNS) -> DataFrame:
    """Per run and epoch, each column's non-null value on the highest line_no.

    Lines ingested twice (same run_id and line_no) are copies; a restart
    re-logs epochs on later lines, so the later value wins.
    """
    pick = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("line_no"))).alias(c) for c in columns]
    return log.groupBy("run_id", "epoch").agg(*pick)


def long_metric_log(log: DataFrame, columns: Sequence[str] = EPOCH_COLUMNS) -> DataFrame:
    """Sparse wide log lines to (run_id, line_no, epoch, step, phase, metric, value); nulls dropped."""
    lines = log.dropDuplicates(["run_id", "line_no"])
    long = lines.unpivot(["run_id", "line_no", "epoch", "step"], list(columns), "column", "value")
    return long.filter(F.col("value").isNotNull()).select(
        "run_id",
        "line_no",
        "epoch",
        "step",
        F.substring_index("column", "_", 1).alias("phase"),
        F.substring_index("column", "_", -1).alias("metric"),
        "value",
    )


def best_by_group(df: DataFrame, group: Sequence[str], order: str, value: str, mode: str = "max") -> DataFrame:
    """Per group, the order value with the best ``value`` (earliest on ties), NaN and null never best."""
    ok = df.filter(F.col(value).isNotNull() & ~F.isnan(value))
    key = F.col(value) if mode == "max" else -F.col(value)
    best = F.max(F.struct(key.alias("k"), (-F.col(order)).alias("o"), F.col(value).alias("v"))).alias("_b")
    return ok.groupBy(*group).agg(best).select(
        *group, (-F.col("_b.o")).cast(df.schema[order].dataType).alias(f"best_{order}"), F.col("_b.v").alias("best_value")
    )


def early_stopping(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    mode: str = "max",
    patience: int = 3,
    stop_on_non_finite: bool = False,
) -> DataFrame:
    """Where patience-based early stopping ends, per group.

    Over rows in ``order``: a value strictly better than the best so far
    resets the wait to 0, anything else adds 1; the stop is the first row
    whose wait reaches ``patience``. With ``stop_on_non_finite`` a NaN or
    infinite value stops at once. Returns checked (rows looked at up to and
    including the stop, or all), stop_<order> and reason ('patience',
    'non_finite' or null).
    """
    group = list(group)
    w_all = Window.partitionBy(*group).orderBy(order)
    w_prev = w_all.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w_all.rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    clean = F.when(finite, v)
    prev = F.max(clean).over(w_prev) if mode == "max" else F.min(clean).over(w_prev)
    gain = finite & (prev.isNull() | ((v > prev) if mode == "max" else (v < prev)))
    steps = (
        df.withColumn("_idx", F.row_number().over(w_all))
        .withColumn("_gain", gain)
        .withColumn("_last", F.max(F.when(F.col("_gain"), F.col("_idx"))).over(w_upto))
        .withColumn("_wait", F.col("_idx") - F.coalesce(F.col("_last"), F.lit(0)))
    )
    reason = F.when(~finite, F.lit("non_finite")) if stop_on_non_finite else F.lit(None).cast("string")
    reason = F.coalesce(reason, F.when(F.col("_wait") >= patience, F.lit("patience")))
    steps = steps.withColumn("_reason", reason)
    stop = F.min(F.when(F.col("_reason").isNotNull(), F.struct("_idx", F.col(order).alias("o"), "_reason"))).alias("_s")
    out = steps.groupBy(*group).agg(stop, F.count(F.lit(1)).alias("_n"))
    return out.select(
        *group,
        F.coalesce(F.col("_s._idx"), F.col("_n")).cast("int").alias("checked"),
        F.col("_s.o").alias(f"stop_{order}"),
        F.col("_s._reason").alias("reason"),
    )


def tag_counts(runs: DataFrame, normalize) -> DataFrame:
    """Distinct runs per normalised tag; empty tags dropped. ``normalize`` maps a tag column."""
    tags = runs.select("run_id", F.explode("tags").alias("tag")).select("run_id", normalize(F.col("tag")).alias("tag"))
    return tags.filter(F.col("tag") != "").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("runs"))
