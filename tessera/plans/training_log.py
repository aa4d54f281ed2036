"""Training-log jobs: the per-batch log, the per-epoch CSV log, critic scores and the run registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import strip_whitespace
from ..operators import metrics, runlog
from ..session import read_table, work_dir


# ---- per-epoch scan log -------------------------------------------------------------------------

def metric_log_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse wide epoch log as long rows, one per logged value."""
    return runlog.long_metric_log(read_table(spark, data_dir, "epoch_log"))


_COLS = runlog.EPOCH_COLUMNS
METRIC_LOG_LONG_SQL = f"""
SELECT run_id, line_no, epoch, step, split_part(col, '_', 1) AS phase, split_part(col, '_', 2) AS metric, value
FROM (SELECT DISTINCT ON (run_id, line_no) * FROM epoch_log)
UNPIVOT (value FOR col IN ({", ".join(_COLS)}))
"""


def _epochs(spark, data_dir):
    return runlog.latest_epoch_values(read_table(spark, data_dir, "epoch_log"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned train and validation values per scan run and epoch."""
    return _epochs(spark, data_dir)


_LATEST = "SELECT run_id, epoch, " + ", ".join(
    f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN line_no END) AS {c}" for c in _COLS
) + " FROM epoch_log GROUP BY run_id, epoch"
LEARNING_CURVES_SQL = _LATEST


def best_epoch_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch with the highest validation AUC per scan run, earliest on ties."""
    return runlog.best_by_group(_epochs(spark, data_dir), ["run_id"], "epoch", "valid_auc", "max")


BEST_EPOCH_BY_RUN_SQL = f"""
SELECT run_id, arg_max(epoch, (valid_auc, -epoch)) AS best_epoch, max(valid_auc) AS best_value
FROM ({_LATEST}) WHERE valid_auc IS NOT NULL AND NOT isnan(valid_auc) GROUP BY run_id"""


def early_stop_epoch_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where early stopping on validation loss (min, patience 3) ends each scan run, and why."""
    e = _epochs(spark, data_dir).filter(F.col("valid_loss").isNotNull())
    out = runlog.early_stopping(e, ["run_id"], "epoch", "valid_loss", "min", 3, stop_on_non_finite=True)
    return out.select("run_id", "checked", F.col("stop_epoch"), "reason")


def analyse_scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan run: epochs, last epoch, best epoch by valid F1 and the patience-3 stop.

    Also writes the log in long form and the learning curves.
    """
    log = read_table(spark, data_dir, "epoch_log")
    out = work_dir(spark, "scan_log")
    runlog.long_metric_log(log).write.partitionBy("run_id").parquet(f"{out}/long")
    epochs = runlog.latest_epoch_values(log)
    epochs.write.parquet(f"{out}/curves")
    epochs = spark.read.parquet(f"{out}/curves")
    span = epochs.groupBy("run_id").agg(
        F.count(F.coalesce(*_COLS)).cast("int").alias("epochs"), F.max("epoch").cast("int").alias("last_epoch")
    )
    f1 = epochs.filter(F.col("valid_f1").isNotNull())
    best = runlog.best_by_group(f1, ["run_id"], "epoch", "valid_f1", "max").withColumnRenamed("best_value", "best_valid_f1")
    stop = runlog.early_stopping(f1, ["run_id"], "epoch", "valid_f1", "max", 3)
    return span.join(best, "run_id", "left").join(stop.select("run_id", "stop_epoch"), "run_id", "left").select(
        "run_id", "epochs", "last_epoch", F.col("best_epoch").cast("int"), "best_valid_f1", F.col("stop_epoch").cast("int")
    )


# ---- per-batch sign log -------------------------------------------------------------------------

def curated_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch log with one row per batch value, restarts resolved."""
    return runlog.latest_batch_values(read_table(spark, data_dir, "batch_log"))


def epoch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-size-weighted epoch values per run, epoch, phase and metric."""
    return runlog.rollup_batches(curated_batch_log(spark, data_dir))


_CURATED = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, phase, epoch, batch_idx, metric
  ORDER BY logged_at DESC, ingested_at DESC, value DESC NULLS LAST) AS rn FROM batch_log) WHERE rn = 1"""
EPOCH_ROLLUP_SQL = f"""
SELECT run_id, epoch, phase, metric,
  sum(value * batch_size) FILTER (WHERE value IS NOT NULL) / sum(batch_size) FILTER (WHERE value IS NOT NULL) AS value,
  count(*) AS batches, CAST(sum(batch_size) AS BIGINT) AS rows_seen
FROM ({_CURATED}) GROUP BY ALL"""


def sign_epoch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy per sign run and epoch from the rolled-up batch log."""
    r = epoch_rollup(spark, data_dir)
    return r.filter((F.col("phase") == "valid") & (F.col("metric") == "acc") & F.col("value").isNotNull())


def sign_run_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best epoch by validation accuracy and the patience-5 stop (or first NaN) per sign run."""
    acc = sign_epoch_accuracy(spark, data_dir)
    best = runlog.best_by_group(acc, ["run_id"], "epoch", "value", "max").withColumnRenamed("best_value", "best_acc")
    stop = runlog.early_stopping(acc, ["run_id"], "epoch", "value", "max", 5, stop_on_non_finite=True)
    runs = acc.select("run_id").distinct()
    return runs.join(best, "run_id", "left").join(stop, "run_id", "left").select(
        "run_id", F.col("best_epoch").cast("int"), "best_acc", F.col("stop_epoch").cast("int")
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 sign runs by best validation accuracy and top 10 scan runs by best validation F1."""
    sign = sign_run_early_stop(spark, data_dir).select(
        F.lit("sign").alias("experiment"), "run_id", F.col("best_acc").alias("best_value")
    )
    scan_epochs = _epochs(spark, data_dir).filter(F.col("valid_f1").isNotNull())
    scan = runlog.best_by_group(scan_epochs, ["run_id"], "epoch", "valid_f1", "max").select(
        F.lit("scan").alias("experiment"), "run_id", "best_value"
    )
    both = sign.unionByName(scan).filter(F.col("best_value").isNotNull())
    w = Window.partitionBy("experiment").orderBy(F.col("best_value").desc(), "run_id")
    return both.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 10).select(
        "experiment", "rank", "run_id", "best_value"
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of batch values per phase and metric (rank error 1/accuracy)."""
    log = read_table(spark, data_dir, "batch_log").filter(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return log.groupBy("phase", "metric").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "phase", "metric", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# ---- critic scores ------------------------------------------------------------------------------

def gan_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per GAN run: last epoch, best epoch by lowest loss_d and the patience-5 stop."""
    losses = metrics.adversarial_losses(read_table(spark, data_dir, "critic_scores"), "kind", "score", ["run_id", "epoch"])
    last = losses.groupBy("run_id").agg(F.max("epoch").cast("int").alias("last_epoch"))
    best = runlog.best_by_group(losses, ["run_id"], "epoch", "loss_d", "min").withColumnRenamed("best_value", "best_loss_d")
    stop = runlog.early_stopping(losses.filter(F.col("loss_d").isNotNull()), ["run_id"], "epoch", "loss_d", "min", 5)
    return last.join(best, "run_id", "left").join(stop, "run_id", "left").select(
        "run_id", "last_epoch", F.col("best_epoch").cast("int"), "best_loss_d", F.col("stop_epoch").cast("int")
    )


# ---- run registry -------------------------------------------------------------------------------

def _runs(spark, data_dir):
    return read_table(spark, data_dir, "runs").dropDuplicates(["run_id"])


def publish_runs(runs: DataFrame, out_dir: str) -> dict:
    """Write the registry as three tables: runs, params (long) and tags, the last two partitioned by run.

    Writing uses dynamic partition overwrite, so republishing a run replaces
    its partitions and leaves other runs alone. A run without parameters or tags
    has one row with nulls, which replaces what an earlier version of it had.

    A registry is small for its number of runs, so its rows can all be in one partition.
    They are dealt out by run, because making the folders is what takes the time.
    """
    tasks = 4 * runs.sparkSession.sparkContext.defaultParallelism
    params = runs.select("run_id", F.explode_outer("params").alias("param", "value"))
    tags = runs.select("run_id", F.posexplode_outer("tags").alias("position", "tag"))
    runs.drop("params", "tags").write.mode("overwrite").parquet(f"{out_dir}/runs")
    params.repartition(tasks, "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{out_dir}/params")
    tags.repartition(tasks, "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{out_dir}/tags")
    return {k: f"{out_dir}/{k}" for k in ("runs", "params", "tags")}


def publish_run_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registry and return its parameters in long form."""
    out = work_dir(spark, "run_tables")
    paths = publish_runs(_runs(spark, data_dir), out)
    params = spark.read.parquet(paths["params"]).filter("param is not null")
    return params.select(F.col("run_id").cast("long"), "param", "value")


PUBLISH_RUN_TABLES_SQL = """
SELECT run_id, unnest(map_keys(params)) AS param, unnest(map_values(params)) AS value
FROM (SELECT DISTINCT ON (run_id) run_id, params FROM runs)"""


def run_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct runs per tag after trimming and lower-casing."""
    return runlog.tag_counts(_runs(spark, data_dir), lambda t: F.lower(strip_whitespace(t)))


RUN_TAG_COUNTS_SQL = r"""
SELECT tag, count(DISTINCT run_id) AS runs FROM (
  SELECT run_id, lower(regexp_replace(unnest(tags),
    '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g')) AS tag FROM runs) WHERE tag <> '' GROUP BY tag"""


def eval_history(runs: DataFrame) -> DataFrame:
    """Per-iteration evaluation curves as (run_id, curve, iteration, value) rows."""
    curves = runs.filter(F.col("curves").isNotNull()).select("run_id", F.explode("curves").alias("curve", "values"))
    return curves.select("run_id", "curve", F.posexplode("values").alias("iteration", "value")).select(
        "run_id", "curve", F.col("iteration").cast("int"), "value"
    )


def fleet_eval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree runs' evaluation curves in long form."""
    return eval_history(_runs(spark, data_dir))


FLEET_EVAL_HISTORY_SQL = """
WITH c AS (SELECT run_id, unnest(map_keys(curves)) AS curve, unnest(map_values(curves)) AS vals
  FROM (SELECT DISTINCT ON (run_id) run_id, curves FROM runs) WHERE curves IS NOT NULL)
SELECT run_id, curve, CAST(generate_subscripts(vals, 1) - 1 AS INTEGER) AS iteration, unnest(vals) AS value FROM c"""


def fleet_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round on the validation loss curve and the 50-round early stop per boosted-tree run."""
    runs, curve = _runs(spark, data_dir), F.try_element_at("curves", F.lit("validation/MultiClass"))
    hist = eval_history(runs).filter(F.col("curve") == "validation/MultiClass")
    size = runs.filter(curve.isNotNull()).select("run_id", F.size(curve).alias("iterations"))
    best = runlog.best_by_group(hist, ["run_id"], "iteration", "value", "min")
    stop = runlog.early_stopping(hist, ["run_id"], "iteration", "value", "min", 50)
    return size.join(best, "run_id", "left").join(stop, "run_id", "left").select(
        "run_id", "iterations", F.col("best_iteration").cast("int"), "best_value", F.col("stop_iteration").cast("int")
    )


# ---- reports of our own -------------------------------------------------------------------------

def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per experiment and status, their share of the experiment and mean hours of finished runs."""
    runs = _runs(spark, data_dir)
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(3.6e9)
    per = runs.groupBy("experiment", "status").agg(F.count(F.lit(1)).alias("runs"), F.avg(hours).alias("mean_hours"))
    return per.withColumn("share", F.col("runs") / F.sum("runs").over(Window.partitionBy("experiment"))).select(
        "experiment", "status", "runs", "share", "mean_hours"
    )


RUN_STATUS_SUMMARY_SQL = """
SELECT experiment, status, count(*) AS runs, count(*) / sum(count(*)) OVER (PARTITION BY experiment) AS share,
  avg((epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9) AS mean_hours
FROM (SELECT DISTINCT ON (run_id) * FROM runs) GROUP BY experiment, status"""


def batch_log_late_arrivals(spark: SparkSession, data_dir: str, late_hours: float = 1.0) -> DataFrame:
    """Per run: logged rows, rows that reached storage more than ``late_hours`` after logging, and the worst delay."""
    log = read_table(spark, data_dir, "batch_log")
    delay = (F.unix_micros("ingested_at") - F.unix_micros("logged_at")) / F.lit(3.6e9)
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_hours).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


BATCH_LOG_LATE_ARRIVALS_SQL = """
SELECT run_id, count(*) AS rows,
  count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(logged_at)) / 3.6e9 > 1.0) AS late_rows,
  max((epoch_us(ingested_at) - epoch_us(logged_at)) / 3.6e9) AS max_delay_hours
FROM batch_log GROUP BY run_id"""


def scan_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan run: status, learning rate, best epoch by valid F1 and that epoch's validation metrics."""
    epochs = _epochs(spark, data_dir)
    f1 = epochs.filter(F.col("valid_f1").isNotNull() & ~F.isnan("valid_f1"))
    best = runlog.best_by_group(f1, ["run_id"], "epoch", "valid_f1", "max")
    at_best = best.join(epochs.withColumnRenamed("epoch", "best_epoch"), ["run_id", "best_epoch"]).select(
        "run_id", F.col("best_epoch").cast("int"), "valid_f1", "valid_auc", "valid_acc", "valid_loss", "valid_recall", "valid_spec"
    )
    runs = _runs(spark, data_dir).select("run_id", "status", F.col("params")["lr"].alias("lr"))
    return at_best.join(runs, "run_id", "left").select(
        "run_id", "status", "lr", "best_epoch", "valid_f1", "valid_auc", "valid_acc", "valid_loss", "valid_recall", "valid_spec"
    )


SCAN_RUN_REPORT_SQL = f"""
WITH e AS ({_LATEST}),
b AS (SELECT run_id, arg_max(epoch, (valid_f1, -epoch)) AS best_epoch FROM e
      WHERE valid_f1 IS NOT NULL AND NOT isnan(valid_f1) GROUP BY run_id)
SELECT b.run_id, r.status, r.params['lr'] AS lr, CAST(b.best_epoch AS INTEGER) AS best_epoch,
  e.valid_f1, e.valid_auc, e.valid_acc, e.valid_loss, e.valid_recall, e.valid_spec
FROM b JOIN e ON e.run_id = b.run_id AND e.epoch = b.best_epoch
LEFT JOIN (SELECT DISTINCT ON (run_id) run_id, status, params FROM runs) r ON r.run_id = b.run_id"""


def run_settings(runs: DataFrame) -> DataFrame:
    """run_id, experiment and status with ``learning_rate`` and ``batch_size`` as numbers; other text gives null."""
    rate, size = (strip_whitespace(F.col("params")[name]) for name in ("lr", "batch_size"))
    return runs.select(
        "run_id",
        "experiment",
        "status",
        F.when(rate.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), rate.try_cast("double")).alias("learning_rate"),
        F.when(size.rlike("^[+-]?[0-9]+$"), size.try_cast("bigint")).alias("batch_size"),
    )


def sign_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign run: status, learning rate, batch size, epochs with a validation accuracy, and the best of them."""
    runs = run_settings(_runs(spark, data_dir)).filter("experiment = 'sign'")
    accuracy = sign_epoch_accuracy(spark, data_dir)
    usable = F.when(~F.isnan("value"), F.struct("value", -F.col("epoch")))
    best = accuracy.groupBy("run_id").agg(F.count(F.lit(1)).alias("epochs"), F.max_by("epoch", usable).alias("best_epoch"), F.max_by("value", usable).alias("best_acc"))
    return runs.join(best, "run_id", "left").select(
        "run_id", "status", "learning_rate", "batch_size", F.coalesce("epochs", F.lit(0)).cast("bigint").alias("epochs"), F.col("best_epoch").cast("int").alias("best_epoch"), "best_acc"
    )


_SETTINGS = r"""SELECT DISTINCT ON (run_id) run_id, experiment, status,
  TRY_CAST(trim(params['lr']) AS DOUBLE) AS learning_rate, TRY_CAST(trim(params['batch_size']) AS BIGINT) AS batch_size FROM runs"""
SIGN_RUN_REPORT_SQL = f"""
WITH e AS (SELECT run_id, epoch, value FROM ({EPOCH_ROLLUP_SQL}) WHERE phase = 'valid' AND metric = 'acc' AND value IS NOT NULL),
b AS (SELECT DISTINCT ON (run_id) run_id, epoch, value FROM e WHERE NOT isnan(value) ORDER BY run_id, value DESC, epoch)
SELECT r.run_id, r.status, r.learning_rate, r.batch_size, (SELECT count(*) FROM e WHERE e.run_id = r.run_id) AS epochs,
  CAST(b.epoch AS INTEGER) AS best_epoch, b.value AS best_acc
FROM ({_SETTINGS}) r LEFT JOIN b USING (run_id) WHERE experiment = 'sign'"""


def compare_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign and scan runs per learning rate and batch size: how many crashed, and their best validation values."""
    runs = run_settings(_runs(spark, data_dir)).filter("experiment in ('sign', 'scan')")
    sign = runlog.best_by_group(sign_epoch_accuracy(spark, data_dir), ["run_id"], "epoch", "value")
    scan = runlog.best_by_group(_epochs(spark, data_dir), ["run_id"], "epoch", "valid_f1")
    best = sign.select(F.lit("sign").alias("experiment"), "run_id", "best_value").union(scan.select(F.lit("scan"), "run_id", "best_value"))
    top = F.max(F.when(F.col("best_value").isNotNull(), F.struct("best_value", (-F.col("run_id")).alias("first")))).alias("top")
    settings = runs.join(best, ["experiment", "run_id"], "left").groupBy("experiment", "learning_rate", "batch_size")
    counted = settings.agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "crashed").alias("crashed"), F.count("best_value").alias("scored"), F.avg("best_value").alias("mean_best"), top
    )
    return counted.select(
        "experiment", "learning_rate", "batch_size", "runs", "crashed", "scored", "mean_best", F.col("top.best_value").alias("top_best"), (-F.col("top.first")).alias("top_run_id")
    )


COMPARE_HYPERPARAMETERS_SQL = f"""
WITH best AS (
  SELECT 'sign' AS experiment, run_id, max(value) AS v FROM ({EPOCH_ROLLUP_SQL})
  WHERE phase = 'valid' AND metric = 'acc' AND NOT isnan(value) GROUP BY run_id
  UNION ALL SELECT 'scan', run_id, max(valid_f1) FROM ({_LATEST}) WHERE NOT isnan(valid_f1) GROUP BY run_id)
SELECT experiment, learning_rate, batch_size, count(*) AS runs, count(*) FILTER (WHERE status = 'crashed') AS crashed,
  count(v) AS scored, avg(v) AS mean_best, max(v) AS top_best, min(run_id) FILTER (WHERE v = top) AS top_run_id
FROM (SELECT *, max(v) OVER (PARTITION BY experiment, learning_rate, batch_size) AS top
      FROM ({_SETTINGS}) LEFT JOIN best USING (experiment, run_id) WHERE experiment IN ('sign', 'scan'))
GROUP BY ALL"""
