"""Models of the fleet table: the fault classifier with its experiment and calibration, and forecasts of the days to a fault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import seeded_uniform
from ..operators import boosting, metrics, models, profile, sampling
from ..session import content_mark, work_dir
from ..sources.runs import log_run
from . import fleet as fleet_plan

SEED = sampling.DEFAULT_SEED
#: Finished runs by the content of their table, so that jobs of the same session reuse the saved model.
_SAVED: dict = {}


def _features(columns):
    roles = fleet_plan.ROLES
    return list(roles.categorical), roles.numeric(columns)


def holdout_metrics(pred: DataFrame, classes: list, label: str) -> DataFrame:
    """accuracy, weighted precision/recall/F1 and mean one-vs-rest AUC of a scored holdout."""
    conf = metrics.confusion_counts(pred, label, "predicted")
    acc = metrics.accuracy(pred, label, "predicted").select(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    prf = metrics.weighted_prf(conf).select(
        F.explode(
            F.array(
                F.struct(F.lit("precision_weighted").alias("metric"), F.col("precision").alias("value")),
                F.struct(F.lit("recall_weighted").alias("metric"), F.col("recall").alias("value")),
                F.struct(F.lit("f1_weighted").alias("metric"), F.col("f1").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    auc = metrics.roc_auc_ovr(pred.withColumn("_y", index.cast("int")), "_y", "probabilities").select(
        F.lit("roc_auc_ovr").alias("metric"), F.col("auc_ovr").alias("value")
    )
    return acc.unionByName(prf).unionByName(auc)


def run_fleet_experiment(spark: SparkSession, data_dir: str, params: boosting.BoostingParams = boosting.BoostingParams()) -> str:
    """Profile, split, fit, evaluate and log one fleet run; returns the run's folder.

    It holds the fitted ``model``, the scored ``holdout`` and the run's ``log``.
    """
    table = fleet_plan.fleet(spark, data_dir)
    categorical, numeric = _features(table.columns)
    label = fleet_plan.ROLES.label
    run_dir = work_dir(spark, "fleet_run")
    split = sampling.random_split(fleet_plan.fleet(spark, data_dir, row_id=True), ["car_id", "_row_id"], 0.2, SEED, "fleet_holdout")
    split.write.parquet(f"{run_dir}/split")
    split = spark.read.parquet(f"{run_dir}/split")
    train, test = split.filter("split = 'train'").drop("split"), split.filter("split = 'test'")
    # Training stops by a part of the training rows, not by the holdout.
    inner = sampling.random_split(train, ["car_id", "_row_id"], 0.2, SEED, "fleet_early_stop", names=("fit", "valid"))
    # Written down, since fitting reads the rows many times and would split them anew each time.
    inner.write.parquet(f"{run_dir}/training")
    inner = spark.read.parquet(f"{run_dir}/training")
    classes = [r[0] for r in table.select(label).distinct().collect()]
    model = boosting.fit_boosted_trees(inner.withColumn("valid", F.col("split") == "valid"), label, classes, categorical, numeric, params)
    model.save(spark, f"{run_dir}/model")
    boosting.predict_classes(model, test, ["car_id", label]).write.parquet(f"{run_dir}/holdout")
    scored = spark.read.parquet(f"{run_dir}/holdout")
    log_run(
        spark,
        f"{run_dir}/log",
        run_dir.rsplit("/", 1)[-1],
        params={"iterations": params.rounds, "depth": params.depth, "learning_rate": params.learning_rate, "patience": params.patience, "seed": SEED},
        tags=["fleet", "boosted_trees"],
        scalars={"best_round": len(model.trees)},
        tables={
            "missing_counts": profile.missing_counts(table),
            "target_distribution": profile.value_counts(table, label),
            "split_sizes": split.groupBy("split").count(),
            "validation_curve": spark.createDataFrame(list(enumerate(model.curve)), "iteration int, loss double"),
            "classification_report": metrics.classification_report(metrics.confusion_counts(scored, label, "predicted")),
            "feature_importance": spark.createDataFrame(model.importance(), "feature string, importance double"),
            "holdout_metrics": holdout_metrics(scored, model.classes, label),
        },
    )
    return run_dir


def _finished_run(spark: SparkSession, data_dir: str) -> str:
    mark = content_mark(fleet_plan.fleet(spark, data_dir))
    if mark not in _SAVED:
        _SAVED[mark] = run_fleet_experiment(spark, data_dir)
    return _SAVED[mark]


def fleet_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tabular experiment and return its holdout metrics."""
    run_dir = _SAVED[content_mark(fleet_plan.fleet(spark, data_dir))] = run_fleet_experiment(spark, data_dir)
    return spark.read.parquet(f"{run_dir}/log/holdout_metrics").select("metric", "value")


def fleet_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the saved fleet model, ranked, summing to 100."""
    model = boosting.BoostedTrees.load(spark, f"{_finished_run(spark, data_dir)}/model")
    imp = spark.createDataFrame(model.importance(), "feature string, importance double")
    # One row per feature: a window over this small table is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int")
    return imp.withColumn("rank", rank).withColumn("top_ten", F.col("rank") <= 10)


def predict_fleet_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fleet row with the saved fleet model: predicted class and class probabilities."""
    model = boosting.BoostedTrees.load(spark, f"{_finished_run(spark, data_dir)}/model")
    return boosting.predict_classes(model, fleet_plan.fleet(spark, data_dir), ["car_id"])


def calibration(scored: DataFrame, label: str, classes: list, bins: int = 10) -> DataFrame:
    """Per class and probability bin: rows, mean probability, and the share of rows that have the class.

    ``probabilities`` follow ``classes``; a probability of 1 is in the last bin.
    """
    each = scored.select(F.col(label).alias("_label"), F.posexplode("probabilities").alias("_at", "_p"))
    bin_ = F.least(F.floor(F.col("_p") * bins), F.lit(bins - 1)).cast("int")
    named = each.withColumn(label, F.element_at(F.array(*map(F.lit, classes)), F.col("_at") + 1)).withColumn("bin", bin_)
    return named.groupBy(label, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_p").alias("mean_probability"), F.avg((F.col("_label") == F.col(label)).cast("double")).alias("observed_share")
    )


def fleet_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fleet classifier's probabilities with what happened, on the holdout."""
    run_dir = _finished_run(spark, data_dir)
    classes = boosting.BoostedTrees.load(spark, f"{run_dir}/model").classes
    return calibration(spark.read.parquet(f"{run_dir}/holdout"), fleet_plan.ROLES.label, classes)


def forecast_by_fold(rows: DataFrame, key: str, target: str, categorical, numeric, folds: int = 5) -> DataFrame:
    """``rows`` with ``fold`` and ``forecast``, which comes from a forest fitted on the other folds only.

    ``key`` tells rows apart. Fold sizes differ by one at most and depend on the key alone.
    """
    drawn = rows.withColumn("_u", seeded_uniform(SEED, "folds", key))
    ranked = sampling.rank_by_draw(drawn, "_u", tiebreak=[key]).withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")).drop("_u", "rank")
    path = work_dir(rows.sparkSession, "folds")
    ranked.write.partitionBy("fold").parquet(path)
    ranked = rows.sparkSession.read.parquet(path)
    parts = []
    for fold in range(folds):
        others, own = ranked.filter(F.col("fold") != fold), ranked.filter(F.col("fold") == fold)
        if others.isEmpty():  # a single row has nothing to learn from but itself
            parts.append(own.withColumn("forecast", F.lit(0.0)))
        elif not own.isEmpty():
            parts.append(models.fit_forest(others, target, categorical, numeric).predict(own, "forecast"))
    return reduce(DataFrame.unionByName, parts or [ranked.withColumn("forecast", F.lit(0.0))])


def fleet_maintenance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every car's days to its next fault with a model that never saw the car.

    A model fitted on all cars is saved for later forecasts.
    """
    cars = fleet_plan.fleet(spark, data_dir).dropDuplicates(["car_id"])
    categorical, numeric = _features(cars.columns)
    found = forecast_by_fold(cars, "car_id", "target_reg", categorical, numeric)
    if not cars.isEmpty():
        models.fit_forest(cars, "target_reg", categorical, numeric).save(work_dir(spark, "fleet_forecast"))
    return found.select("car_id", "fold", "target_reg", F.col("forecast").alias("predicted_days"))
