"""Boosted trees, calibration and forecasts. All rows are made up for the tests but those of the fleet table."""

import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import boosting, models, sampling
from tessera.plans import fleet_model


def test_best_tree_equals_all_splits():
    rng = np.random.default_rng(1)
    groups, bins, stats = boosting.GROUPS, rng.integers(0, 8, (300, 2)), np.abs(rng.normal(size=(300, 4)))
    stats[:, :2] = rng.normal(size=(300, 2)) + (bins[:, :1] > 4)
    sums = np.zeros((groups, groups, 4))
    np.add.at(sums, (bins[:, 0], bins[:, 1]), stats)
    same = list(range(groups))

    def quality(rows):
        total = stats[rows].sum(axis=0)
        return (total[:2] ** 2 / (total[2:] + 3.0)).sum()

    first = max(same, key=lambda c: quality(bins[:, 0] <= c) + quality(bins[:, 0] > c))
    sides = [bins[:, 0] <= first, bins[:, 0] > first]
    second = max(same, key=lambda c: sum(quality(s & t) for s, t in itertools.product(sides, [bins[:, 1] <= c, bins[:, 1] > c])))
    splits, gains, leaves = boosting.grow_tree(sums, [(0, same), (1, same)], 3.0)
    assert [table.index(1) - 1 for _, table in splits] == [first, second]
    assert sum(gains) == pytest.approx(sum(quality(s & t) for s, t in itertools.product(sides, [bins[:, 1] <= second, bins[:, 1] > second])) - quality(slice(None)))
    assert leaves[0] == pytest.approx(stats[sides[0] & (bins[:, 1] <= second)].sum(axis=0))


def _learnable(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        a, b, c = float(rng.normal()), float(rng.normal()), ["p", "q", None][i % 3]
        y = "hi" if a + (0.8 if c == "p" else 0.0) > 0.3 else ("mid" if b > 0 else "lo")
        rows.append((f"r{i}", c, a, b if i % 17 else float("nan"), y, i % 5 == 0))
    return spark.createDataFrame(rows, "id string, cat string, a double, b double, y string, valid boolean")


def test_boosted_trees_learn_wait_and_can_be_loaded(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(boosting, "ROUNDS_PER_TABLE", 4)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 150)
    rows = _learnable(spark)
    params = boosting.BoostingParams(rounds=40, learning_rate=0.3, patience=7)
    model = boosting.fit_boosted_trees(rows, "y", ["mid", "lo", "hi", "never seen"], ["cat"], ["a", "b"], params)
    best = int(np.argmin(model.curve))
    assert len(model.trees) == best and len(model.curve) == min(best + params.patience, params.rounds) + 1
    model.save(spark, str(tmp_path / "model"))
    loaded = boosting.BoostedTrees.load(spark, str(tmp_path / "model"))
    scored = boosting.predict_classes(loaded, rows.filter("valid"), ["id", "y"]).collect()
    assert loaded == model and loaded.classes == ["hi", "lo", "mid", "never seen"]
    assert all(len(r.probabilities) == 4 and sum(r.probabilities) == pytest.approx(1) for r in scored)
    assert all(r.predicted == loaded.classes[int(np.argmax(r.probabilities))] for r in scored)
    assert np.mean([r.predicted == r.y for r in scored]) > 0.85
    # The loss that stopped the training is the one that the kept trees have.
    losses = [-np.log(r.probabilities[loaded.classes.index(r.y)]) for r in scored]
    assert np.mean(losses) == pytest.approx(model.curve[best])
    assert sum(share for _, share in model.importance()) == pytest.approx(100)


def test_calibration_of_made_up_probabilities(spark):
    rows = [("a", [1.0, 0.0]), ("b", [0.72, 0.28]), ("a", [0.78, 0.22])]
    found = fleet_model.calibration(spark.createDataFrame(rows, "y string, probabilities array<double>"), "y", ["a", "b"])
    got = {(r.y, r.bin): (r.rows, round(r.mean_probability, 9), r.observed_share) for r in found.collect()}
    assert got == {("a", 9): (1, 1.0, 1.0), ("a", 7): (2, 0.75, 0.5), ("b", 0): (1, 0.0, 0.0), ("b", 2): (2, 0.25, 0.5)}


def test_fleet_classifier_meets_its_laws(spark, sf001):
    values = {r.metric: r.value for r in fleet_model.fleet_experiment(spark, sf001).collect()}
    assert values["accuracy"] >= 0.45 and values["recall_weighted"] == pytest.approx(values["accuracy"])
    held = -(-spark.read.parquet(f"{sf001}/fleet.parquet").count() // 5)
    bins = fleet_model.fleet_calibration(spark, sf001).collect()
    assert {c: sum(r.rows for r in bins if r.target_class == c) for c in {r.target_class for r in bins}} == dict.fromkeys({r.target_class for r in bins}, held)
    assert sum(r.rows * r.observed_share for r in bins) == pytest.approx(held)
    assert all(r.bin / 10 - 1e-9 <= r.mean_probability <= r.bin / 10 + 0.1 for r in bins)


def test_forecasts_come_from_other_cars(spark, sf001):
    found = fleet_model.fleet_maintenance_forecast(spark, sf001).toPandas()
    sizes = found.groupby("fold").size()
    assert found.car_id.is_unique and len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    error = ((found.target_reg - found.predicted_days) ** 2).sum() / ((found.target_reg - found.target_reg.mean()) ** 2).sum()
    assert 1 - error >= 0.60
    # A row that only memory could forecast: its own target is far from all others.
    rows = [(str(i), "c", float(i % 4), 1000.0 if i == 7 else float(i % 4)) for i in range(40)]
    own = fleet_model.forecast_by_fold(spark.createDataFrame(rows, "id string, c string, x double, y double"), "id", "y", ["c"], ["x"])
    assert own.filter("id = '7'").first().forecast < 10


def test_forest_can_be_loaded(spark, tmp_path):
    rows = _learnable(spark).withColumn("y", F.col("a") * 2)
    forest = models.fit_forest(rows, "y", ["cat"], ["a", "b"], trees=3, depth=3)
    forest.save(str(tmp_path))
    loaded = models.Forest.load(str(tmp_path), ["cat"], ["a", "b"])
    odd = spark.createDataFrame([("new", None, float("nan")), (None, 1.0, 0.0)], "cat string, a double, b double")
    assert [r.prediction for r in loaded.predict(odd).collect()] == [r.prediction for r in forest.predict(odd).collect()]


def test_sums_sent_in_a_round_do_not_grow_with_the_rows(spark, monkeypatch):
    """However many tasks the rows were written in, a pass sends at most one set of sums per core, and trees alone to the driver."""
    seen, grown = [], boosting.grown_trees

    def watched(parts, tasks, choices, l2):
        found = grown(parts, tasks, choices, l2)
        seen.append((parts.rdd.getNumPartitions(), len(json.dumps(found))))
        return found

    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(boosting, "grown_trees", watched)
    boosting.fit_boosted_trees(_learnable(spark), "y", ["lo", "mid", "hi"], ["cat"], ["a", "b"], boosting.BoostingParams(rounds=2))
    assert seen and all(parts <= spark.sparkContext.defaultParallelism and size < 50_000 for parts, size in seen)


def test_trees_are_the_same_when_sums_are_added_in_two_steps(spark, monkeypatch):
    rows, params = _learnable(spark), boosting.BoostingParams(rounds=3)
    once = boosting.fit_boosted_trees(rows, "y", ["lo", "mid", "hi"], ["cat"], ["a", "b"], params)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    twice = boosting.fit_boosted_trees(rows, "y", ["lo", "mid", "hi"], ["cat"], ["a", "b"], params)
    assert [t.splits for t in twice.trees] == [t.splits for t in once.trees]
    assert twice.curve == pytest.approx(once.curve)


def test_tasks_send_few_sums_for_the_same_trees(spark, monkeypatch):
    """A tree grows by some levels a pass, since the sums for all levels at once are thousands of cells."""
    rows, params = _learnable(spark), boosting.BoostingParams(rounds=3)
    sizes, grown = [], boosting.grown_trees

    def watched(parts, *rest):
        sizes.extend(r[0] for r in parts.select(F.size("values")).collect())
        return grown(parts, *rest)

    monkeypatch.setattr(boosting, "grown_trees", watched)
    model = boosting.fit_boosted_trees(rows, "y", ["lo", "mid", "hi"], ["cat"], ["a", "b"], params)
    assert sizes and max(sizes) <= 2 + 2 * 3 * 256
    monkeypatch.setattr(boosting, "LEVELS_PER_PASS", params.depth)
    at_once = boosting.fit_boosted_trees(rows, "y", ["lo", "mid", "hi"], ["cat"], ["a", "b"], params)
    assert [t.splits for t in model.trees] == [t.splits for t in at_once.trees] and all(len(t.splits) == params.depth for t in model.trees)
    assert model.curve == pytest.approx(at_once.curve) and model.gains == pytest.approx(at_once.gains)


def test_a_split_leaves_the_rows_where_they_are(spark):
    """The small table of buckets goes to the rows, even if Spark would not broadcast a table by itself."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        split = sampling.random_split(spark.range(100), ["id"])
        assert "BuildRight" in split._jdf.queryExecution().executedPlan().toString()
        assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 80, "test": 20}
    finally:
        spark.conf.set(name, before)


def test_a_split_moves_only_the_rows_near_the_cut(spark):
    """Rows that are clearly on one side keep their partition; the others come after those, from the sort."""
    rows = spark.range(0, 200_000, 1, 4)
    split = sampling.random_split(rows, ["id"]).withColumn("moved", F.spark_partition_id() >= 4)
    counts = {(r["split"], r["moved"]): r["count"] for r in split.groupBy("split", "moved").count().collect()}
    assert counts["train", False] + counts["train", True] == 160_000 and sum(counts.values()) == 200_000
    assert 0 < counts["train", True] + counts["test", True] < 25_000


def test_training_rows_are_split_once(spark, sf001, monkeypatch):
    """Fitting reads them many times, so they come from a written table and not from a shuffle."""

    class Fitting(Exception):
        pass

    def fit(rows, *_):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "/training" in rows.inputFiles()[0] and "Exchange" not in plan and "Join" not in plan
        raise Fitting

    monkeypatch.setattr(boosting, "fit_boosted_trees", fit)
    with pytest.raises(Fitting):
        fleet_model.run_fleet_experiment(spark, sf001)
