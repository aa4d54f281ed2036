"""Properties of splits, batches and metrics against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics, sampling


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(f"k{i}", i % 3 if i % 7 else 0) for i in range(1000)]
    return spark.createDataFrame(rows, "k string, t int")


def test_random_split_exact_disjoint_and_stable(keyed):
    a = sampling.random_split(keyed, ["k"], 0.2, 127, rows_per_bucket=64)
    b = sampling.random_split(keyed.repartition(7), ["k"], 0.2, 127, rows_per_bucket=1_000_000)
    ta = {r["k"] for r in a.filter("split = 'test'").collect()}
    tb = {r["k"] for r in b.filter("split = 'test'").collect()}
    assert len(ta) == 200 and ta == tb
    assert a.count() == 1000 and a.select("k").distinct().count() == 1000


def test_stratified_sample_keeps_shares(keyed):
    out = sampling.stratified_sample(keyed, ["k"], "t", 100, 127, rows_per_bucket=50)
    counts = dict(out.filter("sampled").groupBy("t").count().collect())
    full = dict(keyed.groupBy("t").count().collect())
    assert sum(counts.values()) == 100
    assert counts == sampling.largest_remainder(full, 100)


def test_batches_cover_rows_once(keyed):
    out = sampling.assign_batches(keyed, ["k"], 64, epoch=1, rows_per_bucket=100)
    sizes = sorted(r["count"] for r in out.groupBy("batch_id").count().collect())
    assert sizes == [1000 - 64 * 15] + [64] * 15
    other = sampling.assign_batches(keyed, ["k"], 64, epoch=2)
    same = out.join(other, ["k", "batch_id"]).count()
    assert same < 1000


def test_sample_n(keyed):
    assert sampling.sample_n(keyed, ["k"], 37, rows_per_bucket=10).count() == 37
    assert sampling.sample_n(keyed, ["k"], 5000).count() == 1000


def _auc_brute(y, s):
    pos = [v for v, t in zip(s, y) if t == 1]
    neg = [v for v, t in zip(s, y) if t != 1]
    if not pos or not neg:
        return None
    good = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return good / (len(pos) * len(neg))


def test_auc_matches_brute_force_and_is_rank_invariant(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(0, 1), float(rnd.randint(-30, 30)) / 7) for g in range(3) for _ in range(150)]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    exact = {r["g"]: r["auc"] for r in metrics.roc_auc(df, "y", "s", ["g"], buckets=4).collect()}
    cube = {r["g"]: r["auc"] for r in metrics.roc_auc(df.withColumn("s", F.pow("s", 3) * 100), "y", "s", ["g"]).collect()}
    approx = {r["g"]: r["auc"] for r in metrics.approx_roc_auc(df, "y", "s", ["g"]).collect()}
    for g in range(3):
        want = _auc_brute([r[1] for r in rows if r[0] == g], [r[2] for r in rows if r[0] == g])
        assert exact[g] == pytest.approx(want) and cube[g] == pytest.approx(want)
        assert abs(approx[g] - want) <= 0.01


def test_micro_f1_and_weighted_recall_equal_accuracy(spark):
    rnd = random.Random(5)
    rows = [(r, rnd.randint(0, 4), rnd.randint(0, 5)) for r in range(2) for _ in range(200)]
    df = spark.createDataFrame(rows, "run int, label int, pred int")
    conf = metrics.confusion_counts(df, "label", "pred", ["run"])
    acc = {r["run"]: r["accuracy"] for r in metrics.accuracy(df, "label", "pred", ["run"]).collect()}
    for r in metrics.micro_f1(conf, ["run"]).collect():
        assert r["micro_f1"] == pytest.approx(acc[r["run"]])
    for r in metrics.weighted_prf(conf, ["run"]).collect():
        assert r["recall"] == pytest.approx(acc[r["run"]])
