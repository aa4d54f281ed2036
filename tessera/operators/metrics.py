"""Grouped evaluation metrics over prediction tables.

Every metric takes ``by`` columns (run, epoch, batch, ...) and returns one row
per group. Class metrics are computed from the label-by-prediction count
table, which is tiny next to the rows, so only one aggregation touches the
data. AUCs collapse equal scores first and rank through score buckets with
prefix sums, so no window ever spans a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clamped_neg_log, safe_ratio, sigmoid, softplus

AUC_BUCKETS = 1 << 16


def confusion_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (by, label, prediction)."""
    return df.groupBy(*by, F.col(label).alias("label"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_stats(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class: tp, fp, fn and support; classes are labels and predictions seen."""
    by = list(by)
    as_label = conf.groupBy(*by, F.col("label").alias("cls")).agg(
        F.sum("rows").alias("support"), F.sum(F.when(F.col("label") == F.col("predicted"), F.col("rows")).otherwise(0)).alias("tp")
    )
    as_pred = conf.groupBy(*by, F.col("predicted").alias("cls")).agg(F.sum("rows").alias("predicted_rows"))
    joined = as_label.join(as_pred, by + ["cls"], "full_outer").fillna(0, ["support", "tp", "predicted_rows"])
    return joined.select(
        *by,
        "cls",
        F.col("tp").cast("long").alias("tp"),
        (F.col("predicted_rows") - F.col("tp")).cast("long").alias("fp"),
        (F.col("support") - F.col("tp")).cast("long").alias("fn"),
        F.col("support").cast("long").alias("support"),
    )


def _prf(stats: DataFrame) -> DataFrame:
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    s = stats.withColumn("precision", p).withColumn("recall", r)
    return s.withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def accuracy(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, correct and their ratio."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == F.col(pred)).alias("correct")
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def weighted_prf(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 averaged over classes with true-support weights."""
    s = _prf(class_stats(conf, by))
    total = F.sum("support")
    return s.groupBy(*by).agg(
        *[(F.sum(F.col(m) * F.col("support")) / total).alias(m) for m in ("precision", "recall", "f1")]
    )


def classification_report(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    by = list(by)
    s = _prf(class_stats(conf, by))
    per_class = s.select(*by, F.col("cls").cast("string").alias("class_name"), "precision", "recall", "f1", "support")
    total = F.sum("support")
    summary = s.groupBy(*by).agg(
        total.alias("n"),
        (F.sum("tp") / total).alias("acc"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"),
    )
    null = F.lit(None).cast("double")
    rows = F.explode(
        F.array(
            F.struct(F.lit("accuracy").alias("class_name"), null.alias("precision"), null.alias("recall"), F.col("acc").alias("f1")),
            F.struct(F.lit("macro avg").alias("class_name"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1")),
            F.struct(F.lit("weighted avg").alias("class_name"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1")),
        )
    ).alias("r")
    tail = summary.select(*by, "n", rows).select(
        *by, "r.class_name", "r.precision", "r.recall", "r.f1", F.col("n").cast("long").alias("support")
    )
    return per_class.unionByName(tail)


def fbeta(conf: DataFrame, beta: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted F-beta: (1+b²)TP / ((1+b²)TP + b²FN + FP) per class."""
    b2 = beta * beta
    s = class_stats(conf, by)
    f = safe_ratio((1 + b2) * F.col("tp"), (1 + b2) * F.col("tp") + b2 * F.col("fn") + F.col("fp"))
    return s.groupBy(*by).agg((F.sum(f * F.col("support")) / F.sum("support")).alias("fbeta"))


def micro_f1(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """F1 over pooled TP, FP and FN of all classes."""
    s = class_stats(conf, by).groupBy(*by).agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    return s.select(*by, safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("micro_f1"))


def false_discovery_rate(
    df: DataFrame, label: str, pred: str, num_classes: int, batch: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Mean of FP / (TP + FP) over (batch, class) pairs with the class predicted in the batch.

    Classes outside [0, num_classes) are ignored; without predictions the
    rate is 0. ``pairs`` counts the pairs.
    """
    keys = list(by) + ([batch] if batch else [])
    per = (
        df.filter((F.col(pred) >= 0) & (F.col(pred) < num_classes))
        .groupBy(*keys, pred)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(pred)).alias("tp"))
    )
    rate = (F.col("n") - F.col("tp")) / F.col("n")
    return per.groupBy(*by).agg(F.count(F.lit(1)).alias("pairs"), F.coalesce(F.avg(rate), F.lit(0.0)).alias("fdr"))


def fdr_batch_mean(df: DataFrame, label: str, pred: str, num_classes: int, batch: str, by: Sequence[str] = ()) -> DataFrame:
    """Per-batch false discovery rates averaged with batch-size weights."""
    by = list(by)
    per_batch = false_discovery_rate(df, label, pred, num_classes, None, by + [batch])
    sizes = df.groupBy(*by, batch).agg(F.count(F.lit(1)).alias("rows"))
    joined = sizes.join(per_batch, by + [batch], "left").fillna(0.0, ["fdr"])
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("batches"), (F.sum(F.col("fdr") * F.col("rows")) / F.sum("rows")).alias("fdr")
    )


def binary_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn with positives labelled 1."""
    y, p = F.col(label) == 1, F.col(pred) == 1
    return df.groupBy(*by).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn")
    )


def binary_rates(counts: DataFrame) -> DataFrame:
    """Accuracy, recall, specificity and F1 from tp, fp, fn, tn; zero denominators give 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (
        counts.withColumn("accuracy", safe_ratio(tp + tn, tp + fp + fn + tn))
        .withColumn("recall", safe_ratio(tp, tp + fn))
        .withColumn("specificity", safe_ratio(tn, tn + fp))
        .withColumn("f1", safe_ratio(2 * tp, 2 * tp + fp + fn))
    )


def binary_batch_mean(df: DataFrame, label: str, pred: str, batch: str, by: Sequence[str] = ()) -> DataFrame:
    """Binary rates per batch, averaged with batch-size weights, as a training log records them."""
    by = list(by)
    per = binary_rates(binary_counts(df, label, pred, by + [batch])).withColumn(
        "rows", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    )
    w = F.col("rows")
    return per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("batches"),
        *[(F.sum(F.col(m) * w) / F.sum(w)).alias(m) for m in ("accuracy", "recall", "specificity", "f1")],
    )


def _monotone_bucket(score: Column, buckets: int) -> Column:
    """A non-decreasing bucket of any double: atan squeezes the line into (0, 1)."""
    u = F.atan(score) / F.lit(math.pi) + F.lit(0.5)
    return F.least(F.greatest(F.floor(u * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC per group: (pairs ranked right + half the tied pairs) / (P N).

    Equal scores are collapsed with their positive and negative counts. The
    negatives below each score come from prefix sums over score buckets plus
    a window inside the score's bucket only. Null when P or N is 0.
    """
    by = list(by)
    collapsed = df.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    b = collapsed.withColumn("_b", _monotone_bucket(F.col("_s"), buckets))
    per_bucket = b.groupBy(*by, "_b").agg(F.sum("neg").alias("_bneg"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.withColumn("_before", F.coalesce(F.sum("_bneg").over(wb), F.lit(0))).drop("_bneg")
    wi = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = b.join(starts, by + ["_b"]).withColumn(
        "_below", F.col("_before") + F.coalesce(F.sum("neg").over(wi), F.lit(0))
    )
    return _auc_from(ranked, by, F.col("_below"))


def _auc_from(ranked: DataFrame, by, below: Column) -> DataFrame:
    agg = ranked.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_num"),
    )
    den = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *by, "positives", "negatives", F.when(den > 0, F.col("_num") / den).alias("auc")
    )


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), bins: int = 400, accuracy: int = 20000
) -> DataFrame:
    """ROC AUC from per-group quantile bins: pairs inside a bin count as half.

    Bins hold about 1/bins of a group's rows (plus the sketch's rank error
    of 1/accuracy per edge), so the error is at most about
    1 / bins + 2 / accuracy, well within 0.01. Ties share a bin, so they are
    exact. Counts per bin are aggregated map-side; nothing is sorted.
    """
    by = list(by)
    s = F.col(score).cast("double")
    probs = [i / bins for i in range(1, bins)]
    edges = df.groupBy(*by).agg(F.percentile_approx(s, probs, accuracy).alias("_edges"))
    joined = df.select(*by, s.alias("_s"), F.col(label).alias("_y")).join(edges, by) if by else df.select(
        s.alias("_s"), F.col(label).alias("_y")
    ).withColumn("_one", F.lit(1)).join(edges.withColumn("_one", F.lit(1)), "_one")
    binned = joined.withColumn("_b", F.size(F.filter("_edges", lambda e: e < F.col("_s"))))
    counts = binned.groupBy(*by, "_b").agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") != 1).alias("neg")
    )
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return _auc_from(ranked, by, F.col("_below"))


def roc_auc_ovr(
    df: DataFrame, label: str, probs: str, by: Sequence[str] = (), buckets: int = AUC_BUCKETS
) -> DataFrame:
    """Mean one-vs-rest AUC over the group's label classes that have negatives; null for a group with one label."""
    by = list(by)
    long = df.select(*by, label, F.posexplode(probs).alias("cls", "_p")).withColumn(
        "_pos", (F.col(label) == F.col("cls")).cast("int")
    )
    present = df.select(*by, F.col(label).alias("cls")).distinct()
    long = long.join(present, by + ["cls"], "left_semi")
    per_class = roc_auc(long, "_pos", "_p", by + ["cls"], buckets)
    rated = F.when(F.col("negatives") > 0, F.col("auc"))
    classes = F.count(F.when(F.col("negatives") > 0, 1)).cast("int")
    return per_class.groupBy(*by).agg(classes.alias("classes"), F.avg(rated).alias("auc_ovr"))


def cross_entropy(df: DataFrame, label: str, logits: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean of logsumexp(z) - z[label]."""
    from ..functions.columns import logsumexp

    z = F.col(logits)
    loss = logsumexp(z) - F.element_at(z, F.col(label) + 1).cast("double")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"))


def weighted_bce(df: DataFrame, label: str, logit: str, pos_weight: float, by: Sequence[str] = ()) -> DataFrame:
    """mean(w y softplus(-z) + (1 - y) softplus(z)), divided by the row count."""
    z = F.col(logit).cast("double")
    y = F.col(label).cast("double")
    per = F.lit(pos_weight) * y * softplus(-z) + (1 - y) * softplus(z)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(per).alias("loss"))


def adversarial_losses(df: DataFrame, kind: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """loss_d = mean L(D(real)) + mean L(1 - D(fake)); loss_g = mean L(D(fake_g)); L = min(-ln, 100)."""
    s = F.col(score).cast("double")
    k = F.col(kind)
    return df.groupBy(*by).agg(
        (F.avg(F.when(k == "real", clamped_neg_log(s))) + F.avg(F.when(k == "fake", clamped_neg_log(1 - s)))).alias(
            "loss_d"
        ),
        F.avg(F.when(k == "fake_g", clamped_neg_log(s))).alias("loss_g"),
    )


def binary_predictions(logit: Column, cut: float = 0.5) -> tuple[Column, Column]:
    """(probability, prediction) from a logit: 1 only strictly above the cut; NaN gives nulls."""
    prob = sigmoid(logit)
    ok = ~F.isnan(logit.cast("double"))
    return F.when(ok, prob), F.when(ok, (prob > cut).cast("int"))
