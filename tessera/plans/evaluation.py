"""Evaluation jobs over validation outputs and critic scores.

``val_outputs`` holds a run's validation logits at its last epoch: 25 logits
per row for the sign classifier, one logit per row for the scan classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import any_nan, argmax, sigmoid, softmax
from ..operators import metrics
from ..session import read_table

SIGN_CLASSES = 25
# Positive-class weight of the scan training loss (train negatives / positives).
SCAN_POS_WEIGHT = 1.329787


def sign_outputs(spark: SparkSession, data_dir: str, drop_nan: bool = True) -> DataFrame:
    """Sign rows (25 logits) with the predicted class; NaN rows left out by default."""
    v = read_table(spark, data_dir, "val_outputs").filter(F.size("logits") == SIGN_CLASSES)
    if drop_nan:
        v = v.filter(~any_nan(F.col("logits")))
    return v.withColumn("predicted", argmax(F.col("logits")))


def scan_outputs(spark: SparkSession, data_dir: str, drop_nan: bool = True) -> DataFrame:
    """Scan rows (one logit) with z, probability and prediction at 0.5."""
    v = read_table(spark, data_dir, "val_outputs").filter(F.size("logits") == 1)
    v = v.withColumn("z", F.col("logits")[0].cast("double"))
    if drop_nan:
        v = v.filter(~F.isnan("z"))
    prob, pred = metrics.binary_predictions(F.col("z"))
    return v.withColumn("probability", prob).withColumn("prediction", pred)


_SIGN_ROWS = """(SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS predicted FROM val_outputs
  WHERE len(logits) = 25 AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x))))"""
_SCAN_ROWS = """(SELECT *, CAST(logits[1] AS DOUBLE) AS z,
  CASE WHEN 1 / (1 + exp(-CAST(logits[1] AS DOUBLE))) > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM val_outputs WHERE len(logits) = 1 AND NOT isnan(logits[1]))"""


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the first largest logit per sign row; null when a logit is NaN."""
    v = sign_outputs(spark, data_dir, drop_nan=False)
    return v.select(
        "run_id", "batch_idx", "sample_key", "label", F.when(~any_nan(F.col("logits")), F.col("predicted")).alias("predicted")
    )


PREDICTED_CLASSES_SQL = """
SELECT run_id, batch_idx, sample_key, label,
  CASE WHEN list_bool_or(list_transform(logits, lambda x: isnan(x))) THEN NULL
       ELSE CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS predicted
FROM val_outputs WHERE len(logits) = 25
"""


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax probabilities per sign row; null when a logit is NaN."""
    v = sign_outputs(spark, data_dir, drop_nan=False)
    return v.select(
        "run_id", "batch_idx", "sample_key", F.when(~any_nan(F.col("logits")), softmax(F.col("logits"))).alias("probabilities")
    )


CLASS_PROBABILITIES_SQL = """
SELECT run_id, batch_idx, sample_key,
  CASE WHEN list_bool_or(list_transform(logits, lambda x: isnan(x))) THEN NULL ELSE
  list_transform(logits, lambda x: exp(CAST(x AS DOUBLE) - list_max(logits)) /
    list_sum(list_transform(logits, lambda y: exp(CAST(y AS DOUBLE) - list_max(logits))))) END AS probabilities
FROM val_outputs WHERE len(logits) = 25
"""


def binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and 0/1 prediction per scan row; both null for a NaN logit."""
    v = scan_outputs(spark, data_dir, drop_nan=False)
    return v.select("run_id", "batch_idx", "sample_key", "probability", "prediction")


BINARY_PREDICTIONS_SQL = """
SELECT run_id, batch_idx, sample_key,
  CASE WHEN isnan(logits[1]) THEN NULL ELSE 1 / (1 + exp(-CAST(logits[1] AS DOUBLE))) END AS probability,
  CASE WHEN isnan(logits[1]) THEN NULL WHEN 1 / (1 + exp(-CAST(logits[1] AS DOUBLE))) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM val_outputs WHERE len(logits) = 1
"""


def _conf(spark, data_dir):
    return metrics.confusion_counts(sign_outputs(spark, data_dir), "label", "predicted", ["run_id"])


def confusion_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-by-prediction counts per sign run."""
    return _conf(spark, data_dir)


CONFUSION_COUNTS_BY_RUN_SQL = f"SELECT run_id, label, predicted, count(*) AS rows FROM {_SIGN_ROWS} GROUP BY ALL"


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct sign rows per run."""
    return metrics.accuracy(sign_outputs(spark, data_dir), "label", "predicted", ["run_id"])


ACCURACY_BY_RUN_SQL = f"""SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE label = predicted) AS correct,
  count(*) FILTER (WHERE label = predicted) / count(*) AS accuracy FROM {_SIGN_ROWS} GROUP BY run_id"""

_CLASS_STATS = f"""
WITH conf AS (SELECT run_id, label, predicted, count(*) AS n FROM {_SIGN_ROWS} GROUP BY ALL),
cls AS (SELECT run_id, label AS c FROM conf UNION SELECT run_id, predicted FROM conf),
st AS (SELECT cls.run_id, cls.c,
  coalesce((SELECT sum(n) FROM conf WHERE conf.run_id = cls.run_id AND label = c AND predicted = c), 0) AS tp,
  coalesce((SELECT sum(n) FROM conf WHERE conf.run_id = cls.run_id AND predicted = c AND label <> c), 0) AS fp,
  coalesce((SELECT sum(n) FROM conf WHERE conf.run_id = cls.run_id AND label = c AND predicted <> c), 0) AS fn,
  CAST(coalesce((SELECT sum(n) FROM conf WHERE conf.run_id = cls.run_id AND label = c), 0) AS BIGINT) AS support
  FROM cls),
prf AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r FROM st),
prf2 AS (SELECT *, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f FROM prf)
"""


def weighted_prf_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per sign run."""
    return metrics.weighted_prf(_conf(spark, data_dir), ["run_id"])


WEIGHTED_PRF_BY_RUN_SQL = _CLASS_STATS + """
SELECT run_id, sum(p * support) / sum(support) AS precision, sum(r * support) / sum(support) AS recall,
  sum(f * support) / sum(support) AS f1 FROM prf2 GROUP BY run_id"""


def classification_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    return metrics.classification_report(_conf(spark, data_dir), ["run_id"])


CLASSIFICATION_REPORT_BY_RUN_SQL = _CLASS_STATS + """
SELECT run_id, CAST(c AS VARCHAR) AS class_name, p AS precision, r AS recall, f AS f1, support FROM prf2
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM prf2 GROUP BY run_id
UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM prf2 GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
  sum(f * support) / sum(support), sum(support) FROM prf2 GROUP BY run_id"""


def fbeta_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F-beta with beta 0.5 per sign run."""
    return metrics.fbeta(_conf(spark, data_dir), 0.5, ["run_id"])


FBETA_BY_RUN_SQL = _CLASS_STATS + """
SELECT run_id, sum(CASE WHEN 1.25 * tp + 0.25 * fn + fp = 0 THEN 0 ELSE 1.25 * tp / (1.25 * tp + 0.25 * fn + fp) END * support)
  / sum(support) AS fbeta FROM prf2 GROUP BY run_id"""


def micro_f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro F1 over pooled counts per sign run and epoch."""
    conf = metrics.confusion_counts(sign_outputs(spark, data_dir), "label", "predicted", ["run_id", "epoch"])
    return metrics.micro_f1(conf, ["run_id", "epoch"])


MICRO_F1_BY_RUN_SQL = f"""SELECT run_id, epoch,
  CASE WHEN count(*) = 0 THEN 0 ELSE 2 * count(*) FILTER (WHERE label = predicted) /
  (2 * count(*) FILTER (WHERE label = predicted) + 2 * count(*) FILTER (WHERE label <> predicted)) END AS micro_f1
  FROM {_SIGN_ROWS} GROUP BY run_id, epoch"""


def false_discovery_rate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean FP / (TP + FP) over (batch, predicted class) pairs per sign run."""
    return metrics.false_discovery_rate(sign_outputs(spark, data_dir), "label", "predicted", SIGN_CLASSES, "batch_idx", ["run_id"])


FALSE_DISCOVERY_RATE_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS pairs, coalesce(avg((n - tp) / n), 0) AS fdr FROM (
  SELECT run_id, batch_idx, predicted, count(*) AS n, count(*) FILTER (WHERE label = predicted) AS tp
  FROM {_SIGN_ROWS} WHERE predicted BETWEEN 0 AND 24 GROUP BY ALL) GROUP BY run_id"""


def fdr_batch_mean_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch false discovery rates averaged with batch-size weights per sign run."""
    return metrics.fdr_batch_mean(sign_outputs(spark, data_dir), "label", "predicted", SIGN_CLASSES, "batch_idx", ["run_id"])


FDR_BATCH_MEAN_BY_RUN_SQL = f"""
WITH pc AS (SELECT run_id, batch_idx, predicted, count(*) AS n, count(*) FILTER (WHERE label = predicted) AS tp
  FROM {_SIGN_ROWS} GROUP BY ALL),
b AS (SELECT run_id, batch_idx, avg((n - tp) / n) AS v, sum(n) AS rows FROM pc GROUP BY ALL)
SELECT run_id, count(*) AS batches, sum(v * rows) / sum(rows) AS fdr FROM b GROUP BY run_id"""


def roc_auc_ovr_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean one-vs-rest AUC of softmax probabilities per sign run."""
    v = sign_outputs(spark, data_dir).withColumn("probs", softmax(F.col("logits")))
    return metrics.roc_auc_ovr(v, "label", "probs", ["run_id"])


def cross_entropy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean multiclass cross-entropy per sign run."""
    return metrics.cross_entropy(sign_outputs(spark, data_dir), "label", "logits", ["run_id"])


CROSS_ENTROPY_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS rows, avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(CAST(x AS DOUBLE) - list_max(logits)))))
  - CAST(logits[label + 1] AS DOUBLE)) AS loss FROM {_SIGN_ROWS} GROUP BY run_id"""


def binary_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled accuracy, recall, specificity and F1 per scan run."""
    v = scan_outputs(spark, data_dir)
    return metrics.binary_rates(metrics.binary_counts(v, "label", "prediction", ["run_id"]))


_BIN_COUNTS = f"""count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn, count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn"""
_BIN_RATES = """CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS specificity,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1"""

BINARY_METRICS_BY_RUN_SQL = f"SELECT *, {_BIN_RATES} FROM (SELECT run_id, {_BIN_COUNTS} FROM {_SCAN_ROWS} GROUP BY run_id)"


def binary_metrics_batch_mean_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch binary rates averaged with batch-size weights per scan run."""
    return metrics.binary_batch_mean(scan_outputs(spark, data_dir), "label", "prediction", "batch_idx", ["run_id"])


BINARY_METRICS_BATCH_MEAN_BY_RUN_SQL = f"""
WITH b AS (SELECT *, tp + fp + fn + tn AS n, {_BIN_RATES} FROM (SELECT run_id, batch_idx, {_BIN_COUNTS} FROM {_SCAN_ROWS} GROUP BY ALL))
SELECT run_id, count(*) AS batches, sum(accuracy * n) / sum(n) AS accuracy, sum(recall * n) / sum(n) AS recall,
  sum(specificity * n) / sum(n) AS specificity, sum(f1 * n) / sum(n) AS f1 FROM b GROUP BY run_id"""


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the logit per scan run."""
    return metrics.roc_auc(scan_outputs(spark, data_dir), "label", "z", ["run_id"])


ROC_AUC_BY_RUN_SQL = f"""
WITH s AS (SELECT run_id, z, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM {_SCAN_ROWS} GROUP BY ALL),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY z ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY run_id"""


def approx_roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per scan run from quantile bins (error under 0.01)."""
    return metrics.approx_roc_auc(scan_outputs(spark, data_dir), "label", "z", ["run_id"])


def weighted_bce_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted binary log loss per scan run."""
    return metrics.weighted_bce(scan_outputs(spark, data_dir), "label", "z", SCAN_POS_WEIGHT, ["run_id"])


WEIGHTED_BCE_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS rows, avg(1.329787 * label * (greatest(-z, 0) + ln(1 + exp(-abs(z))))
  + (1 - label) * (greatest(z, 0) + ln(1 + exp(-abs(z))))) AS loss FROM {_SCAN_ROWS} GROUP BY run_id"""


def adversarial_losses_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discriminator and generator losses per GAN run and epoch."""
    return metrics.adversarial_losses(read_table(spark, data_dir, "critic_scores"), "kind", "score", ["run_id", "epoch"])


ADVERSARIAL_LOSSES_BY_EPOCH_SQL = """
SELECT run_id, epoch,
  avg(CASE WHEN score <= 0 THEN 100 ELSE least(-ln(score), 100) END) FILTER (WHERE kind = 'real')
  + avg(CASE WHEN 1 - CAST(score AS DOUBLE) <= 0 THEN 100 ELSE least(-ln(1 - CAST(score AS DOUBLE)), 100) END) FILTER (WHERE kind = 'fake') AS loss_d,
  avg(CASE WHEN score <= 0 THEN 100 ELSE least(-ln(score), 100) END) FILTER (WHERE kind = 'fake_g') AS loss_g
FROM (SELECT run_id, epoch, kind, CAST(score AS DOUBLE) AS score FROM critic_scores) GROUP BY run_id, epoch"""


def sign_confusion_pairs(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per sign run, the most frequent wrong (label, predicted) pairs with their share of the label's rows."""
    from pyspark.sql import Window

    conf = _conf(spark, data_dir)
    support = conf.groupBy("run_id", "label").agg(F.sum("rows").alias("label_rows"))
    wrong = conf.filter(F.col("label") != F.col("predicted")).join(support, ["run_id", "label"])
    w = Window.partitionBy("run_id").orderBy(F.col("rows").desc(), "label", "predicted")
    return (
        wrong.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("run_id", "rank", "label", "predicted", "rows", (F.col("rows") / F.col("label_rows")).alias("share"))
    )


SIGN_CONFUSION_PAIRS_SQL = f"""
WITH conf AS (SELECT run_id, label, predicted, count(*) AS rows FROM {_SIGN_ROWS} GROUP BY ALL),
sup AS (SELECT run_id, label, sum(rows) AS label_rows FROM conf GROUP BY ALL)
SELECT run_id, rank, label, predicted, rows, share FROM (
  SELECT c.run_id, CAST(row_number() OVER (PARTITION BY c.run_id ORDER BY rows DESC, c.label, predicted) AS INTEGER) AS rank,
    c.label, predicted, rows, rows / label_rows AS share
  FROM conf c JOIN sup USING (run_id, label) WHERE c.label <> predicted) WHERE rank <= 5"""


def suspect_labels(outputs: DataFrame, meta: DataFrame, least_runs: int = 3) -> DataFrame:
    """Samples whose label most training runs contradict.

    A run votes once per sample and label, by the mean probability of its repeats, so
    padded batches add no weight. Only single logits that are numbers count.
    """
    z = F.get("logits", F.lit(0))
    usable = outputs.filter((F.size("logits") == 1) & z.isNotNull() & ~F.isnan(z))
    votes = usable.groupBy("sample_key", "label", "run_id").agg(F.avg(sigmoid(z)).alias("p"))
    differs = (F.col("p") > 0.5).cast("int") != F.col("label")
    judged = votes.groupBy("sample_key", "label").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(differs).alias("against"), F.avg("p").alias("mean_probability")
    )
    first = meta.groupBy("image_index").agg(F.min(F.struct("row_no", "finding_labels")).alias("first"))
    found = judged.filter((F.col("runs") >= least_runs) & (2 * F.col("against") > F.col("runs")))
    named = found.join(first, F.col("sample_key") == F.col("image_index"), "left")
    return named.select("sample_key", "label", "runs", "against", "mean_probability", F.col("first.finding_labels").alias("finding_labels"))


def find_suspect_scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans whose label most runs contradict, with their findings, for a second look."""
    return suspect_labels(read_table(spark, data_dir, "val_outputs"), read_table(spark, data_dir, "scan_meta"))


def subgroup_metrics(outputs: DataFrame, meta: DataFrame) -> DataFrame:
    """Recall, specificity and AUC of single-logit outputs per run, by the patients' sex and by view position.

    Samples without metadata are in the group 'unknown'. A share of no samples is null.
    """
    z = F.get("logits", F.lit(0))
    usable = outputs.filter((F.size("logits") == 1) & z.isNotNull() & ~F.isnan(z)).select("run_id", "sample_key", "label", z.cast("double").alias("z"))
    first = meta.groupBy("image_index").agg(F.min(F.struct("row_no", "patient_sex", "view_position")).alias("first"))
    named = usable.join(first, F.col("sample_key") == F.col("image_index"), "left")

    def group(attribute: str, column: str):
        value = F.when(F.col("first").isNull(), F.lit("unknown")).otherwise(F.col(f"first.{column}"))
        return F.struct("run_id", F.lit(attribute).alias("attribute"), value.alias("group_value"))

    # A struct keeps groups whose value is null together in joins.
    samples = named.select("label", "z", F.explode(F.array(group("sex", "patient_sex"), group("view", "view_position"))).alias("group"))
    hit = sigmoid(F.col("z")) > 0.5
    rates = samples.groupBy("group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(F.when(F.col("label") == 1, hit.cast("int"))).alias("recall"),
        F.avg(F.when(F.col("label") == 0, (~hit).cast("int"))).alias("specificity"),
    )
    auc = metrics.roc_auc(samples, "label", "z", ["group"]).select("group", "auc")
    return rates.join(auc, "group").select("group.*", "rows", "positives", "recall", "specificity", "auc")


def scan_subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each scan run's classifier works equally well for both sexes and both view positions."""
    return subgroup_metrics(read_table(spark, data_dir, "val_outputs"), read_table(spark, data_dir, "scan_meta"))


SCAN_SUBGROUP_METRICS_SQL = """
WITH m AS (SELECT DISTINCT ON (image_index) * FROM scan_meta ORDER BY image_index, row_no),
s AS (SELECT run_id, label, CAST(logits[1] AS DOUBLE) AS z, m.image_index IS NULL AS lost, patient_sex, view_position
  FROM val_outputs LEFT JOIN m ON image_index = sample_key WHERE len(logits) = 1 AND NOT isnan(logits[1])),
g AS (SELECT run_id, 'sex' AS attribute, CASE WHEN lost THEN 'unknown' ELSE patient_sex END AS group_value, label, z FROM s
  UNION ALL SELECT run_id, 'view', CASE WHEN lost THEN 'unknown' ELSE view_position END, label, z FROM s),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, attribute, group_value, z) - 1) / 2 AS place
  FROM g WINDOW w AS (PARTITION BY run_id, attribute, group_value ORDER BY z))
SELECT run_id, attribute, group_value, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
  avg(CAST(z > 0 AS INTEGER)) FILTER (WHERE label = 1) AS recall, avg(CAST(z <= 0 AS INTEGER)) FILTER (WHERE label = 0) AS specificity,
  (sum(place) FILTER (WHERE label = 1) - positives * (positives + 1) / 2) / nullif(positives * (rows - positives), 0) AS auc
FROM r GROUP BY run_id, attribute, group_value"""
