"""Each query that has reference SQL gives the same rows as DuckDB at scale 0.01."""

import pytest

from tessera.plans import evaluation, fleet, scan, sign, streams, training_log

from .sql_compare import assert_same, duck

CASES = [
    (scan, "clean_id_lists"),
    (scan, "scan_file_keys"),
    (scan, "list_scan_images"),
    (scan, "meta_with_files"),
    (scan, "first_meta_per_image"),
    (scan, "distinct_finding_labels"),
    (scan, "scan_meta_quality_report"),
    (scan, "build_scan_manifest"),
    (scan, "first_scan_per_class"),
    (scan, "patient_leak_check"),
    (evaluation, "predicted_classes"),
    (evaluation, "class_probabilities"),
    (evaluation, "binary_predictions"),
    (evaluation, "confusion_counts_by_run"),
    (evaluation, "accuracy_by_run"),
    (evaluation, "weighted_prf_by_run"),
    (evaluation, "classification_report_by_run"),
    (evaluation, "fbeta_by_run"),
    (evaluation, "micro_f1_by_run"),
    (evaluation, "false_discovery_rate_by_run"),
    (evaluation, "fdr_batch_mean_by_run"),
    (evaluation, "cross_entropy_by_run"),
    (evaluation, "binary_metrics_by_run"),
    (evaluation, "binary_metrics_batch_mean_by_run"),
    (evaluation, "roc_auc_by_run"),
    (evaluation, "weighted_bce_by_run"),
    (evaluation, "adversarial_losses_by_epoch"),
    (training_log, "metric_log_long"),
    (training_log, "learning_curves"),
    (training_log, "best_epoch_by_run"),
    (training_log, "epoch_rollup"),
    (training_log, "publish_run_tables"),
    (training_log, "run_tag_counts"),
    (training_log, "fleet_eval_history"),
    (fleet, "fleet_target_distribution"),
    (fleet, "count_target_classes"),
    (fleet, "fleet_histograms"),
    (fleet, "fleet_box_stats"),
    (fleet, "stringify_fleet_categories"),
    (fleet, "dedupe_fleet_rows"),
    (sign, "sign_class_counts"),
    (sign, "pack_sign_images"),
    (sign, "normalize_sign_images"),
    (sign, "flip_sign_images"),
    (sign, "rotate_sign_images"),
    (sign, "validate_sign_pixels"),
    (fleet, "fleet_missing_counts"),
    (streams, "ingest_batch_log"),
    (streams, "stream_epoch_rollup"),
    (training_log, "run_status_summary"),
    (training_log, "batch_log_late_arrivals"),
    (evaluation, "sign_confusion_pairs"),
    (training_log, "scan_run_report"),
    (training_log, "sign_run_report"),
    (training_log, "compare_hyperparameters"),
    (evaluation, "scan_subgroup_metrics"),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, sf001, con, module, name):
    query = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(query(spark, sf001), con, sql)


@pytest.mark.parametrize("module,name", CASES[:12], ids=[n for _, n in CASES[:12]])
def test_odd_tables(spark, data_root, module, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    query = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(query(spark, odd), duck(odd), sql)
