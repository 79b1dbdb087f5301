"""Compare every batch job that has an exact result with its DuckDB reference query."""

import pytest

from holdfast.plans import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    order_stats,
    order_stats_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
)
from holdfast.sources.schemas import SCHEMAS
from tests.support import append_rows, assert_matches_sql, copy_tables, recorded_plans

REFERENCE_SQL_BY_JOB = {
    ingest.check_csv_headers: ingest_sql.HEADER_CHECKS,
    ingest.infer_csv_types: ingest_sql.INFERRED_TYPES,
    ingest.read_customer_files: ingest_sql.CUSTOMER_RECORDS,
    ingest.read_product_files: ingest_sql.PRODUCT_RECORDS,
    ingest.load_shop_tables: ingest_sql.LOAD_REPORT,
    ingest.quarantine_bad_lines: ingest_sql.LINE_VERDICTS,
    ingest.export_customers_csv: ingest_sql.EXPORTED_CUSTOMERS,
    labels.churn_labels: labels_sql.CHURN_LABELS,
    labels.lapsed_labels: labels_sql.LAPSED_LABELS,
    labels.label_rule_comparison: labels_sql.LABEL_RULE_COMPARISON,
    labels.churn_by_signup_cohort: labels_sql.CHURN_BY_SIGNUP_COHORT,
    labels.churn_by_category: labels_sql.CHURN_BY_CATEGORY,
    labels.churn_window_sensitivity: labels_sql.CHURN_WINDOW_SENSITIVITY,
    labels.monthly_label_backfill: labels_sql.MONTHLY_LABEL_BACKFILL,
    features.extract_customer_features: features_sql.CUSTOMER_FEATURES,
    features.transform_features: features_sql.TRANSFORMED_FEATURES,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.prepare_training_set: features_sql.TRAINING_SET,
    features.impute_customers: features_sql.IMPUTED_CUSTOMERS,
    features.country_dictionary: features_sql.COUNTRY_DICTIONARY,
    features.forward_churn_examples: features_sql.FORWARD_CHURN_EXAMPLES,
    features.basket_features: features_sql.BASKET_FEATURES,
    features.prune_correlated: features_sql.CORRELATED_FEATURES,
    features.filter_order_outliers: features_sql.ORDERS_WITHIN_FENCES,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES,
    order_stats.merge_order_stats: order_stats_sql.ORDER_STATS,
    quality.validate_features: quality_sql.FEATURE_CHECKS,
    quality.check_primary_keys: quality_sql.PRIMARY_KEY_CHECKS,
    quality.orphan_references: quality_sql.FOREIGN_KEY_CHECKS,
    quality.repeated_customer_ids: quality_sql.REPEATED_CUSTOMER_IDS,
    quality.shared_emails: quality_sql.SHARED_EMAILS,
    quality.check_order_statuses: quality_sql.ORDER_STATUS_COUNTS,
    quality.audit_logged_features: quality_sql.LOGGED_FEATURE_AUDIT,
    profiling.table_shapes: profiling_sql.TABLE_SHAPES,
    profiling.missing_value_counts: profiling_sql.MISSING_VALUE_COUNTS,
    profiling.describe_numeric: profiling_sql.NUMERIC_PROFILE,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.column_modes: profiling_sql.COLUMN_MODES,
    profiling.order_total_quantiles: profiling_sql.ORDER_TOTAL_QUANTILES,
    runs.best_run_per_training: runs_sql.BEST_RUNS,
    runs.run_summary: runs_sql.RUN_SUMMARY,
    runs.promote_best_runs: runs_sql.PROMOTED_REGISTRY,
    scoring.validate_requests: scoring_sql.VALIDATED_REQUESTS,
    scoring.score_requests: scoring_sql.SCORED_REQUESTS,
    scoring.score_all_versions: scoring_sql.SCORES_OF_ALL_VERSIONS,
    scoring.retention_campaign_lists: scoring_sql.CAMPAIGN_LISTS,
    scoring.risk_tiers: scoring_sql.RISK_TIERS,
    scoring.top_risk_customers: scoring_sql.TOP_RISK_CUSTOMERS,
    evaluation.compare_model_versions: evaluation_sql.MODEL_COMPARISON,
    evaluation.recall_by_threshold: evaluation_sql.RECALL_BY_THRESHOLD,
    evaluation.evaluate_logged_predictions: evaluation_sql.LOGGED_PREDICTION_QUALITY,
    evaluation.churn_rate_by_tier: evaluation_sql.CHURN_RATE_BY_TIER,
    drift.drift_check: drift_sql.ORDER_COUNT_DRIFT,
    drift.drift_all_features: drift_sql.FEATURE_DRIFT,
    drift.drift_bin_shares: drift_sql.BIN_SHARES,
    drift.baseline_bins: drift_sql.BASELINE_BINS,
    drift.drift_by_country: drift_sql.COUNTRY_DRIFT,
    drift.score_drift_by_version: drift_sql.SCORE_DRIFT,
    drift.request_drift: drift_sql.REQUEST_DRIFT,
    drift.order_value_drift: drift_sql.ORDER_VALUE_DRIFT,
}

# Jobs that choose between two execution strategies based on the size of an intermediate table.
SIZE_DEPENDENT_JOBS = (
    ingest.quarantine_bad_lines,
    labels.churn_by_category,
    features.prepare_training_set,
    features.basket_features,
    quality.audit_logged_features,
    runs.promote_best_runs,
    evaluation.evaluate_logged_predictions,
    drift.drift_by_country,
    drift.score_drift_by_version,
)

# Jobs that must return rows even for empty input, or that fit statistics or write
# partitions as an intermediate step.
EMPTY_TABLE_SENSITIVE_JOBS = (
    ingest.load_shop_tables,
    ingest.export_customers_csv,
    labels.churn_window_sensitivity,
    labels.monthly_label_backfill,
    features.prepare_training_set,
    features.country_dictionary,
    features.prune_correlated,
    features.standardize_features,
    order_stats.merge_order_stats,
    quality.validate_features,
    quality.orphan_references,
    profiling.missing_value_counts,
    profiling.describe_numeric,
    profiling.correlation_matrix,
    profiling.column_modes,
    profiling.order_total_quantiles,
    runs.promote_best_runs,
    scoring.retention_campaign_lists,
    evaluation.recall_by_threshold,
    drift.drift_all_features,
    drift.baseline_bins,
)


def job_name(job) -> str:
    return job.__name__


@pytest.fixture(scope="module")
def empty(tmp_path_factory, tiny) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS.keys() - {"model_versions"}:
        append_rows(data_dir, table_name, [])
    return copy_tables(tiny, data_dir, "model_versions")


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_matches_sql_and_avoids_unscalable_operators(spark, tiny, job):
    with recorded_plans(spark) as plans:
        assert_matches_sql(job(spark, tiny), REFERENCE_SQL_BY_JOB[job], tiny)
    assert any(tiny in plan for plan in plans)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not any(unscalable_operator in plan for plan in plans)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=job_name)
def test_matches_sql_without_collect_or_broadcast(spark, small, nothing_is_small, job):
    assert_matches_sql(job(spark, small), REFERENCE_SQL_BY_JOB[job], small)


@pytest.mark.parametrize("job", EMPTY_TABLE_SENSITIVE_JOBS, ids=job_name)
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty), REFERENCE_SQL_BY_JOB[job], empty)
