"""Tests for reports on small synthetic datasets, with hand-computed expected values."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from holdfast.plans import (
    drift,
    evaluation,
    features,
    labels,
    profiling,
    quality,
    runs,
    scoring,
)
from tests.support import append_rows, read_arrow_table, collect_sorted_rows

CUTOFF = datetime(2024, 5, 24)
JUST_BEFORE = datetime(2024, 5, 23, 23, 59, 59)
APRIL = datetime(2024, 4, 1)


def psi_term(baseline_share: float, live_share: float) -> float:
    return (live_share - baseline_share) * math.log(live_share / baseline_share)


# Baseline values 0 to 10 give bin edges 1 to 9: nine bins hold one value each; the last holds two.
EXTREME_BINS_PSI = (
    psi_term(1 / 11, 0.5) + 8 * psi_term(1 / 11, 0.0001) + psi_term(2 / 11, 0.5)
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    customers = [
        (1, "Ann", "A", " Ann@example.com ", date(2021, 3, 9), "UK", True),
        (2, None, "B", "ann@EXAMPLE.com", None, "UK", None),
        (3, "", "C", "ann@example.com\t", None, "", False),
        (4, None, "D", " ", None, None, None),
        (5, None, "E", "", None, "UK", None),
    ]
    orders = [
        (10, 1, CUTOFF, "completed", Decimal(5)),
        (11, 1, None, "completed", None),
        (12, 2, JUST_BEFORE, "completed", None),
        (13, 2, CUTOFF, "Completed", None),
        (14, 3, APRIL, None, None),
        (15, 4, None, "", None),
        (16, 99, CUTOFF, "completed", None),
        (17, None, CUTOFF, "returned", None),
    ]
    items = [
        (100, 10, 1, 2, Decimal("1.50")),
        (101, 11, 2, -1, Decimal("0.25")),
        (102, 10, 77, None, Decimal("9.00")),
        (103, 10, None, 4, None),
        (104, 12, 3, 0, Decimal("3.00")),
        (105, 12, 3, 1, Decimal("3.00")),
        (106, 12, 1, 1, Decimal("1.00")),
        (107, 13, 2, 1, Decimal("1.00")),
        (108, 16, 77, 1, Decimal("1.00")),
        (109, 88, 2, 1, Decimal("1.00")),
    ]
    append_rows(data_dir, "shop_customers", customers)
    append_rows(
        data_dir, "shop_products", [(1, "p", "home"), (2, "q", "Toys"), (3, "r", None)]
    )
    append_rows(data_dir, "shop_orders", orders)
    append_rows(data_dir, "shop_order_items", items)

    predictions = [
        (1, APRIL, 1, 0.9),
        (2, APRIL, 1, 0.7),
        (3, JUST_BEFORE, 1, math.nan),
        (4, JUST_BEFORE, 2, 0.4),
        (5, CUTOFF, 2, 0.7),
        (6, APRIL, 3, 0.39),
        (7, APRIL, 99, 1.0),
        (7, APRIL, 99, 1.0),
        (8, APRIL, None, 1.0),
        (9, APRIL, 4, None),
    ]
    columns = ("log_id", "logged_at", "customer_id", "probability")
    append_rows(
        data_dir, "prediction_log", [dict(zip(columns, row)) for row in predictions]
    )

    history = [(3, 1, math.nan, None), (1, 1, math.nan, None), (4, None, 1.0, "")]
    history += [(2, None, 1.0, None), (5, 2, None, "no date")]
    columns = ("row_id", "customer_id", "avg_order_value", "signup_date")
    return append_rows(
        data_dir, "customer_history", [dict(zip(columns, row)) for row in history]
    )


def test_basket_features_skip_nulls_and_break_ties_by_code_point(spark, shop):
    assert collect_sorted_rows(features.basket_features(spark, shop)) == [
        (1, 4, 5, Decimal("2.75"), 3, "Toys"),
        (2, 3, 2, Decimal("4.00"), 2, "home"),
        *((customer_id, 0, 0, 0, 0, None) for customer_id in (3, 4, 5)),
    ]


def test_churn_by_category_counts_distinct_customers_and_includes_null_category(
    spark, shop
):
    expected = [(None, 1, 1, 1.0), ("Toys", 1, 0, 0.0), ("home", 2, 1, 0.5)]
    assert collect_sorted_rows(labels.churn_by_category(spark, shop)) == expected


def test_label_rules_differ_on_cutoff_and_order_status(spark, shop):
    expected = [(None, 1, 0, 1, 1), ("", 1, 1, 1, 1), ("UK", 3, 0, 1, 2)]
    assert collect_sorted_rows(labels.label_rule_comparison(spark, shop)) == expected


def test_orphan_counts_exclude_null_keys_and_do_not_cascade(spark, shop):
    assert collect_sorted_rows(quality.orphan_references(spark, shop)) == [
        ("prediction_log.customer_id", 10, 1, 2, 1),
        ("shop_order_items.order_id", 10, 0, 1, 1),
        ("shop_order_items.product_id", 10, 1, 2, 1),
        ("shop_orders.customer_id", 8, 1, 1, 1),
    ]


def test_duplicate_check_treats_nans_as_equal_and_empty_string_as_non_null(spark, shop):
    assert collect_sorted_rows(quality.repeated_customer_ids(spark, shop)) == [
        (None, 2, 2, 2),
        (1, 2, 1, 1),
    ]


def test_shared_emails_skip_blanks_and_normalize_case_and_spaces_but_not_tabs(
    spark, shop
):
    assert collect_sorted_rows(quality.shared_emails(spark, shop)) == [
        ("ann@example.com", 2, 1)
    ]


def test_order_statuses_are_grouped_by_exact_value(spark, shop):
    assert collect_sorted_rows(quality.check_order_statuses(spark, shop)) == [
        (None, False, 1, 0),
        ("", False, 1, 1),
        ("Completed", False, 1, 0),
        ("completed", True, 4, 1),
        ("returned", True, 1, 0),
    ]


def test_missing_counts_include_nan_but_not_empty_strings_or_invalid_dates(spark, shop):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(profiling.missing_value_counts(spark, shop))
    }
    assert actual["customer_history", "avg_order_value"] == (3, 0.6, 48)
    assert actual["customer_history", "signup_date"] == (3, 0.6, 48)
    assert actual["shop_customers", "first_name"] == (3, 0.6, 11)
    assert actual["shop_customers", "email"] == (0, 0.0, 11)


def test_customers_are_ranked_by_latest_valid_prediction(spark, shop):
    assert collect_sorted_rows(
        scoring.top_risk_customers(spark, shop, customers=3)
    ) == [
        (1, 2, 0.7, APRIL),
        (2, 3, 0.7, CUTOFF),
        (99, 1, 1.0, APRIL),
    ]


def test_risk_tiers_use_predictions_before_cutoff_and_inclusive_bounds(spark, shop):
    expected = [("low", 1, 0.39, 1, 1.0), ("medium", 2, pytest.approx(0.55), 1, 0.5)]
    assert collect_sorted_rows(evaluation.churn_rate_by_tier(spark, shop)) == expected


def test_experiment_names_are_case_sensitive_and_zero_accuracy_is_valid(
    spark, tmp_path
):
    model_runs = [
        (1, 1, "a", 0.0),
        (2, 1, "a", math.nan),
        (3, 2, "a", None),
        (4, 2, "A", math.nan),
    ]
    columns = ("run_id", "training_id", "experiment", "accuracy")
    data_dir = append_rows(
        tmp_path, "model_runs", [dict(zip(columns, run)) for run in model_runs]
    )
    assert collect_sorted_rows(runs.run_summary(spark, data_dir)) == [
        ("A", 1, 1, 0, None),
        ("a", 3, 2, 1, 0.0),
    ]


def test_probability_equal_to_threshold_is_not_flagged(spark, tmp_path):
    inputs = [{"feature": "total_orders", "center": 0.0, "spread": 1.0, "weight": 1.0}]
    append_rows(
        tmp_path, "model_versions", [(1, "Production", "logistic", inputs, 0.0, [])]
    )
    # The predicted probabilities are 0.5, 0.5, 0.88 and 0.12.
    feature_rows = [
        (1, True, 0.0, 1),
        (2, True, math.nan, 0),
        (3, True, 2.0, 1),
        (4, True, -2.0, 0),
    ]
    metrics_df = evaluation.recall_by_threshold(
        spark, append_rows(tmp_path, "feature_store", feature_rows)
    )
    metrics_by_threshold = {row[0]: row[1:] for row in collect_sorted_rows(metrics_df)}
    assert [metrics_by_threshold[percent] for percent in (10, 45, 50, 90)] == [
        (4, 2, 1.0, 0.5, 0.5),
        (3, 2, 1.0, 2 / 3, 0.75),
        (1, 1, 0.5, 1.0, 0.75),
        (0, 0, 0.0, None, 0.5),
    ]


def test_boundary_values_use_upper_bin_and_empty_bins_use_minimum_share(
    spark, tmp_path
):
    append_rows(
        tmp_path, "feature_store", [{"total_orders": n} for n in [*range(11), math.nan]]
    )
    live_rows = [
        {"total_orders": n, "signup_year": 2020} for n in (-5, 1, 1, 9, None, math.nan)
    ]
    bins = collect_sorted_rows(
        drift.drift_bin_shares(
            spark, append_rows(tmp_path, "prediction_log", live_rows)
        )
    )
    assert [row[:3] for row in bins] == [
        ("total_orders", bin_index, count)
        for bin_index, count in enumerate([1, 2, 0, 0, 0, 0, 0, 0, 0, 1])
    ]
    for bin_index, shares in {
        1: (1 / 11, 0.5),
        2: (1 / 11, 0.0001),
        9: (2 / 11, 0.25),
    }.items():
        assert bins[bin_index][3:] == pytest.approx((*shares, psi_term(*shares)))


def test_score_drift_baseline_skips_versions_without_scores(spark, tmp_path):
    scores = [(1, n / 10) for n in range(11)] + [
        (2, math.nan),
        (2, None),
        (7, 0.0),
        (7, 0.9),
    ]
    predictions = [
        {"model_version": version, "probability": score} for version, score in scores
    ]
    report_df = drift.score_drift_by_version(
        spark, append_rows(tmp_path, "prediction_log", predictions)
    )
    assert collect_sorted_rows(report_df) == [
        (7, 1, 11, 2, pytest.approx(EXTREME_BINS_PSI), True)
    ]


def test_request_drift_uses_log_scale_and_deduplicates_requests(spark, tmp_path):
    def make_request(request_id: int, timestamp: datetime, order_count: int) -> tuple:
        return (
            request_id,
            timestamp,
            f'{{"total_orders": {order_count}, "country_encoded": 1}}',
        )

    append_rows(
        tmp_path, "feature_store", [{"total_orders": math.log1p(n)} for n in range(11)]
    )
    stable_requests = [make_request(n, JUST_BEFORE, n) for n in range(11)]
    drifted_requests = [
        make_request(20, CUTOFF, 0),
        *[make_request(21, CUTOFF, 9)] * 2,
        make_request(22, CUTOFF, -1),
    ]
    data_dir = append_rows(
        tmp_path,
        "prediction_requests",
        [*stable_requests, *drifted_requests, (23, APRIL, "{")],
    )
    assert collect_sorted_rows(drift.request_drift(spark, data_dir)) == [
        (date(2024, 5, 23), 11, 0.0, False),
        (date(2024, 5, 24), 2, pytest.approx(EXTREME_BINS_PSI), True),
    ]


def test_feature_audit_counts_only_orders_strictly_before_prediction(spark, tmp_path):
    append_rows(
        tmp_path,
        "shop_customers",
        [(1, "", "", "", date(2021, 3, 9), "UK", None), (2,)],
    )
    timestamps = [APRIL, JUST_BEFORE, CUTOFF, CUTOFF, None]
    orders = [(n, 1, ts, "completed") for n, ts in enumerate(timestamps)]
    append_rows(tmp_path, "shop_orders", [*orders, (9, 1, APRIL, "pending")])
    predictions = [
        (1, APRIL, 1, 1, 0.0, 0, 2021, 3, False),
        *[(2, CUTOFF, 1, 1, math.log(3), 0, 2020, 3, None)] * 2,
        (3, CUTOFF.replace(microsecond=1), 1, 1, math.log(3), 0, 2021, 3, False),
        (4, CUTOFF, 2, 1, math.nan, 0, 2020, 1, False),
        (5, CUTOFF, 3, 1),
        (6, CUTOFF, None, 1),
    ]
    audit_df = quality.audit_logged_features(
        spark, append_rows(tmp_path, "prediction_log", predictions)
    )
    assert collect_sorted_rows(audit_df) == [
        (1, 1, 0, ""),
        (2, 1, 2, "signup_year,marketing_opt_in"),
        (3, 1, 4, "total_orders"),
        (4, 2, 0, "total_orders,country_encoded"),
    ]


def test_writes_pruned_features_and_scaling_parameters(spark, tmp_path, out_dir):
    feature_rows = [
        (1, True, 0.0, 0, 2020, 5, 0),
        (2, False, 4.0, 0, 2021, 5, 1),
        (3, False, None, 1, 2022, 5, 0),
        (4, True, 4.0, 0, 2023, 5, 0),
    ]
    data_dir = append_rows(tmp_path, "feature_store", feature_rows)
    features.prune_correlated(spark, data_dir, out_dir)
    pruned_table = read_arrow_table(out_dir, "pruned_features")
    assert "signup_year" not in pruned_table.column_names
    assert collect_sorted_rows(pruned_table) == [
        row[:4] + row[5:] for row in feature_rows
    ]

    features.standardize_features(spark, data_dir, out_dir)
    assert collect_sorted_rows(read_arrow_table(out_dir, "feature_scaling")) == [
        ("country_encoded", 0.25, pytest.approx(math.sqrt(3) / 4)),
        ("marketing_opt_in", 0.5, 0.5),
        ("signup_month", 5.0, 1.0),
        ("signup_year", 2021.5, pytest.approx(math.sqrt(1.25))),
        ("total_orders", 2.0, 2.0),
    ]
