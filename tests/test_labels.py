"""Boundary tests for the churn labelling rules, with hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from holdfast.plans import evaluation, features, labels, labels_sql
from tests.support import (
    append_rows,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
)

CUTOFF = datetime(2024, 5, 24)
SECOND = timedelta(seconds=1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    customers = [{"customer_id": customer_id} for customer_id in range(1, 8)]
    append_rows(data_dir, "shop_customers", customers)
    append_rows(
        data_dir,
        "shop_customers",
        [{"customer_id": 8, "signup_date": date(2024, 7, 1)}],
    )
    orders = [
        (2, None, "completed", None),
        (3, CUTOFF, "completed", Decimal("10.00")),
        (4, CUTOFF - SECOND, "completed", Decimal("-0.01")),
        (5, datetime(2024, 8, 1), "cancelled", Decimal("5.00")),
        (6, datetime(2024, 8, 25), "completed", Decimal("1.00")),
        (6, datetime(2024, 3, 1), "completed", Decimal("0.00")),
        (6, datetime(2022, 1, 1), "completed", Decimal("0.00")),
        (7, datetime(2024, 8, 1), "Completed", Decimal("5.00")),
        (8, datetime(2024, 5, 3), "completed", None),
        (99, datetime(2024, 8, 1), "completed", Decimal("5.00")),
        (None, datetime(2024, 8, 1), "completed", Decimal("5.00")),
    ]
    return append_rows(
        data_dir, "shop_orders", [(n, *order) for n, order in enumerate(orders)]
    )


def flags(labels_df) -> list[int]:
    return [
        churned
        for _, churned in collect_sorted_rows(
            labels_df.select("customer_id", "churned")
        )
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_label_rules_differ_for_customers_without_dated_orders(
    spark, shop, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    assert flags(labels.churn_labels(spark, shop)) == [1, 1, 0, 1, 0, 0, 0, 1]
    assert flags(labels.lapsed_labels(spark, shop)) == [0, 0, 0, 1, 0, 0, 0, 1]


def test_as_of_date_and_churn_window_are_configurable(spark, shop):
    labels_df = labels.lapsed_labels(spark, shop, as_of=date(2024, 9, 1), days=30)
    assert flags(labels_df) == [0, 0, 1, 1, 1, 0, 1, 1]


def test_feature_extract_counts_only_completed_orders(spark, shop, tmp_path):
    features_df = features.extract_customer_features(spark, shop, str(tmp_path))
    assert collect_sorted_rows(
        features_df.drop("country", "signup_date", "marketing_opt_in")
    ) == [
        (1, 0, 0.0, 0, 1),
        (2, 1, 0.0, 0, 1),
        (3, 1, 10.0, 90, 0),
        (4, 1, -0.01, 91, 1),
        (5, 0, 0.0, 0, 1),
        (6, 3, 1 / 3, -3, 0),
        (7, 0, 0.0, 0, 1),
        (8, 1, 0.0, 111, 1),
    ]
    files = (tmp_path / "customer_features.csv").glob("*.csv")
    lines = {line for file in files for line in file.read_text().splitlines()}
    assert {",".join(features_df.columns), "3,,,,1,10.0,90,0"} <= lines


def test_forward_examples_do_not_leak_label_window_into_features(spark, shop):
    assert collect_sorted_rows(features.forward_churn_examples(spark, shop)) == [
        (4, -1, 1, -0.01, 1, 1),
        (6, -1, 2, 0.0, 84, 1),
        (8, -1, 1, 0.0, 21, 1),
    ]


def test_backfill_rerun_overwrites_only_target_partition(
    spark, shop, tmp_path, out_dir
):
    backfill_df = labels.monthly_label_backfill(spark, shop, out_dir)
    assert_matches_sql(backfill_df, labels_sql.MONTHLY_LABEL_BACKFILL, shop)
    june = date(2024, 6, 1)
    unchanged_rows = [row for row in collect_sorted_rows(backfill_df) if row[0] != june]

    append_rows(tmp_path, "shop_customers", [{"customer_id": 1}])
    updated_dir = append_rows(
        tmp_path, "shop_orders", [(1, 1, datetime(2024, 5, 30), "completed")]
    )
    labels.monthly_label_backfill(spark, updated_dir, out_dir, first=june, last=june)
    snapshots_df = spark.read.parquet(f"{out_dir}/label_snapshots.parquet").select(
        backfill_df.columns
    )
    assert collect_sorted_rows(snapshots_df) == sorted(
        [*unchanged_rows, (june, 1, 1, 2, 0)]
    )


def test_retention_requires_order_within_90_days_after_prediction(spark, tmp_path):
    horizon = timedelta(days=90)
    retained_by_delay = {-SECOND: False, 0 * SECOND: False, SECOND: True, horizon: True}
    retained_by_delay[horizon + SECOND] = False
    prediction_times = [
        datetime(2023, 1, 1) + timedelta(hours=36 * step) for step in range(64)
    ]
    cases = list(
        enumerate((ts, delay) for ts in prediction_times for delay in retained_by_delay)
    )

    append_rows(tmp_path, "shop_customers", [(n,) for n, _ in cases])
    append_rows(
        tmp_path,
        "shop_orders",
        [(n, n, ts + delay, "completed") for n, (ts, delay) in cases],
    )
    predictions = [
        {
            "log_id": n,
            "logged_at": ts,
            "customer_id": n,
            "model_version": n,
            "churn_risk": 0,
        }
        for n, (ts, _) in cases
    ]
    data_dir = append_rows(tmp_path, "prediction_log", predictions * 2)
    metrics_df = evaluation.evaluate_logged_predictions(spark, data_dir)
    expected = [(n, int(retained_by_delay[delay])) for n, (_, delay) in cases]
    assert (
        collect_sorted_rows(metrics_df.select("model_version", "true_negatives"))
        == expected
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_physical_plan(labels.churn_by_signup_cohort(spark, tiny))
    assert "EqualTo(status,completed)" in plan
    assert "struct<customer_id:bigint,order_date:timestamp_ntz,status:string>" in plan
    assert "email" not in plan
