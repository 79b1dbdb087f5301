"""Tests for scoring with each model kind, risk tiers, responses and the model registry."""

import json
import math
from datetime import datetime

import pytest

from holdfast.errors import ModelUnavailableError
from holdfast.models import registry
from holdfast.plans import evaluation, evaluation_sql, runs, scoring, scoring_sql
from tests.support import (
    append_rows,
    assert_matches_sql,
    copy_tables,
    read_arrow_table,
    collect_sorted_rows,
)

ORDERS_COEFFICIENT = {
    "feature": "total_orders",
    "center": 1.0,
    "spread": 2.0,
    "weight": -3.0,
}
OPT_IN_COEFFICIENT = {
    "feature": "marketing_opt_in",
    "center": 0.0,
    "spread": 1.0,
    "weight": 0.0,
}
NOON = datetime(2024, 8, 1, 12)


def build_stump(
    tree_no: int, feature: str, left_value: float, right_value: float
) -> list[dict]:
    split = {"feature": feature, "threshold": 0.0, "left_node": 8, "right_node": 3}
    return [
        {"tree_no": tree_no, "node_no": 3, "churn_share": right_value},
        {"tree_no": tree_no, "node_no": 0, **split},
        {"tree_no": tree_no, "node_no": 8, "churn_share": left_value},
    ]


@pytest.fixture
def zoo(tmp_path) -> str:
    """Write three customers and a registry with every model kind but no Production alias."""
    forest_nodes = [
        *build_stump(4, "total_orders", 0.9, 0.2),
        *build_stump(1, "marketing_opt_in", 0.1, 0.5),
    ]
    versions = [
        (1, None, "logistic", [ORDERS_COEFFICIENT], 0.0, []),
        (2, None, "margin", [ORDERS_COEFFICIENT], 0.0, []),
        (3, None, "class_only", [ORDERS_COEFFICIENT], 0.0, []),
        (
            4,
            None,
            "tree",
            [ORDERS_COEFFICIENT],
            0.0,
            build_stump(0, "total_orders", 1.2, 0.5),
        ),
        (
            5,
            "Candidate",
            "forest",
            [OPT_IN_COEFFICIENT, ORDERS_COEFFICIENT],
            0.0,
            forest_nodes,
        ),
        (6, None, "tree", [], 0.0, [{"tree_no": 0, "node_no": 0, "churn_share": 0.25}]),
        (7, None, "network", [ORDERS_COEFFICIENT], 0.0, []),
    ]
    append_rows(tmp_path, "model_versions", versions)
    customers = [(1, False, math.nan, 1), (2, True, 1.0, 0), (3, True, 3.0, 0)]
    return append_rows(tmp_path, "feature_store", customers)


def test_each_model_kind_matches_hand_computed_scores(spark, zoo):
    linear_scores = [
        (1, 1 / (1 + math.exp(-1.5))),
        (0, 0.5),
        (0, 1 / (1 + math.exp(3))),
    ]
    expected = {
        1: linear_scores,
        2: linear_scores,
        3: [(1, 1.0), (0, 0.0), (0, 0.0)],
        4: [(1, 1.0), (1, 1.0), (0, 0.5)],
        5: [(0, 0.5), (1, 0.7), (0, 0.35)],
        6: [(0, 0.25)] * 3,
        7: [(None, None)] * 3,
    }
    scores = collect_sorted_rows(scoring.score_all_versions(spark, zoo))
    assert len(scores) == 21
    for customer_id, version, *prediction in scores:
        assert tuple(prediction) == pytest.approx(expected[version][customer_id - 1])


def test_missing_production_model_fails_scoring_and_leaves_disagreements_null(
    spark, zoo
):
    with pytest.raises(ModelUnavailableError, match="Production"):
        scoring.score_requests(spark, zoo)
    health = runs.model_health(spark, zoo).first()
    assert health.status == "degraded" and "Production" in health.problem
    comparison_df = evaluation.compare_model_versions(spark, zoo)
    assert collect_sorted_rows(
        comparison_df.select("model_version", "disagreements")
    ) == [(version, None) for version in range(1, 7)]
    filtered_df = evaluation.compare_model_versions(spark, zoo, only=[2, 5])
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(comparison_df) if row[0] in (2, 5)
    ]


def test_large_registry_is_scored_in_batches(spark, tiny, monkeypatch):
    monkeypatch.setattr(registry, "TERMS_PER_GROUP", 1)
    assert (
        len(registry.batch_model_versions(registry.registered_versions(spark, tiny)))
        == 6
    )
    scores_df = scoring.score_all_versions(spark, tiny)
    assert_matches_sql(scores_df, scoring_sql.SCORES_OF_ALL_VERSIONS, tiny)
    comparison_df = evaluation.compare_model_versions(spark, tiny)
    assert_matches_sql(comparison_df, evaluation_sql.MODEL_COMPARISON, tiny)


def test_requests_are_scored_by_highest_production_version(
    spark, tiny, tmp_path, out_dir
):
    versions = read_arrow_table(tiny, "model_versions").to_pylist()
    forest = next(version for version in versions if version["model_kind"] == "forest")
    versions.append(forest | {"model_version": 99, "model_alias": "Production"})
    append_rows(tmp_path, "model_versions", versions)
    data_dir = copy_tables(tiny, tmp_path, "prediction_requests")

    assert runs.model_health(spark, data_dir).first()[:2] == ("healthy", 99)
    scored_df = scoring.score_requests(spark, data_dir, out_dir)
    assert_matches_sql(scored_df, scoring_sql.SCORED_REQUESTS, data_dir)
    rejected = read_arrow_table(out_dir, "rejected_requests")
    assert rejected.num_rows == scored_df.where("NOT accepted").count() > 0
    assert all(rejected["errors"].to_pylist())


def test_risk_tiers_and_responses_at_boundary_values(spark, tmp_path):
    expected = {
        -0.5: ("low", "upsell", "0.00%"),
        0.075: ("low", "upsell", "7.50%"),
        0.39999: ("low", "upsell", "40.00%"),
        0.4: ("medium", "outreach", "40.00%"),
        0.7: ("medium", "outreach", "70.00%"),
        0.70001: ("high", "retention_offer", "70.00%"),
        1.5: ("high", "retention_offer", "100.00%"),
    }
    log_rows = [
        {"log_id": n, "churn_risk": n % 2, "probability": probability}
        for n, probability in enumerate([*expected, None, math.nan])
    ]
    data_dir = append_rows(tmp_path, "prediction_log", log_rows * 2)

    tiers = [
        row[3:] for row in collect_sorted_rows(scoring.risk_tiers(spark, data_dir))
    ]
    assert tiers == [outcome[:2] for outcome in expected.values()] + [(None, None)] * 2
    responses = collect_sorted_rows(scoring.format_responses(spark, data_dir))
    assert len(responses) == len(expected)
    for (log_id, response, percent, recommendation), (probability, outcome) in zip(
        responses, expected.items()
    ):
        clamped = min(max(probability, 0), 1)
        assert json.loads(response) == {
            "churn_risk": log_id % 2,
            "probability": clamped,
        }
        assert percent == outcome[2]
        assert recommendation == (
            "retention_campaign" if log_id % 2 else "standard_engagement"
        )


def test_promotion_registers_best_runs_idempotently_and_reassigns_alias(
    spark, tmp_path, out_dir
):
    def build_run(
        run_id: int, training_id: int, accuracy: float | None, hour: int = 12
    ) -> tuple:
        return (
            run_id,
            training_id,
            "nightly",
            "tree",
            NOON.replace(hour=hour),
            [],
            accuracy,
        )

    append_rows(
        tmp_path,
        "model_versions",
        [(4, "Production", "logistic"), (6, "Candidate", "tree")],
    )
    tied_runs = [
        build_run(3, 1, 0.7),
        build_run(2, 1, 0.7),
        build_run(1, 1, 0.7, hour=13),
        build_run(4, 1, math.nan),
    ]
    data_dir = append_rows(
        tmp_path,
        "model_runs",
        [*tied_runs, build_run(5, 2, 0.0), build_run(6, 2, None)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            runs.promote_best_runs(spark, data_dir, out_dir)
        ) == [
            (4, None, None, None),
            (6, "Candidate", None, None),
            (7, "Production", 2, 0.7),
        ]

    append_rows(tmp_path, "model_runs", [build_run(7, 3, 0.1)])
    registry_rows = collect_sorted_rows(
        runs.promote_best_runs(spark, data_dir, out_dir)
    )
    assert registry_rows[2:] == [(7, None, 2, 0.7), (8, "Production", 7, 0.1)]
