"""Test models against reference solutions and held-out data, and test the publishing jobs."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import TrainingError
from holdfast.models.model import ChurnModel, ModelInput, load_model, persist_model
from holdfast.models.registry import load_production_model
from holdfast.models.scaling import fit_scaling, standardize
from holdfast.models.scoring import score_batch, tree_probability
from holdfast.models.selection import Run, Trial, best_model, best_trial
from holdfast.models.training import Examples, fit_forest, fit_tree, prepare_examples
from holdfast.plans import (
    drift,
    evaluation,
    features,
    features_sql,
    runs,
    scoring,
    training,
)
from holdfast.settings import MODEL_FEATURES
from holdfast.sources.tables import read_table
from tests.support import (
    append_rows,
    assert_same_rows,
    copy_tables,
    query,
    read_arrow_table,
    collect_sorted_rows,
    list_scratch_dirs,
)

FEATURES = list(MODEL_FEATURES)


def join_features(scored_df, data_dir: str) -> pd.DataFrame:
    store = (
        read_arrow_table(data_dir, "feature_store")
        .to_pandas()
        .fillna({"total_orders": 0})
    )
    rows = scored_df.toArrow().to_pandas().merge(store)
    assert len(rows) == len(store) and rows.is_test.sum() == math.ceil(len(store) / 5)
    assert (rows.churn_risk == (rows.probability > 0.5)).all()
    return rows


def fit_reference_logistic_regression(
    rows: pd.DataFrame, feature_cols: list[str] = FEATURES
):
    """Fit an L2-regularized logistic regression and return its predict function and weights."""
    values = rows[feature_cols].astype(float)
    mean = values.mean()
    stddev = values.std(ddof=0).replace(0, 1)

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return np.c_[
            (pdf[feature_cols].astype(float) - mean) / stddev, np.ones(len(pdf))
        ]

    x = build_design_matrix(rows)
    penalty = np.diag([1.0] * len(feature_cols) + [0.0])
    weights = np.zeros(len(penalty))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - rows.churned) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)
    return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights)), weights


def accuracy(rows: pd.DataFrame) -> float:
    return (rows.churn_risk == rows.churned).mean()


def compute_roc_auc(rows: pd.DataFrame) -> float:
    positives = rows.churned.sum()
    negatives = (1 - rows.churned).sum()
    rank_sum = rows.probability.rank()[rows.churned == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_scaling_uses_population_stddev(spark):
    df = spark.range(1, 4).selectExpr("id AS x", "0.1D AS constant")
    scaled = collect_sorted_rows(standardize(df, fit_scaling(df, df.columns)))
    assert scaled == [(pytest.approx(x * math.sqrt(1.5)), 0.0) for x in (-1, 0, 1)]


def test_prepare_examples_fits_scaling_in_single_pass(spark):
    df = spark.range(1000).selectExpr(
        "nullif(id * id % 7, 2) AS x", "1e9 + id % 3 AS far", "int(id % 2) AS churned"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    examples = prepare_examples(df.mapInArrow(count_rows, df.schema), ["x", "far"])
    assert rows_read.value == 1000
    pdf = df.toArrow().to_pandas().fillna(0)
    for scale in examples.scaling:
        col = pdf[scale.feature]
        assert (scale.center, scale.spread) == pytest.approx(
            (col.mean(), col.std(ddof=0)), 1e-12
        )


def test_coefficients_match_reference_and_constant_feature_has_zero_weight(
    spark, tiny, tmp_path
):
    store = read_arrow_table(tiny, "feature_store").to_pandas().assign(signup_year=2021)
    data_dir = append_rows(tmp_path, "feature_store", store.to_dict("records"))
    terms = {
        row.term: row
        for row in training.logistic_coefficients(spark, data_dir).collect()
    }
    _, expected_weights = fit_reference_logistic_regression(store.fillna(0))
    actual_weights = [terms[name].weight for name in [*FEATURES, "intercept"]]
    assert actual_weights == pytest.approx(expected_weights, abs=1e-6)
    assert tuple(terms["signup_year"]) == ("signup_year", 2021.0, 1.0, 0.0)


def test_logistic_regression_requires_both_classes(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, "feature_store", [(1, True, 1.0, 1), (2, False, 2.0, 1)]
    )
    with pytest.raises(TrainingError, match="both classes"):
        training.logistic_coefficients(spark, data_dir)


def test_logistic_regression_matches_reference_fit_on_training_split(spark, small):
    rows = join_features(training.train_logistic(spark, small), small)
    predict, _ = fit_reference_logistic_regression(rows[~rows.is_test])
    assert rows.probability.to_numpy() == pytest.approx(predict(rows), abs=1e-6)
    assert accuracy(rows[rows.is_test]) >= 0.72


def test_reloaded_model_scores_prediction_log_with_training_scaling(spark, tiny):
    predict, _ = fit_reference_logistic_regression(
        read_arrow_table(tiny, "feature_store").to_pandas().fillna(0)
    )
    log = read_arrow_table(tiny, "prediction_log").to_pandas().dropna(subset=FEATURES)
    log = log.drop_duplicates("log_id").sort_values("log_id")
    log_ids, probabilities = zip(
        *collect_sorted_rows(training.reload_model_and_score(spark, tiny))
    )
    assert list(log_ids) == list(log.log_id)
    assert probabilities == pytest.approx(predict(log), abs=1e-6)


def test_full_tree_predicts_leaf_churn_rate_for_training_rows(spark, small):
    rows = join_features(training.train_decision_tree(spark, small), small)
    train = rows[~rows.is_test]
    churn_rate = train.groupby(FEATURES).churned.transform("mean")
    assert accuracy(train) >= np.maximum(churn_rate, 1 - churn_rate).mean() - 0.002
    leaf_churn_rates = train.groupby("probability").churned.mean()
    assert leaf_churn_rates.to_numpy() == pytest.approx(
        leaf_churn_rates.index.to_numpy()
    )
    assert accuracy(rows[rows.is_test]) >= 0.66


def test_full_tree_fits_high_cardinality_feature_and_imputes_missing_as_zero(
    spark, tmp_path
):
    counts = [None, math.nan, 0.0, *(step / 10 for step in range(1, 200))]
    feature_rows = [
        (
            n,
            False,
            count,
            int(bool(count and count > 0 and count % 4 >= 2)),
            2020,
            1,
            -1,
        )
        for n, count in enumerate(counts * 10)
    ]
    data_dir = append_rows(tmp_path, "feature_store", feature_rows)
    rows = join_features(training.train_decision_tree(spark, data_dir), data_dir)
    assert (rows.probability == rows.churned).all()


def test_forest_generalizes_to_test_split(spark, small):
    rows = join_features(training.train_random_forest(spark, small), small)
    assert (rows.groupby(FEATURES).probability.nunique() == 1).all()
    assert (
        accuracy(rows[rows.is_test]) >= 0.73
        and compute_roc_auc(rows[rows.is_test]) >= 0.8
    )


def test_forest_is_independent_of_test_labels_and_file_layout(spark, tiny, tmp_path):
    first_df = training.train_random_forest(spark, tiny, trees=5, depth=4).drop(
        "churned"
    )
    test_ids = {row.customer_id for row in first_df.where("is_test").collect()}
    feature_rows = [
        row | {"churned": 1 - row["churned"]} if row["customer_id"] in test_ids else row
        for row in reversed(read_arrow_table(tiny, "feature_store").to_pylist())
    ]
    for part in range(3):
        append_rows(tmp_path, "feature_store", feature_rows[part::3])
    second_df = training.train_random_forest(
        spark, str(tmp_path), trees=5, depth=4
    ).drop("churned")
    assert_same_rows(first_df, second_df)


def test_full_tree_fits_six_thousand_distinct_values(spark):
    df = spark.range(12_000).selectExpr("id % 6000 AS x")
    df = df.selectExpr("x", "int(pmod(xxhash64(x DIV 61), 2)) AS churned")
    scored_df = score_batch(df, fit_tree(prepare_examples(df, ["x"])))
    assert accuracy(scored_df.toArrow().to_pandas()) == 1


def test_large_forest_bootstraps_per_row_learns_signal_and_round_trips(spark, tmp_path):
    flip_condition = "pmod(xxhash64(id), 20) = 0"
    num_rows = 500_000
    df = spark.range(num_rows).selectExpr(
        "id % 20 AS x",
        "id % 3 AS noise",
        f"int((id % 20 < 7) <> ({flip_condition})) AS churned",
    )
    forest = fit_forest(prepare_examples(df, ["x", "noise"]), 100, 3)
    root_churn_rates = forest.nodes.to_pandas().query("node_no == 0").churn_share
    assert root_churn_rates.std() == pytest.approx(
        math.sqrt(0.365 * 0.635 / num_rows), rel=0.25
    )

    persist_model(spark, forest, f"{tmp_path}/model")
    scored_df = score_batch(df, load_model(spark, f"{tmp_path}/model"))
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        score_batch(df, forest)
    )
    assert accuracy(scored_df.toArrow().to_pandas()) == pytest.approx(0.95, abs=0.005)


def test_forest_bootstraps_trillion_rows_without_expanding_counts(spark):
    counts = [(0.0, 0, 4), (0.0, 1, 1), (1.0, 0, 2), (1.0, 1, 3)]
    counts_df = spark.createDataFrame(
        [(x, label, n * 10**11) for x, label, n in counts],
        "x double, churned int, copies long",
    )
    forest = fit_forest(Examples(counts_df, (ModelInput("x", 0.5, 0.5),)), 100, 2)
    root_churn_rates = forest.nodes.to_pandas().query("node_no == 0").churn_share
    assert root_churn_rates.std() == pytest.approx(
        math.sqrt(0.4 * 0.6 / 10**12), rel=0.25
    )
    scored = collect_sorted_rows(
        score_batch(counts_df.where("churned = 1"), forest).select("x", "probability")
    )
    assert scored == [
        (0, pytest.approx(0.2, abs=1e-5)),
        (1, pytest.approx(0.6, abs=1e-5)),
    ]


def test_forest_selects_best_gini_split_among_quantiles(spark):
    df = spark.range(40_000).selectExpr(
        "id % 400 AS x", "int(id % 400 >= 290) AS churned"
    )
    examples = prepare_examples(df, ["x"])
    for bins, min_flagged_x in ((4, 300), (400, 290)):
        scored_df = score_batch(df, fit_forest(examples, trees=5, depth=1, bins=bins))
        flagged_df = (
            scored_df.where("churn_risk = 1").select("x", "probability").distinct()
        )
        assert collect_sorted_rows(flagged_df) == [
            (x, 1.0) for x in range(min_flagged_x, 400)
        ]


def test_truncated_deep_forest_matches_shallow_forest(spark, tiny):
    df = read_table(spark, tiny, "feature_store")
    examples = prepare_examples(df, FEATURES)
    deep, shallow = (fit_forest(examples, trees=4, depth=depth) for depth in (5, 2))
    subforest = replace(
        shallow, nodes=shallow.nodes.filter(np.less(shallow.nodes["tree_no"], 2))
    )
    truncated_scores_df = df.select(tree_probability(deep, trees=2, depth=2))
    assert_same_rows(truncated_scores_df, df.select(tree_probability(subforest)))


def test_forward_churn_is_predictable_without_label_leakage(spark, small):
    rows = training.train_forward_churn(spark, small).toArrow().to_pandas()
    assert len(rows) == query(features_sql.FORWARD_CHURN_EXAMPLES, small).num_rows
    assert 0.64 <= compute_roc_auc(rows[rows.is_test]) <= 0.85


def test_forward_churn_features_exclude_label_window(spark, tmp_path):
    append_rows(tmp_path, "shop_customers", [(n,) for n in range(60)])
    earlier = [(n, n, datetime(2024, 1, 1), "completed", None) for n in range(50)]
    later = [
        (100 + n, n, datetime(2024, 6, 1), "completed", 500) for n in range(0, 70, 2)
    ]
    data_dir = append_rows(
        tmp_path, "shop_orders", [*earlier, *later, (999, 1, None, "completed")]
    )
    scored = collect_sorted_rows(training.train_forward_churn(spark, data_dir, trees=5))
    assert [row[:2] for row in scored] == [(n, n % 2) for n in range(50)]
    assert len({probability for *_, probability, _ in scored}) == 1


def test_tie_breaking_prefers_earlier_run_and_simpler_forest():
    def make_runs(*accuracies):
        return [Run(ChurnModel("tree", ()), accuracy) for accuracy in accuracies]

    tied_runs = make_runs(0.6, 0.7, 0.7)
    assert best_model(tied_runs) is tied_runs[1]
    with pytest.raises(TrainingError):
        best_model(make_runs(0.0, None, 0.0))
    trials = [Trial(50, 10, (0.7,)), Trial(100, 5, (0.7,)), Trial(50, 5, (0.6,))]
    assert best_trial(trials) is trials[1]


def test_tuning_saves_forest_with_best_mean_accuracy(spark, small, out_dir):
    grid = training.tune_random_forest(spark, small, out_dir).collect()
    assert sorted(row[:2] for row in grid) == [(50, 5), (50, 10), (100, 5), (100, 10)]
    (chosen,) = [row for row in grid if row.chosen]
    for row in grid:
        assert (row.train_rows, len(row.fold_accuracies)) == (9600, 3)
        assert row.mean_accuracy == pytest.approx(np.mean(row.fold_accuracies))
        assert row.mean_accuracy <= chosen.mean_accuracy
        assert all(
            0.72 <= score <= 0.82
            for score in [*row.fold_accuracies, chosen.test_accuracy]
        )
        assert (row.test_accuracy is not None) == row.chosen

    (run,) = read_arrow_table(out_dir, "model_runs").to_pylist()
    assert {"param": "max_depth", "setting": str(chosen.max_depth)} in run["params"]
    runs.promote_best_runs(spark, out_dir, out_dir)
    forest = load_production_model(spark, out_dir)
    assert (forest.version, len(forest.nodes["tree_no"].unique())) == (
        1,
        chosen.n_estimators,
    )


def test_most_accurate_candidate_is_promoted_to_production(spark, small, out_dir):
    scratch_dirs_before = list_scratch_dirs(spark)
    results = sorted(
        training.train_and_publish(spark, small, out_dir).collect(), key=lambda r: r[1]
    )
    assert list_scratch_dirs(spark) == scratch_dirs_before
    assert [row.run_name for row in results] == ["logistic", "tree", "forest"]
    assert [row.max_depth is None for row in results] == [True, True, False]
    best = max(results, key=lambda row: row.accuracy)
    assert [row for row in results if row.promoted or row.model_version] == [best]
    assert best.accuracy >= 0.69 and min(row.accuracy for row in results) >= 0.6

    training_set = query(features_sql.TRAINING_SET, small)
    n_labelled = sum(label in (0, 1) for label in training_set["churned"].to_pylist())
    assert (best.train_rows + best.test_rows, best.test_rows) == (
        n_labelled,
        -(-n_labelled // 5),
    )
    baseline = read_arrow_table(out_dir, "drift_baseline")
    assert_same_rows(baseline, training_set.select(baseline.column_names))

    tracked_runs = read_arrow_table(out_dir, "model_runs").select(
        ["run_name", "accuracy"]
    )
    assert collect_sorted_rows(tracked_runs) == sorted(
        (row.run_name, row.accuracy) for row in results
    )
    prod_model = load_production_model(spark, out_dir)
    max_version = max(
        read_arrow_table(small, "model_versions")["model_version"].to_pylist()
    )
    assert (prod_model.kind, prod_model.version) == (best.run_name, max_version + 1)
    assert best.model_version == prod_model.version


def test_drift_triggers_retraining_with_new_baseline_and_country_codes(
    spark, small, out_dir
):
    report = training.retrain_on_drift(spark, small, out_dir).first()
    assert report.retrained and report.psi > 0.2
    assert report.accuracy >= 0.78 and report.roc_auc >= 0.7
    assert report.prepared_rows == read_arrow_table(out_dir, "drift_baseline").num_rows
    prod_model = load_production_model(spark, out_dir)
    assert (prod_model.kind, prod_model.version) == (
        report.run_name,
        report.production_version,
    )

    rerun = training.retrain_on_drift(spark, small, out_dir, threshold=math.inf).first()
    drift_df = drift.drift_check(
        spark, small, baseline=f"{out_dir}/drift_baseline.parquet"
    )
    assert (rerun.psi, rerun.production_version) == (
        drift_df.first().psi,
        prod_model.version,
    )

    known = read_arrow_table(small, "shop_customers")["country"].drop_null()[0].as_py()
    customers = [
        {"customer_id": 1, "country": known},
        {"customer_id": 2, "country": "A new one"},
    ]
    append_rows(out_dir, "shop_customers", customers)
    campaign_df = scoring.retention_campaign_lists(
        spark, append_rows(out_dir, "shop_orders", [])
    )
    assert [tier is not None for *_, tier in collect_sorted_rows(campaign_df)] == [
        True,
        False,
    ]


def test_train_from_shop_scores_every_customer_with_all_saved_models(
    spark, small, out_dir
):
    scores = training.train_from_shop(spark, small, out_dir).toArrow().to_pandas()
    baseline = read_arrow_table(out_dir, "drift_baseline").to_pandas()
    rows = scores.merge(baseline)
    assert len(rows) == len(baseline) and rows.is_test.sum() == math.ceil(len(rows) / 5)
    predict, _ = fit_reference_logistic_regression(
        rows[~rows.is_test], [name for name in FEATURES if name in rows]
    )
    assert rows.logistic_probability.to_numpy() == pytest.approx(
        predict(rows), abs=1e-6
    )

    test_predictions = {}
    for kind in ("logistic", "tree", "forest"):
        prob = rows[f"{kind}_probability"]
        test_predictions[kind] = rows.assign(probability=prob, churn_risk=prob > 0.5)[
            rows.is_test
        ]
    best_kind = max(test_predictions, key=lambda kind: accuracy(test_predictions[kind]))
    prod_model = load_production_model(spark, out_dir)
    assert set(zip(rows.winner, rows.model_version)) == {
        (best_kind, prod_model.version)
    }
    assert (
        prod_model.kind == best_kind and accuracy(test_predictions[best_kind]) >= 0.78
    )
    assert (
        min(compute_roc_auc(test_predictions[kind]) for kind in ("logistic", "forest"))
        >= 0.8
    )


def test_model_trained_from_csv_extract_scores_requests(spark, tiny, tmp_path):
    data_dir = copy_tables(tiny, tmp_path, "prediction_requests")
    features.extract_customer_features(spark, tiny, data_dir)
    result_df = training.train_from_csv(
        spark, f"{data_dir}/customer_features.csv", data_dir
    )
    expected_features = query(features_sql.FEATURE_TABLE, tiny)
    assert_same_rows(
        result_df.select(expected_features.column_names), expected_features
    )

    rows = result_df.toArrow().to_pandas()
    q1, q3 = rows.total_orders.quantile([0.25, 0.75])
    is_inlier = rows.total_orders.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert (rows.is_outlier != is_inlier).all() and (
        rows.probability.notna() == is_inlier
    ).all()
    assert rows.is_test.sum() == math.ceil(is_inlier.sum() / 5)
    scored_df = scoring.score_requests(spark, data_dir).where("probability IS NOT NULL")
    assert collect_sorted_rows(scored_df.select("model_version").distinct()) == [(1,)]


def test_backtest_trains_on_previous_period_for_each_test_day(spark, tiny, out_dir):
    feature_cols = [
        "country_encoded",
        "log_orders",
        "days_since_last_order",
        "avg_order_value",
    ]

    def load_examples(day: date) -> pd.DataFrame:
        examples_df = features.forward_churn_examples(
            spark, tiny, as_of=day + timedelta(days=90)
        )
        rows = examples_df.toArrow().to_pandas()
        return rows.assign(log_orders=np.log1p(rows.total_orders))

    result = evaluation.backtest_churn_model(spark, tiny, out_dir).toArrow().to_pandas()
    metrics = (
        read_arrow_table(out_dir, "backtest_metrics").to_pandas().set_index("test_day")
    )
    assert set(result.test_day) == {
        date(2024, 5, 24) - timedelta(days=90 * n) for n in range(5)
    }
    for day, predictions in result.groupby("test_day"):
        test_examples = load_examples(day)
        predict, _ = fit_reference_logistic_regression(
            load_examples(day - timedelta(days=90)), feature_cols
        )
        rows = predictions.merge(test_examples)
        assert len(rows) == len(predictions) == len(test_examples)
        assert rows.probability.to_numpy() == pytest.approx(predict(rows), abs=1e-4)
        expected_metrics = [accuracy(rows), rows[rows.churned == 1].churn_risk.mean()]
        assert list(metrics.loc[day, ["accuracy", "recall"]]) == pytest.approx(
            expected_metrics
        )


def test_backtest_prediction_is_null_without_both_classes(spark, tmp_path):
    append_rows(tmp_path, "shop_customers", [(1,)])
    data_dir = append_rows(
        tmp_path, "shop_orders", [(1, 1, datetime(2024, 1, 1), "completed")]
    )
    assert collect_sorted_rows(evaluation.backtest_churn_model(spark, data_dir)) == [
        (date(2024, 2, 24), 1, 1, 54, 1, None, None),
        (date(2024, 5, 24), 1, 1, 144, 1, None, None),
    ]


def test_promoting_run_without_saved_model_logs_warning(spark, tiny, caplog):
    runs.promote_best_runs(spark, tiny)
    assert "no saved model" in caplog.text


def test_retrain_writes_nothing_without_drift(spark, tiny, tmp_path, out_dir):
    append_rows(
        tmp_path,
        "prediction_log",
        read_arrow_table(tiny, "feature_store").select(["total_orders"]),
    )
    data_dir = copy_tables(tiny, tmp_path, "feature_store", "model_versions")
    report = collect_sorted_rows(training.retrain_on_drift(spark, data_dir, out_dir))
    assert report == [
        (0.0, False, None, None, None, None, load_production_model(spark, tiny).version)
    ]
    assert not (tmp_path / "out").exists()
