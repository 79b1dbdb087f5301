"""Jobs that train, tune, publish and retrain churn models."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import clip
from holdfast.models.model import ChurnModel, load_model, persist_model
from holdfast.models.publishing import (
    PublishResult,
    current_baseline,
    publish_best_model,
    retrain,
)
from holdfast.models.registry import (
    ModelRegistry,
    load_production_model,
    production_version,
    registered_versions,
)
from holdfast.models.scoring import prediction_columns, score_batch
from holdfast.models.selection import hold_out, tune_forest
from holdfast.models.tracking import RUN_MODELS, record_runs, run_path, utc_now
from holdfast.models.training import (
    FOREST_BINS,
    Examples,
    fit_forest,
    fit_logistic,
    fit_tree,
    prepare_examples,
)
from holdfast.operators.labels import customer_features
from holdfast.operators.preparation import prepare_training
from holdfast.operators.sampling import split_train_test
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import stage
from holdfast.plans.drift import drift_check
from holdfast.plans.features import forward_churn_examples
from holdfast.settings import AS_OF, DRIFT_THRESHOLD, KEY, LABEL, MODEL_FEATURES, SEED
from holdfast.sources.customer_files import encode_and_validate, read_customer_csv
from holdfast.sources.schemas import MODEL_INPUT
from holdfast.sources.storage import output_dir, releasing_scratch
from holdfast.sources.tables import (
    create_local_table,
    read_with_inferred_schema,
    read_table,
    read_tables,
    table_path,
    write_table,
)

FORWARD_FEATURES = (
    "country_encoded",
    "total_orders",
    "days_since_last_order",
    "avg_order_value",
)

_TRAINING_SCORES = "training_scores"


def train_logistic(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Fit a regularized logistic regression on 80% of the feature store and score all rows."""
    features = read_table(spark, data_dir, "feature_store")
    return _fit_and_score(features, MODEL_FEATURES, fit_logistic, seed)


def train_decision_tree(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Fit a full-depth decision tree on 80% of the feature store and score all rows."""
    features = read_table(spark, data_dir, "feature_store")
    return _fit_and_score(features, MODEL_FEATURES, fit_tree, seed)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    depth: int = 10,
    bins: int = FOREST_BINS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a random forest on 80% of the feature store and score all rows.

    Features with more than ``bins`` distinct values use only ``bins`` quantiles as split points.
    """
    fit_fn = partial(fit_forest, trees=trees, depth=depth, seed=seed, bins=bins)
    return _fit_and_score(
        read_table(spark, data_dir, "feature_store"), MODEL_FEATURES, fit_fn, seed
    )


def train_forward_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    trees: int = 100,
    depth: int = 5,
    bins: int = FOREST_BINS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a random forest to predict 90-day churn from prior orders, recency and spend.

    Recency and order value are high-cardinality, so only ``bins`` quantiles serve as split points.
    """
    examples = stage(forward_churn_examples(spark, data_dir, as_of=as_of))
    fit_fn = partial(fit_forest, trees=trees, depth=depth, seed=seed, bins=bins)
    return _fit_and_score(examples, FORWARD_FEATURES, fit_fn, seed)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the entire feature store and return its coefficients."""
    model = _fit_logistic_on_all_rows(spark, data_dir)
    terms = [
        *map(asdict, model.inputs),
        {"feature": "intercept", "weight": model.intercept},
    ]
    return create_local_table(spark, terms, MODEL_INPUT).withColumnRenamed(
        "feature", "term"
    )


def reload_model_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save ``logistic_model``, then reload it and rescore the prediction log."""
    path = table_path(output_dir(spark, out_dir), "logistic_model")
    persist_model(spark, _fit_logistic_on_all_rows(spark, data_dir), path)

    model = load_model(spark, path)
    requests = read_table(spark, data_dir, "prediction_log").na.drop(
        subset=model.features
    )
    return (
        score_batch(requests, model)
        .select("log_id", "probability")
        .dropDuplicates(["log_id"])
    )


def tune_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Tune tree count and depth by cross-validation, then refit and evaluate the best model.

    The refitted model is saved and logged to ``model_runs`` with its hyperparameters.
    """
    started_at = utc_now()
    with releasing_scratch(spark):
        holdout = hold_out(
            read_table(spark, data_dir, "feature_store"), KEY, MODEL_FEATURES, seed
        )
        trials, best_run = tune_forest(holdout, seed)
        train_count = holdout.train.size.rows
    record_runs(spark, output_dir(spark, out_dir), [best_run], started_at)
    records = (
        {
            **asdict(trial),
            "train_rows": train_count,
            "mean_accuracy": trial.mean_accuracy,
            "chosen": trial.settings == best_run.settings,
            "test_accuracy": (
                best_run.accuracy if trial.settings == best_run.settings else None
            ),
        }
        for trial in trials
    )
    return create_local_table(
        spark,
        records,
        "n_estimators int, max_depth int, train_rows bigint, fold_accuracies array<double>,"
        " mean_accuracy double, chosen boolean, test_accuracy double",
    )


def train_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Clean the raw customer file, train three classifiers and promote the best to Production.

    The test set is used for both evaluation and model selection, so the best model's accuracy is
    slightly optimistic. The job writes ``drift_baseline``, ``model_runs``, ``run_models``,
    ``run_countries``, ``run_baselines`` and ``model_registry``.
    """
    out_dir = output_dir(spark, out_dir)
    with releasing_scratch(spark):
        training_set = prepare_training(
            read_with_inferred_schema(spark, data_dir, "customer_history")
        )
        registry = ModelRegistry.continuing(spark, data_dir, out_dir)
        return publish_best_model(training_set, registry, out_dir, seed).leaderboard()


def train_from_shop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Like ``train_and_publish``, but derive features and labels from the shop tables.

    The result, also written to ``training_scores``, contains each preprocessed customer's churn
    probability from all three saved models, plus the best model's type and version.
    """
    out_dir = output_dir(spark, out_dir)
    with releasing_scratch(spark):
        published = _train_on_shop(spark, data_dir, out_dir, as_of, seed)
        models = (
            load_model(spark, run_path(out_dir, RUN_MODELS, run_id))
            for run_id in published.run_ids
        )
        scores = (
            prediction_columns(m)["probability"].alias(f"{m.kind}_probability")
            for m in models
        )
        features = repartition_if_small(stage(published.holdout.rows))
        scored = features.select(
            KEY,
            "total_orders",
            LABEL,
            "is_test",
            *scores,
            *_publication_columns(published),
        )
        return write_table(scored, out_dir, _TRAINING_SCORES)


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    *,
    versions_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Transform, validate and train on a labelled customer CSV, then promote the best model.

    The input can be the output of ``extract_customer_features``. A new registry is initialized from
    ``model_versions`` in ``versions_dir``. The result, also written to ``training_scores``,
    contains each encoded customer with the probability from the reloaded Production model. The
    probability is null for customers dropped as outliers during cleaning.
    """
    out_dir = output_dir(spark, out_dir)
    with releasing_scratch(spark):
        customers = read_customer_csv(spark, csv_path)
        encoded = encode_and_validate(customers, out_dir)
        clipped = customers.withColumn(
            "total_orders", clip(F.col("total_orders"), lower=0)
        )
        registry = ModelRegistry.continuing(spark, versions_dir or out_dir, out_dir)
        published = publish_best_model(
            prepare_training(clipped), registry, out_dir, seed
        )

        scored = score_batch(
            published.holdout.rows, load_production_model(spark, out_dir)
        )
        scored = scored.select(F.col(KEY).alias("scored_id"), "is_test", "probability")
        joined = encoded.join(scored, F.col(KEY).eqNullSafe(F.col("scored_id")), "left")
        score_columns = [
            F.isnull("is_test").alias("is_outlier"),
            "is_test",
            "probability",
        ]
        result = joined.select(
            *encoded.columns, *score_columns, *_publication_columns(published)
        )
        return write_table(result, out_dir, _TRAINING_SCORES)


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    threshold: float = DRIFT_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Retrain on the shop tables and promote the best model if logged order counts have drifted.

    Retraining writes the same tables as ``train_and_publish``, so the next run compares the log
    with the new baseline. Nothing is written if no drift is detected.
    """
    baseline = current_baseline(spark, data_dir, out_dir)
    drift_result = drift_check(
        spark, data_dir, baseline=baseline, threshold=threshold
    ).first()
    report = {"psi": drift_result.psi, "retrained": drift_result.drifted}
    if drift_result.drifted:
        with releasing_scratch(spark):
            published = _train_on_shop(
                spark, data_dir, output_dir(spark, out_dir), as_of, seed
            )
            report |= {
                "prepared_rows": published.baseline.count(),
                "run_name": published.winner.model.kind,
                "accuracy": published.winner.accuracy,
                "roc_auc": published.holdout.roc_auc(published.winner.model),
                "production_version": published.version,
            }
    else:
        versions = registered_versions(spark, data_dir, out_dir)
        report["production_version"] = production_version(versions)
    return create_local_table(
        spark,
        [report],
        "psi double, retrained boolean, prepared_rows bigint, run_name string, accuracy double,"
        " roc_auc double, production_version bigint",
    )


def _train_on_shop(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date, seed: int
) -> PublishResult:
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    registry = ModelRegistry.continuing(spark, data_dir, out_dir)
    return retrain(customer_features(customers, orders, as_of), registry, out_dir, seed)


def _publication_columns(published: PublishResult) -> list[Column]:
    version = F.lit(published.version).cast("bigint").alias("model_version")
    return [F.lit(published.winner.model.kind).alias("winner"), version]


def _fit_and_score(
    rows: DataFrame,
    features: Sequence[str],
    fit_fn: Callable[[Examples], ChurnModel],
    seed: int,
) -> DataFrame:
    split = split_train_test(rows, KEY, seed=seed)
    model = fit_fn(prepare_examples(split.where("NOT is_test"), features))
    scored = score_batch(repartition_if_small(split, KEY), model)
    return scored.select(KEY, LABEL, "is_test", "probability", "churn_risk")


def _fit_logistic_on_all_rows(spark: SparkSession, data_dir: str) -> ChurnModel:
    features = read_table(spark, data_dir, "feature_store")
    return fit_logistic(prepare_examples(features, MODEL_FEATURES))
