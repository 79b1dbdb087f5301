"""Model evaluation against labelled data and the customer outcomes observed after predictions."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import TrainingError
from holdfast.functions.churn import churn_cutoff
from holdfast.functions.decisions import risk_tier
from holdfast.functions.numeric import log_scale
from holdfast.models.model import ChurnModel, collect_models
from holdfast.models.registry import (
    load_production_model,
    production_version,
    registered_versions,
    apply_to_models,
)
from holdfast.models.scoring import prediction_columns, score_batch, score_with_each
from holdfast.models.training import (
    fit_logistic,
    prepare_examples,
    count_distinct_examples,
)
from holdfast.operators.evaluation import (
    churn_rates,
    confusion_metrics,
    get_latest_predictions,
    threshold_sweep,
    with_outcomes,
)
from holdfast.operators.labels import build_forward_examples, with_label
from holdfast.operators.reshaping import union_all
from holdfast.operators.staging import stage
from holdfast.session import run_concurrently
from holdfast.settings import AS_OF, CHURN_DAYS, KEY, LABEL, MODEL_FEATURES
from holdfast.sources.storage import output_dir
from holdfast.sources.tables import (
    create_local_table,
    read_table,
    read_tables,
    write_table,
)

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
BACKTEST_FEATURES = (
    "country_encoded",
    "log_orders",
    "days_since_last_order",
    "avg_order_value",
)


def compare_model_versions(
    spark: SparkSession, data_dir: str, *, only: Sequence[int] = ()
) -> DataFrame:
    """Evaluate all registered models on the feature store and count disagreements with Production.

    ``only`` limits the comparison to the given versions plus Production. Identical rows are
    aggregated first, so each distinct row is scored only once per model.
    """
    versions = registered_versions(spark, data_dir)
    prod_version = production_version(versions)
    prod_models = collect_models(versions.where(F.col("model_version") == prod_version))
    prod_prediction = (
        prediction_columns(prod_models[0])["churn_risk"]
        if prod_models
        else F.lit(None).cast("int")
    )
    example_counts = count_distinct_examples(
        read_table(spark, data_dir, "feature_store"), MODEL_FEATURES
    )
    disagreements = F.expr("sum(copies * int(churn_risk <> served)) AS disagreements")

    def evaluate_models(models: list[ChurnModel]) -> DataFrame:
        scored_df = score_with_each(
            example_counts.withColumn("served", prod_prediction), models
        )
        valid_df = scored_df.where("churn_risk IS NOT NULL")
        return valid_df.groupBy("model_version").agg(
            *confusion_metrics(weight="copies"), disagreements
        )

    return apply_to_models(
        versions, evaluate_models, [*only, prod_version] if only else ()
    )


def backtest_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    days: int = CHURN_DAYS,
    periods: int = 5,
) -> DataFrame:
    """Run a walk-forward churn backtest on order history, refitting every ``days`` days.

    Each ``test_day`` is scored by a logistic model trained on the preceding period, which prevents
    data leakage. If that period does not contain both classes, no prediction is made. Accuracy and
    recall for each test day are written to ``backtest_metrics``.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    starts = [as_of - timedelta(days=days * offset) for offset in range(1, periods + 2)]
    examples = build_forward_examples(customers, orders, starts, days)
    examples = stage(
        examples.withColumn("log_orders", log_scale("total_orders")), "window_start"
    )

    def fit_predict(test_day: date, training_day: date) -> DataFrame:
        train_df = examples.where(F.col("window_start") == training_day)
        try:
            model = fit_logistic(prepare_examples(train_df, BACKTEST_FEATURES))
        except TrainingError:
            model = ChurnModel("none", ())
        return score_batch(examples.where(F.col("window_start") == test_day), model)

    scored_dfs = run_concurrently(
        spark, [partial(fit_predict, *pair) for pair in pairwise(starts)]
    )
    predictions = union_all(scored_dfs).withColumnRenamed("window_start", "test_day")
    metrics = (
        predictions.where("churn_risk IS NOT NULL")
        .groupBy("test_day")
        .agg(*confusion_metrics())
    )
    test_days = create_local_table(
        spark, ({"test_day": day} for day in starts[:-1]), "test_day date"
    )
    metrics = test_days.join(metrics, "test_day", "left")
    write_table(metrics, output_dir(spark, out_dir), "backtest_metrics")
    return predictions.select(
        "test_day",
        KEY,
        "total_orders",
        "days_since_last_order",
        LABEL,
        "probability",
        "churn_risk",
    )


def recall_by_threshold(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Report the Production model's recall, precision and accuracy at each decision threshold."""
    model = load_production_model(spark, data_dir)
    features = read_table(spark, data_dir, "feature_store")
    return threshold_sweep(score_batch(features, model), percents)


def evaluate_logged_predictions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Evaluate each model's logged predictions against outcomes over the next ``days`` days.

    Only predictions whose outcome window has closed by ``as_of`` are evaluated.
    """
    log, customers, orders = read_tables(
        spark, data_dir, "prediction_log", "shop_customers", "shop_orders"
    )
    eligible_predictions = (
        log.where(F.col("logged_at") < churn_cutoff(as_of, days))
        .where(f"churn_risk IN (0, 1) AND {KEY} IS NOT NULL")
        .select("log_id", "logged_at", KEY, "model_version", "churn_risk")
    )
    labelled = with_outcomes(eligible_predictions, orders, days).dropDuplicates(
        ["log_id"]
    )
    customer_counts = labelled.groupBy(
        KEY, "model_version", "churn_risk", LABEL
    ).count()
    matched_counts = customer_counts.join(customers.select(KEY), KEY)
    return matched_counts.groupBy("model_version").agg(
        *confusion_metrics(weight="count")
    )


def churn_rate_by_tier(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Compare each risk tier's mean predicted probability with its observed churn rate."""
    log, customers, orders = read_tables(
        spark, data_dir, "prediction_log", "shop_customers", "shop_orders"
    )
    predictions = get_latest_predictions(
        log.where(F.col("logged_at") < churn_cutoff(as_of, days))
    )
    labels = with_label(customers.select(KEY), orders, as_of, days)
    tier = risk_tier("probability").alias("tier")
    mean_probability = F.avg("probability").alias("mean_probability")
    return churn_rates(
        predictions.join(labels, KEY), [tier], "customers", mean_probability
    )
