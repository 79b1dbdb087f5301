"""Jobs that score requests and customers and map the scores to retention actions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.decisions import (
    format_percent,
    retention_action,
    risk_tier,
    tier_action,
)
from holdfast.functions.numeric import clip
from holdfast.models.publishing import published_countries
from holdfast.models.registry import (
    load_production_model,
    registered_versions,
    apply_to_models,
)
from holdfast.models.scoring import align_features, prediction_columns, score_with_each
from holdfast.operators.encoding import MISSING_CODE, build_category_dictionary
from holdfast.operators.evaluation import get_latest_predictions
from holdfast.operators.labels import customer_features
from holdfast.operators.preparation import encode_features
from holdfast.operators.ranking import top_n_rows
from holdfast.operators.requests import parse_requests
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import stage
from holdfast.settings import AS_OF, KEY, MODEL_FEATURES
from holdfast.sources.storage import output_dir
from holdfast.sources.tables import read_table, read_tables, write_table

TOP_CUSTOMERS = 1000


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON requests, apply defaults and range checks, and list any invalid fields."""
    requests = parse_requests(
        repartition_if_small(read_table(spark, data_dir, "prediction_requests"))
    )
    return requests.select(
        "request_id", "is_valid", "errors", *MODEL_FEATURES
    ).distinct()


def score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score valid requests with the Production model; write the rest to ``rejected_requests``."""
    model = load_production_model(spark, data_dir)
    raw_requests = repartition_if_small(
        read_table(spark, data_dir, "prediction_requests")
    )
    requests = stage(parse_requests(raw_requests).distinct())
    rejected = requests.where("NOT is_valid").drop("is_valid", *MODEL_FEATURES)
    write_table(rejected, output_dir(spark, out_dir), "rejected_requests")

    is_valid = F.col("is_valid")
    predictions = (
        F.when(is_valid, value).alias(name)
        for name, value in prediction_columns(model).items()
    )
    return align_features(requests).select(
        "request_id", is_valid.alias("accepted"), *predictions
    )


def score_all_versions(
    spark: SparkSession, data_dir: str, *, only: Sequence[int] = ()
) -> DataFrame:
    """Score the feature store with all registered model versions, or those listed in ``only``."""
    score_fn = partial(
        score_with_each,
        repartition_if_small(read_table(spark, data_dir, "feature_store")),
    )
    scored = apply_to_models(registered_versions(spark, data_dir), score_fn, only)
    return scored.select(KEY, "model_version", "churn_risk", "probability")


def retention_campaign_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all customers and write ``campaign_lists``, partitioned by risk tier.

    Countries are encoded with the dictionary published with the model, falling back to one built
    from the current customers. Customers whose country has no code are written to the ``unscored``
    partition.
    """
    model = load_production_model(spark, data_dir)
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    country_codes = published_countries(spark, data_dir, model.version)
    if country_codes is None:
        country_codes = build_category_dictionary(customers, "country")
    features = encode_features(
        customer_features(customers, orders, AS_OF), country_codes
    )
    aligned = align_features(features.withColumn("order_count", F.col("total_orders")))
    probability = F.when(
        F.col("country_encoded") != MISSING_CODE,
        prediction_columns(model)["probability"],
    )
    scored = aligned.select(
        KEY,
        F.col("order_count").alias("total_orders"),
        probability.alias("probability"),
    ).withColumn("tier", risk_tier("probability"))
    campaigns = scored.withColumn("list", F.coalesce("tier", F.lit("unscored")))
    return write_table(
        campaigns, output_dir(spark, out_dir), "campaign_lists", "list"
    ).drop("list")


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk tier and its recommended action to each logged prediction."""
    log = read_table(spark, data_dir, "prediction_log").select(
        "log_id", KEY, "probability"
    )
    tiered = log.dropDuplicates(["log_id"]).withColumn("tier", risk_tier("probability"))
    return tiered.withColumn("next_action", tier_action("tier"))


def format_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each non-null prediction as a JSON response, a percentage and a recommended action."""
    log = read_table(spark, data_dir, "prediction_log")
    predictions = (
        log.select("log_id", "churn_risk", "probability")
        .na.drop()
        .dropDuplicates(["log_id"])
    )
    return predictions.withColumn(
        "probability", clip(F.col("probability"), 0.0, 1.0)
    ).select(
        "log_id",
        F.to_json(F.struct("churn_risk", "probability")).alias("response"),
        format_percent("probability").alias("percent_text"),
        retention_action("churn_risk").alias("advice"),
    )


def top_risk_customers(
    spark: SparkSession, data_dir: str, *, customers: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the highest-risk customers for outreach, ranked by their latest churn probability."""
    latest = get_latest_predictions(read_table(spark, data_dir, "prediction_log"))
    top_customers = top_n_rows(
        latest, customers, [F.desc("probability"), KEY], rank="risk_rank"
    )
    return top_customers.select(KEY, "risk_rank", "probability", "logged_at")
