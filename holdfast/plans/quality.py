"""Data quality checks for keys, labels and allowed values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import signup_parts
from holdfast.functions.numeric import as_number, log_scale
from holdfast.operators.encoding import encode_categories
from holdfast.operators.labels import with_prior_order_count
from holdfast.operators.lookup import lookup_join
from holdfast.operators.reshaping import union_reports
from holdfast.operators.staging import stage
from holdfast.operators.validation import (
    check_features,
    check_foreign_key,
    check_unique,
    in_domain,
    repeated_keys,
)
from holdfast.settings import KEY, MODEL_FEATURES, ORDER_STATUSES
from holdfast.sources.schemas import CUSTOMERS, SHOP_TABLES
from holdfast.sources.tables import read_table, read_tables

PRIMARY_KEYS = {
    **{table.name: table.key for table in SHOP_TABLES},
    "customer_history": KEY,
    "prediction_requests": "request_id",
    "prediction_log": "log_id",
}

# Absolute tolerance when comparing logged and expected order counts, both log-scaled.
_COUNT_TOLERANCE = 1e-9


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feature tables are non-empty, with binary labels and unique customer IDs.

    ``operators.validation.require_valid_features`` enforces the same checks within a job.
    """
    reports = {
        name: check_features(read_table(spark, data_dir, name))
        for name in ("customer_history", "feature_store")
    }
    return union_reports("table_name", reports)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys, since file-based tables do not enforce constraints."""
    reports = {
        f"{name}.{key}": check_unique(read_table(spark, data_dir, name), key)
        for name, key in PRIMARY_KEYS.items()
    }
    return union_reports("primary_key", reports)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no matching parent row for each foreign key."""
    relationships = [
        (table.name, parent) for table in SHOP_TABLES for parent in table.parents
    ]
    relationships.append(("prediction_log", CUSTOMERS))
    reports = {
        f"{child}.{parent.key}": check_foreign_key(
            *read_tables(spark, data_dir, child, parent.name), parent.key
        )
        for child, parent in relationships
    }
    return union_reports("foreign_key", reports)


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs in the raw customer file, distinguishing exact copies from conflicts."""
    return repeated_keys(read_table(spark, data_dir, "customer_history"), KEY, "row_id")


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses shared by multiple customers, after trimming and lowercasing."""
    customers = read_table(spark, data_dir, "shop_customers")
    return (
        customers.where("trim(email) <> ''")
        .groupBy(F.lower(F.trim("email")).alias("email"))
        .agg(F.count("*").alias("customers"), F.min(KEY).alias("first_customer_id"))
        .where("customers > 1")
    )


def check_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status and flag invalid statuses and null dates, which both skew labels."""
    return (
        read_table(spark, data_dir, "shop_orders")
        .groupBy("status")
        .agg(
            in_domain("status", ORDER_STATUSES).alias("is_allowed"),
            F.count("*").alias("order_count"),
            F.count_if(F.isnull("order_date")).alias("undated_orders"),
        )
    )


def audit_logged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged request features with customer records and point-in-time order counts.

    This distinguishes real drift from bad inputs. ``mismatches`` lists missing or incorrect
    features. Rows are deduplicated by ``log_id``, and requests for unknown customers are excluded.
    """
    log, customers, orders = read_tables(
        spark, data_dir, "prediction_log", "shop_customers", "shop_orders"
    )
    requests = log.select("log_id", "logged_at", KEY, *MODEL_FEATURES).where(
        F.isnotnull(KEY)
    )
    expected_struct = F.struct(
        "country_encoded",
        *signup_parts("signup_date"),
        F.coalesce("marketing_opt_in", F.lit(False)).alias("marketing_opt_in"),
    )
    expected_features = encode_categories(customers, "country").select(
        KEY, expected_struct.alias("expected")
    )
    matched = stage(
        lookup_join(requests, expected_features, [KEY]).dropDuplicates(["log_id"])
    )

    def matches_expected(feature: str) -> Column:
        if feature == "total_orders":
            return (
                F.abs(as_number(feature) - log_scale("known_orders"))
                <= _COUNT_TOLERANCE
            )
        return F.col(feature) == F.col("expected")[feature]

    mismatch_exprs = (
        F.when(matches_expected(feature), None).otherwise(feature)
        for feature in MODEL_FEATURES
    )
    mismatches = F.concat_ws(",", *mismatch_exprs).alias("mismatches")
    return with_prior_order_count(matched, orders).select(
        "log_id", KEY, "known_orders", mismatches
    )
