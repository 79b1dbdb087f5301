"""Jobs that extract, encode, clean and split feature tables."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.publishing import DRIFT_BASELINE
from holdfast.models.scaling import fit_scaling, standardize
from holdfast.operators import sampling
from holdfast.operators.baskets import basket_profile
from holdfast.operators.cleaning import drop_redundant, filter_iqr, impute_mode
from holdfast.operators.encoding import encode_categories
from holdfast.operators.labels import customer_features, build_forward_examples
from holdfast.operators.preparation import (
    encode_features,
    first_labelled_rows,
    prepare_training,
)
from holdfast.operators.profiling import MAX_CORRELATION, flag_correlated_columns
from holdfast.operators.staging import materialize, stage
from holdfast.operators.validation import require_valid_features
from holdfast.settings import (
    AS_OF,
    CHURN_DAYS,
    COMPLETED,
    KEY,
    LABEL,
    MODEL_FEATURES,
    SEED,
)
from holdfast.sources.csv_files import write_csv
from holdfast.sources.customer_files import (
    ENCODED_FILE,
    encode_and_validate,
    read_customer_csv,
)
from holdfast.sources.database import CONNECTIONS, read_database_table
from holdfast.sources.schemas import CUSTOMERS, MODEL_INPUT, ORDERS, SCHEMAS
from holdfast.sources.storage import fingerprint, output_dir, releasing_scratch
from holdfast.sources.tables import (
    empty_table,
    create_local_table,
    read_with_inferred_schema,
    read_table,
    read_tables,
    table_path,
    write_once,
    write_table,
)


def extract_customer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Extract each customer's order count, order value, recency and label from completed orders.

    The result is also written to ``customer_features.csv``.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    features = stage(customer_features(customers, orders, as_of, days))
    write_csv(features, f"{output_dir(spark, out_dir)}/customer_features.csv")
    return features


def extract_from_database(
    spark: SparkSession,
    url: str,
    *,
    as_of: date = AS_OF,
    days: int = CHURN_DAYS,
    connections: int = CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract customer features from the ``customers`` and ``orders`` tables over JDBC.

    Reads are partitioned by key range, and the completed-order filter is pushed down to the
    database. The exact status match, the join and the aggregation run in Spark.
    """
    read = partial(
        read_database_table, spark, url, connections=connections, properties=properties
    )
    orders = read(ORDERS, where=f"status = '{COMPLETED}'")
    return customer_features(read(CUSTOMERS), orders, as_of, days)


def build_features_from_database(
    spark: SparkSession,
    url: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    days: int = CHURN_DAYS,
    connections: int = CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract features over JDBC, encode and validate them, and write ``feature_table``.

    The database is read once. If validation fails, the existing table is left unchanged.
    """
    with releasing_scratch(spark):
        features = extract_from_database(
            spark,
            url,
            as_of=as_of,
            days=days,
            connections=connections,
            properties=properties,
        )
        validated = require_valid_features(encode_features(stage(features)))
        return write_table(validated, output_dir(spark, out_dir), "feature_table")


def transform_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each customer's first labelled history row and write ``encoded_features.csv``."""
    history = read_with_inferred_schema(spark, data_dir, "customer_history")
    encoded = encode_features(stage(first_labelled_rows(history, "row_id")))
    write_csv(encoded, f"{output_dir(spark, out_dir)}/{ENCODED_FILE}")
    return encoded


def transform_csv(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Encode a labelled CSV file as ``transform_features`` does, and validate the output CSV."""
    return encode_and_validate(
        read_customer_csv(spark, csv_path), output_dir(spark, out_dir)
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Extract, encode and validate features, and write the result to ``feature_table``.

    If validation fails, the existing table is left unchanged. Each step is checkpointed by input
    fingerprint and settings, so a restart skips completed steps when both are unchanged.
    """
    out_dir = output_dir(spark, out_dir)
    sources = ("shop_customers", "shop_orders")
    input_hash = fingerprint(spark, *(table_path(data_dir, name) for name in sources))
    step = partial(
        write_once, spark, f"{out_dir}/feature_table_steps/{as_of}-{days}-{input_hash}"
    )

    customers, orders = read_tables(spark, data_dir, *sources)
    features = step(
        "extract", lambda: customer_features(customers, orders, as_of, days)
    )
    encoded = step("encode", lambda: encode_features(features))
    return write_table(require_valid_features(encoded), out_dir, "feature_table")


def prepare_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw customer history for training and write it to ``drift_baseline``.

    Pruned features are omitted from the stored table and are null in the returned DataFrame.
    """
    prepared = prepare_training(
        read_with_inferred_schema(spark, data_dir, "customer_history")
    )
    baseline = write_table(
        prepared.baseline, output_dir(spark, out_dir), DRIFT_BASELINE
    )
    schema_template = empty_table(spark, SCHEMAS["feature_store"])
    return schema_template.unionByName(baseline, allowMissingColumns=True)


def impute_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing country and opt-in values with the mode, then encode the country."""
    customers = read_table(spark, data_dir, "shop_customers")
    imputed = impute_mode(customers, ["country", "marketing_opt_in"])
    encoded = encode_categories(imputed, "country", missing=None)
    return encoded.select(KEY, "country", "country_encoded", "marketing_opt_in")


def country_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country code lookup table that model callers need, with customer counts."""
    customers = read_table(spark, data_dir, "shop_customers")
    grouped = customers.groupBy(F.nullif("country", F.lit("")).alias("country"))
    encoded = encode_categories(
        materialize(grouped.agg(F.count("*").alias("customers"))), "country"
    )
    lookup = encoded.select("country_encoded", "country", "customers").hint("rebalance")
    return write_table(lookup, output_dir(spark, out_dir), "country_dictionary")


def forward_churn_examples(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Build training examples whose features precede the label window to avoid target leakage."""
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    window_start = as_of - timedelta(days=days)
    return build_forward_examples(customers, orders, [window_start], days).drop(
        "window_start"
    )


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's volume, spend, product count and top category from order lines."""
    tables = ("shop_customers", "shop_orders", "shop_order_items", "shop_products")
    return basket_profile(*read_tables(spark, data_dir, *tables))


def prune_correlated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = MAX_CORRELATION,
) -> DataFrame:
    """Flag features highly correlated with an earlier column and write ``pruned_features``."""
    features = read_table(spark, data_dir, "feature_store")
    report = materialize(
        flag_correlated_columns(features, threshold, protect=(KEY, LABEL))
    )
    write_table(
        drop_redundant(features, report), output_dir(spark, out_dir), "pruned_features"
    )
    return report


def filter_order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep orders whose total is within the IQR outlier bounds computed over all orders."""
    orders = read_table(spark, data_dir, "shop_orders")
    return filter_iqr(orders.select("order_id", KEY, "order_total"), "order_total")


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the model features and save the parameters to ``feature_scaling`` for reuse."""
    features = read_table(spark, data_dir, "feature_store")
    scaling = fit_scaling(features, MODEL_FEATURES)
    scaling_table = create_local_table(spark, map(asdict, scaling), MODEL_INPUT).drop(
        "weight"
    )
    write_table(scaling_table, output_dir(spark, out_dir), "feature_scaling")
    return standardize(features, scaling).select(KEY, *MODEL_FEATURES)


def split_train_test(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign a reproducible random 20% of the training table to the test set."""
    labels = read_table(spark, data_dir, "feature_store").select(KEY, LABEL)
    return sampling.split_train_test(labels, KEY, seed=seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = sampling.FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign training rows to cross-validation folds, stratified by churn label."""
    labels = read_table(spark, data_dir, "feature_store").select(KEY, LABEL)
    return sampling.stratified_folds(labels, KEY, folds=folds, seed=seed)
