"""Drift checks using the Population Stability Index (PSI). Detected drift does not fail a job."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import EmptyInputError
from holdfast.functions.dates import start_of_day, month_start
from holdfast.models.scoring import align_features
from holdfast.operators.drift import (
    BaselineBins,
    baseline_profile,
    bin_shares,
    bins_from_profile,
    compare_features,
    compare_groups,
    drift_report,
    fit_baseline_bins,
)
from holdfast.operators.labels import filter_status
from holdfast.operators.lookup import lookup_join
from holdfast.operators.ranking import with_row_index
from holdfast.operators.requests import parse_requests
from holdfast.operators.sampling import sample_rows
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import materialize, stage
from holdfast.settings import DRIFT_THRESHOLD, KEY, MODEL_FEATURES, SEED
from holdfast.sources.csv_files import read_file, scan_column, write_csv
from holdfast.sources.storage import output_dir
from holdfast.sources.tables import (
    create_local_table,
    read_table,
    read_tables,
    table_path,
    write_table,
)

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 10_000
SAMPLE_FILE = "live_log_sample.csv"
BASELINE_YEAR = 2023


def drift_check(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str | None = None,
    live: str | None = None,
    profile: str | None = None,
    column: str = "total_orders",
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Check one column of the live log for drift from the training baseline and log the result.

    ``baseline`` and ``live`` are Parquet or CSV paths that default to the feature store and the
    prediction log. If ``profile``, the path to a saved ``baseline_bins`` table, is given, the
    baseline data is not read. A missing input, a missing column and an input with no values each
    raise a different error.
    """
    live_df = scan_column(spark, live or table_path(data_dir, "prediction_log"), column)
    if profile:
        bins = bins_from_profile(read_file(spark, profile), column)
    else:
        baseline = baseline or table_path(data_dir, "feature_store")
        bins = fit_baseline_bins(scan_column(spark, baseline, column), column)
    result = bins.drift(live_df, column, threshold=threshold).first()
    if not result.live_rows:
        raise EmptyInputError(f"The live data has no values in column {column}")
    if result.drifted:
        logger.warning(
            "%s has drifted (PSI %.4f); retrain the model", column, result.psi
        )
    else:
        logger.info("%s is stable (PSI %.4f)", column, result.psi)
    metadata = {
        "feature": column,
        "baseline_rows": sum(bins.counts),
        "bins": len(bins.counts),
    }
    return create_local_table(
        spark,
        [metadata | result.asDict()],
        "feature string, baseline_rows bigint, live_rows bigint, bins int, psi double,"
        " drifted boolean",
    )


def drift_all_features(
    spark: SparkSession, data_dir: str, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Report the PSI of every model feature in the prediction log."""
    baseline, live = read_tables(spark, data_dir, "feature_store", "prediction_log")
    return drift_report(compare_features(baseline, live, MODEL_FEATURES), threshold)


def drift_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bin's baseline and live proportions and its contribution to the PSI."""
    baseline, live = read_tables(spark, data_dir, "feature_store", "prediction_log")
    return bin_shares(compare_features(baseline, live, MODEL_FEATURES))


def baseline_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each feature's bins and counts to ``baseline_bins``, the profile for drift checks."""
    profile = baseline_profile(
        read_table(spark, data_dir, "feature_store"), MODEL_FEATURES
    )
    return write_table(profile, output_dir(spark, out_dir), "baseline_bins")


def drift_by_country(
    spark: SparkSession, data_dir: str, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Report order count drift for each country against its own baseline."""
    tables = read_tables(spark, data_dir, "feature_store", "prediction_log")
    baseline, live = (
        table.select("country_encoded", "total_orders").na.drop() for table in tables
    )
    comparison = compare_groups(baseline, live, "total_orders", ["country_encoded"])
    return drift_report(comparison, threshold).drop("bins")


def score_drift_by_version(
    spark: SparkSession, data_dir: str, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Report drift in predicted probabilities between consecutive model versions."""
    log = read_table(spark, data_dir, "prediction_log")
    scores = log.selectExpr("model_version AS version", "probability").na.drop()
    versions = with_row_index(
        scores.select("version").distinct(), ["version"], "position"
    )
    successors = versions.selectExpr(
        "position - 1 AS position", "version AS model_version"
    )
    pairs = materialize(
        successors.join(
            versions.withColumnRenamed("version", "previous_version"), "position"
        )
    )
    version_cols = ["model_version", "previous_version"]
    live, baseline = (
        lookup_join(
            scores,
            pairs.select(*version_cols, F.col(name).alias("version")),
            ["version"],
        )
        for name in version_cols
    )
    comparison = compare_groups(
        baseline, live, "probability", version_cols, continuous=True
    )
    return drift_report(comparison, threshold).drop("bins")


def request_drift(
    spark: SparkSession, data_dir: str, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Report daily drift in valid requests, with order counts log-scaled to match the baseline."""
    baseline, requests = read_tables(
        spark, data_dir, "feature_store", "prediction_requests"
    )
    valid_requests = parse_requests(repartition_if_small(requests)).where("is_valid")
    live = align_features(valid_requests.dropDuplicates(["request_id"]))
    day = F.to_date("requested_at").alias("request_day")
    return fit_baseline_bins(baseline, "total_orders").drift(
        live, "total_orders", [day], threshold
    )


def order_value_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_year: int = BASELINE_YEAR,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Report monthly drift in completed order totals against a baseline year."""
    orders = filter_status(read_table(spark, data_dir, "shop_orders"))
    return _compute_monthly_drift(
        orders, "order_total", baseline_year, threshold, exact=True
    )[1]


def approx_price_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_year: int = BASELINE_YEAR,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Report monthly drift in unit prices, binned by the baseline year's approximate deciles."""
    items, orders = read_tables(spark, data_dir, "shop_order_items", "shop_orders")
    recent_orders = orders.where(_ordered_since(baseline_year))
    order_months = recent_orders.select(
        "order_id", month_start("order_date").alias("order_date")
    )
    item_prices = items.select("order_id", "unit_price").na.drop()
    prices = stage(
        lookup_join(item_prices, order_months, ["order_id"]).drop("order_id")
    )
    bins, report = _compute_monthly_drift(
        prices, "unit_price", baseline_year, threshold, exact=False
    )
    edges = F.lit(bins.edges).cast("array<decimal(10,2)>").alias("edges")
    return report.select("order_month", "live_rows", edges, "psi", "drifted")


def sample_live_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows: int = SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Write a baseline sample to ``live_log_sample.csv`` to simulate a live log without drift."""
    baseline = read_table(spark, data_dir, "feature_store").select(KEY, "total_orders")
    sample = stage(sample_rows(baseline, rows, KEY, seed).hint("rebalance"))
    write_csv(
        sample.select("total_orders"), f"{output_dir(spark, out_dir)}/{SAMPLE_FILE}"
    )
    return sample


def _compute_monthly_drift(
    rows: DataFrame, column: str, baseline_year: int, threshold: float, exact: bool
) -> tuple[BaselineBins, DataFrame]:
    """Return bins fitted on orders from ``baseline_year`` and the drift for each later month."""
    is_live = _ordered_since(baseline_year + 1)
    bins = fit_baseline_bins(
        rows.where(_ordered_since(baseline_year) & ~is_live), column, exact=exact
    )
    month = month_start("order_date").alias("order_month")
    return bins, bins.drift(rows.where(is_live), column, [month], threshold)


def _ordered_since(year: int) -> Column:
    return F.col("order_date") >= start_of_day(date(year, 1, 1))
