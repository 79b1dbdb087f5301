"""Streaming jobs that monitor the prediction log for drift and high-risk customers."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.decisions import is_high_risk
from holdfast.operators.drift import BaselineBins, fit_baseline_bins
from holdfast.settings import DRIFT_THRESHOLD, KEY
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TIME, schema_of
from holdfast.sources.storage import output_dir
from holdfast.sources.tables import (
    create_local_table,
    read_table,
    stream_table,
    write_once,
)
from holdfast.streaming.runner import deduplicate_stream, run_stream, upsert_into

_DAILY_DRIFT_SCHEMA = schema_of(
    log_day=DATE, live_rows=BIGINT, psi=DOUBLE, drifted=BOOLEAN
)
_RETENTION_CASES_SCHEMA = schema_of(
    customer_id=BIGINT,
    log_id=BIGINT,
    triggered_at=TIME,
    probability=DOUBLE,
    high_risk_predictions=BIGINT,
)


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = DRIFT_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``daily_drift`` with the daily PSI of logged order counts.

    The state is one counter per day and bin, which is small enough to retain indefinitely. There is
    therefore no watermark, and late rows always count toward their event date. The baseline bins
    are persisted on the first run because the counters are only valid for those bins.
    """
    out_dir = output_dir(spark, out_dir)

    def compute_baseline_bins() -> DataFrame:
        fitted_bins = fit_baseline_bins(
            read_table(spark, data_dir, "feature_store"), "total_orders"
        )
        return create_local_table(
            spark, [asdict(fitted_bins)], "edges array<double>, counts array<bigint>"
        )

    bins = BaselineBins(
        *write_once(spark, out_dir, "daily_drift_bins", compute_baseline_bins).first()
    )
    log_day = F.to_date("logged_at").alias("log_day")
    predictions_df = stream_table(spark, data_dir, "prediction_log")
    drift_df = bins.drift(predictions_df, "total_orders", [log_day], threshold)
    table = KeyedTable(
        spark, f"{out_dir}/daily_drift", _DAILY_DRIFT_SCHEMA, ["log_day"]
    )
    run_stream(
        drift_df,
        upsert_into(table),
        f"{out_dir}/checkpoints/daily_drift",
        every,
        "update",
    )
    return table.read()


def stream_retention_triggers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Open one case per customer in ``retention_cases`` when a high-risk prediction is logged.

    Each case references the customer's earliest high-risk prediction, regardless of arrival order.
    """
    out_dir = output_dir(spark, out_dir)
    sort_key = F.struct("triggered_at", "log_id")
    merge_exprs = {
        name: F.min_by(name, sort_key)
        for name in ("log_id", "triggered_at", "probability")
    }
    merge_exprs["high_risk_predictions"] = F.sum("high_risk_predictions")
    table = KeyedTable(
        spark, f"{out_dir}/retention_cases", _RETENTION_CASES_SCHEMA, [KEY], merge_exprs
    )

    predictions_df = stream_table(spark, data_dir, "prediction_log")
    high_risk_df = predictions_df.where(
        is_high_risk("probability") & F.isnotnull(KEY)
    ).selectExpr(
        KEY,
        "log_id",
        "logged_at AS triggered_at",
        "probability",
        "1 AS high_risk_predictions",
    )
    high_risk_df = deduplicate_stream(high_risk_df, "log_id")
    run_stream(
        high_risk_df,
        upsert_into(table),
        f"{out_dir}/checkpoints/retention_cases",
        every,
    )
    return table.read()
