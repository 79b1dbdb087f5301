"""Streaming jobs that score requests and monitor rejection rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import hour_start
from holdfast.models.registry import load_production_model
from holdfast.models.scoring import score_batch
from holdfast.operators.requests import PAYLOAD_ERROR
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import BIGINT, TIME, schema_of
from holdfast.sources.storage import output_dir
from holdfast.streaming.request_log import (
    score_and_log_requests,
    request_stream,
    scored_requests,
)
from holdfast.streaming.runner import cached, run_stream, upsert_into

_HOURLY_COUNTS_SCHEMA = schema_of(
    hour_start=TIME, requests=BIGINT, rejected=BIGINT, unreadable=BIGINT
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Score incoming requests into ``scored_requests``; log rejected ones to ``refused_requests``.

    The log stores the exact features passed to the model, so it is directly comparable with the
    baseline. The Production model is loaded once; a new version takes effect on restart.
    """
    out_dir = output_dir(spark, out_dir)
    model = load_production_model(spark, data_dir)

    @cached
    def handle_batch(requests: DataFrame, batch_id: int) -> None:
        score_and_log_requests(
            requests, lambda df: score_batch(df, model), out_dir, batch_id
        )

    requests = request_stream(spark, data_dir)
    run_stream(requests, handle_batch, f"{out_dir}/checkpoints/scored_requests", every)
    return scored_requests(spark, out_dir)


def stream_request_rejections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly request and rejection counts in ``hourly_rejections``.

    Late-arriving requests are counted in their event-time hour.
    """
    out_dir = output_dir(spark, out_dir)
    merge_exprs = {name: F.sum(name) for name in ("requests", "rejected", "unreadable")}
    table = KeyedTable(
        spark,
        f"{out_dir}/hourly_rejections",
        _HOURLY_COUNTS_SCHEMA,
        ["hour_start"],
        merge_exprs,
    )
    increments = request_stream(spark, data_dir).select(
        hour_start("requested_at").alias("hour_start"),
        F.lit(1).alias("requests"),
        (~F.col("is_valid")).cast("int").alias("rejected"),
        (F.col("errors") == PAYLOAD_ERROR).cast("int").alias("unreadable"),
    )
    run_stream(
        increments,
        upsert_into(table),
        f"{out_dir}/checkpoints/hourly_rejections",
        every,
    )
    return table.read().withColumn(
        "rejected_share", F.col("rejected") / F.col("requests")
    )
