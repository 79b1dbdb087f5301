"""The request source and result log sinks shared by all scoring streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.scoring import align_features
from holdfast.operators.requests import parse_requests
from holdfast.sources.schemas import BIGINT, DOUBLE, FEATURES, INT, TIME, schema_of
from holdfast.sources.tables import read_if_present, stream_table, table_path
from holdfast.streaming.runner import append_batch, deduplicate_stream

_SCORED_REQUESTS_SCHEMA = schema_of(
    request_id=BIGINT,
    requested_at=TIME,
    model_version=BIGINT,
    **FEATURES,
    churn_risk=INT,
    probability=DOUBLE,
)


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stream of parsed prediction requests, deduplicated by ``request_id``."""
    requests_df = stream_table(spark, data_dir, "prediction_requests")
    return parse_requests(deduplicate_stream(requests_df, "request_id"))


def score_and_log_requests(
    requests_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    out_dir: str,
    batch_id: int,
) -> DataFrame:
    """Score, log and return a micro-batch's valid requests. Log invalid requests separately."""
    scored_df = score_fn(align_features(requests_df.where("is_valid"))).select(
        *_SCORED_REQUESTS_SCHEMA.names
    )
    append_batch(scored_df, out_dir, "scored_requests", batch_id)
    rejected_df = requests_df.where("NOT is_valid").drop("is_valid", *FEATURES)
    append_batch(rejected_df, out_dir, "refused_requests", batch_id)
    return scored_df


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all valid requests logged by ``score_and_log_requests``."""
    return read_if_present(
        spark, table_path(out_dir, "scored_requests"), _SCORED_REQUESTS_SCHEMA
    )
