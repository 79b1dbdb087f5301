"""Tests that the retraining loop parses each request once, even in multi-model micro-batches."""

from datetime import datetime

from holdfast.sources.tables import read_table
from holdfast.streaming import retraining
from holdfast.streaming.request_log import request_stream
from tests.support import append_rows, collect_sorted_rows


def test_micro_batch_scored_by_two_models_is_computed_once(
    spark, tmp_path, monkeypatch
):
    inputs = [{"feature": "total_orders", "center": 0.0, "spread": 1.0, "weight": 1.0}]
    aliases = {1: "Production", 2: None}
    versions = [
        (*version_alias, "logistic", inputs, 0.0, [])
        for version_alias in aliases.items()
    ]
    append_rows(tmp_path, "model_versions", versions)
    append_rows(
        tmp_path, "feature_store", [(n, True, float(n), n % 2) for n in range(20)]
    )
    append_rows(tmp_path, "shop_customers", [(1,)])
    append_rows(tmp_path, "shop_orders", [(1, 1)])
    payload = '{"total_orders": 3, "country_encoded": 1}'
    requests = [(n, datetime(2024, 8, 1 + n % 2), payload) for n in range(10)]
    data_dir = append_rows(tmp_path, "prediction_requests", requests)
    parsed_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(batch.num_rows)
            yield batch

    stream_df = request_stream(spark, data_dir)
    instrumented_df = stream_df.mapInArrow(count_rows, stream_df.schema)
    publish_result = 2, read_table(spark, data_dir, "feature_store")
    monkeypatch.setattr(retraining, "request_stream", lambda *_: instrumented_df)
    monkeypatch.setattr(
        retraining.RetrainingLoop, "_publish", lambda *_: publish_result
    )
    report_df = retraining.closed_retraining_loop(spark, data_dir)
    assert collect_sorted_rows(report_df.select("model_version")) == [(1,), (2,)]
    assert parsed_row_count.value == len(requests)
