"""Tests that streaming results match batch results despite reordering, restarts and replays."""

from datetime import datetime
from itertools import count
from pathlib import Path

import numpy as np
import pytest

from holdfast.errors import EmptyInputError
from holdfast.models import publishing
from holdfast.models.registry import load_production_model
from holdfast.plans.scoring_sql import VALIDATED_REQUESTS
from holdfast.streaming import (
    monitoring,
    monitoring_sql,
    orders,
    orders_sql,
    retraining,
    serving,
    serving_sql,
)
from tests.support import (
    append_rows,
    assert_matches_sql,
    copy_tables,
    query,
    read_arrow_table,
    collect_sorted_rows,
)

STATIC_TABLES = ("feature_store", "model_versions", "shop_customers")
STREAMS = {
    serving.stream_score_requests: (
        "prediction_requests",
        serving_sql.SCORED_REQUEST_LOG,
    ),
    serving.stream_request_rejections: (
        "prediction_requests",
        serving_sql.HOURLY_REJECTIONS,
    ),
    monitoring.stream_daily_drift: ("prediction_log", monitoring_sql.DAILY_DRIFT),
    monitoring.stream_retention_triggers: (
        "prediction_log",
        monitoring_sql.RETENTION_CASES,
    ),
    orders.stream_churn_labels: ("shop_orders", orders_sql.LIVE_LABELS),
    orders.stream_order_files: ("csv_lines", orders_sql.INGESTED_ORDERS),
}


def delete_checkpoint_commit(out_dir: str, batch_id: int) -> None:
    """Delete a batch's commit file to force a replay, simulating a crash after the sink write."""
    (commits_dir,) = Path(out_dir).rglob("commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def build_request(
    request_id: int, event_time: datetime, total_orders: int = 1
) -> tuple:
    return (
        request_id,
        event_time,
        f'{{"total_orders": {total_orders}, "country_encoded": 1}}',
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_stream_matches_batch_after_restart_and_replay(
    spark, tiny, tmp_path, out_dir, job
):
    source_name, reference_sql = STREAMS[job]
    data_dir = copy_tables(tiny, tmp_path, *STATIC_TABLES)
    source_table = read_arrow_table(tiny, source_name)
    early_indices, late_indices = np.array_split(
        np.random.default_rng(3).permutation(source_table.num_rows), 2
    )

    append_rows(tmp_path, source_name, source_table.take(early_indices))
    assert_matches_sql(job(spark, data_dir, out_dir), reference_sql, data_dir)

    delete_checkpoint_commit(out_dir, 0)
    append_rows(tmp_path, source_name, source_table.take(late_indices))
    if source_name.startswith("prediction"):
        append_rows(tmp_path, source_name, source_table.take(early_indices[:60]))
    assert_matches_sql(job(spark, data_dir, out_dir), reference_sql, data_dir)


def test_streams_single_file_and_records_validation_errors(spark, tiny, out_dir):
    serving.stream_score_requests(spark, tiny, out_dir)
    rejected = read_arrow_table(out_dir, "refused_requests").select(
        ["request_id", "errors"]
    )
    invalid_requests_sql = (
        f"SELECT request_id, errors FROM ({VALIDATED_REQUESTS}) WHERE NOT is_valid"
    )
    assert collect_sorted_rows(rejected) == collect_sorted_rows(
        query(invalid_requests_sql, tiny)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_keeps_earliest_line_when_it_arrives_late(
    spark, tmp_path, out_dir
):
    # Synthetic input: a duplicate order and invalid lines arrive before the order's first line.
    for lines in ([(5, "1,,,late,"), (6, "x,,,,"), (7, ",,,,")], [(2, "1,,,,3")]):
        append_rows(
            tmp_path, "csv_lines", [(n, 1, "orders.csv", n, text) for n, text in lines]
        )
        ingested_df = orders.stream_order_files(spark, str(tmp_path), out_dir)
    assert collect_sorted_rows(ingested_df) == [(1, 1, 2, None, None, None, 3)]
    quarantine = read_arrow_table(out_dir, "order_quarantine").select(
        ["line_text", "fault"]
    )
    assert collect_sorted_rows(quarantine) == [
        (",,,,", "null_key"),
        ("x,,,,", "malformed"),
    ]


def test_hourly_windows_count_late_requests_once_and_ignore_session_time_zone(
    spark, tmp_path, out_dir, configure
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    dst_gap_hour = datetime(2024, 3, 31, 2)
    future_hour = datetime(2030, 1, 1)
    duplicate_request = build_request(1, dst_gap_hour.replace(minute=30))
    for batch in (
        [duplicate_request, build_request(3, future_hour)],
        [duplicate_request, (2, dst_gap_hour, None)],
    ):
        data_dir = append_rows(tmp_path, "prediction_requests", batch)
        hourly_df = serving.stream_request_rejections(spark, data_dir, out_dir)
    assert collect_sorted_rows(hourly_df) == [
        (dst_gap_hour, 2, 1, 1, 0.5),
        (future_hour, 1, 0, 0, 0.0),
    ]


def test_daily_drift_requires_baseline(spark, tiny, tmp_path):
    append_rows(tmp_path, "feature_store", [{"customer_id": 1}])
    with pytest.raises(EmptyInputError):
        monitoring.stream_daily_drift(
            spark, copy_tables(tiny, tmp_path, "prediction_log")
        )


class Service:
    """Append scoring requests dated September 2024 and run the retraining loop on them."""

    def __init__(self, spark, tiny: str, folder: Path, out_dir: str):
        self._spark = spark
        self._out_dir = out_dir
        self._ids = count()
        self._data_dir = copy_tables(tiny, folder, *STATIC_TABLES, "shop_orders")
        log_order_counts = (
            read_arrow_table(tiny, "feature_store")["total_orders"]
            .drop_null()
            .to_numpy()[:300]
        )
        self.usual = np.rint(np.expm1(log_order_counts)).astype(int).tolist()
        self.first_version = load_production_model(spark, tiny).version
        self.next_version = (
            max(read_arrow_table(tiny, "model_versions")["model_version"].to_pylist())
            + 1
        )

    def arrive(self, day: int, order_counts: list[int]) -> None:
        requests = [
            build_request(next(self._ids), datetime(2024, 9, day), total_orders)
            for total_orders in order_counts
        ]
        append_rows(self._data_dir, "prediction_requests", requests)

    def run(self) -> list[tuple]:
        report_df = retraining.closed_retraining_loop(
            self._spark, self._data_dir, self._out_dir
        )
        return [
            (day.day, *rest)
            for day, *rest in collect_sorted_rows(report_df.drop("psi"))
        ]


@pytest.fixture
def service(spark, tiny, tmp_path, out_dir) -> Service:
    return Service(spark, tiny, tmp_path, out_dir)


def test_drift_on_low_volume_day_retrains_once_despite_crash_and_replay(
    spark, service, out_dir, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    old_version = service.first_version
    new_version = service.next_version
    service.arrive(1, service.usual)
    service.arrive(2, [40] * 5)
    service.arrive(3, [40] * 300)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(publishing, "expose_baseline", simulate_crash)
        service.run()
    assert load_production_model(spark, out_dir).version == new_version
    assert "run_baselines" in publishing.current_baseline(spark, "", out_dir)

    recovered_report = service.run()
    assert recovered_report == [
        (1, old_version, 300, False, None, "stable"),
        (2, old_version, 5, True, new_version, "retrained"),
        (3, new_version, 300, True, None, "awaiting_new_data"),
    ]
    delete_checkpoint_commit(out_dir, 0)
    service.arrive(4, [40] * 300)
    assert service.run() == [
        *recovered_report,
        (4, new_version, 300, True, None, "awaiting_new_data"),
    ]
    assert (
        read_arrow_table(f"{out_dir}/retraining_loop", "scored_requests").num_rows
        == 905
    )
    assert load_production_model(spark, out_dir).version == new_version
    assert read_arrow_table(out_dir, "model_runs").num_rows == 3 and read_arrow_table(
        out_dir, "drift_baseline"
    )


def test_drift_from_late_requests_triggers_retraining(spark, service, out_dir):
    old_version = service.first_version
    new_version = service.next_version
    for day in (1, 2):
        service.arrive(day, service.usual)
    assert [outcome for *_, outcome in service.run()] == ["stable", "stable"]

    for day in (1, 2, 3):
        service.arrive(day, [40] * 800)
    assert service.run() == [
        (1, old_version, 1100, True, new_version, "retrained"),
        (2, old_version, 1100, True, None, "already_replaced"),
        (3, new_version, 800, True, None, "awaiting_new_data"),
    ]
    assert load_production_model(spark, out_dir).version == new_version
