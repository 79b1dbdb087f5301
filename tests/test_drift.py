"""Tests for population stability index (PSI) values and drift check error handling."""

import logging
import math

import pyarrow as pa
import pytest

from holdfast.errors import EmptyInputError, MissingColumnsError, MissingInputError
from holdfast.operators.drift import compare_groups, drift_report
from holdfast.plans import drift
from holdfast.sources.csv_files import infer_csv
from tests.support import append_rows, assert_same_rows

ONE_TO_TEN = list(range(1, 11))
# (baseline values, live values, expected bin count, expected PSI), using at most two bins.
CASES = {
    "against itself": (ONE_TO_TEN, ONE_TO_TEN, 2, 0.0),
    "shifted": (ONE_TO_TEN, [1, 2, 3, 10], 2, 0.25 * math.log(3)),
    "an empty bin gets the floor": (ONE_TO_TEN, [100] * 5, 2, 4.604318),
    "missing values": (
        [*ONE_TO_TEN, None],
        [1, 2, 3, 10, math.nan],
        2,
        0.25 * math.log(3),
    ),
    "an edge belongs to the upper bin": (ONE_TO_TEN, [1, 5.5], 2, 0.0),
    "float noise does not cross an edge": (ONE_TO_TEN, [1, 5.5 - 1e-12], 2, 0.0),
    "a constant baseline": ([3, 3, 3], [50], 1, 0.0),
    "a two-valued baseline": ([0] * 65 + [1] * 35, [1] * 10, 1, 0.0),
    "no live values": (ONE_TO_TEN, [None], None, None),
    "no baseline": ([], [1], None, None),
}


def test_psi_matches_hand_computed_values(spark):
    def build_input_df(field_index: int):
        rows = [
            (name, value) for name, case in CASES.items() for value in case[field_index]
        ]
        return spark.createDataFrame(pa.table(list(zip(*rows)), ["case_name", "x"]))

    report = drift_report(
        compare_groups(build_input_df(0), build_input_df(1), "x", ["case_name"], bins=2)
    ).collect()
    assert {row.case_name for row in report} == CASES.keys()
    for row in report:
        *_, expected_bins, expected_psi = CASES[row.case_name]
        assert (row.bins, row.psi) == (
            expected_bins,
            pytest.approx(expected_psi, abs=1e-6),
        ), row.case_name
        assert row.drifted == (None if expected_psi is None else expected_psi > 0.2)


def test_identical_tables_show_no_drift_at_zero_threshold(spark, tiny, caplog):
    with caplog.at_level(logging.INFO, "holdfast"):
        report_df = drift.drift_check(
            spark, tiny, live=f"{tiny}/feature_store.parquet", threshold=0
        )
    assert (report_df.first().psi, report_df.first().drifted) == (0.0, False)
    assert "total_orders is stable (PSI 0.0000)" in caplog.text


def test_stored_profile_gives_same_result_as_baseline_table(
    spark, tiny, out_dir, caplog
):
    drift.baseline_bins(spark, tiny, out_dir)
    report_df = drift.drift_check(
        spark, tiny, profile=f"{out_dir}/baseline_bins.parquet"
    )
    assert_same_rows(report_df, drift.drift_check(spark, tiny))
    assert f"has drifted (PSI {report_df.first().psi:.4f})" in caplog.text


def test_csv_sample_preserves_nulls_and_shows_no_drift(spark, small, out_dir):
    sample_df = drift.sample_live_log(spark, small, out_dir)
    path = f"{out_dir}/{drift.SAMPLE_FILE}"
    assert_same_rows(infer_csv(spark, path), sample_df.select("total_orders"))
    result = drift.drift_check(spark, small, live=path).first()
    assert 9900 < result.live_rows < 10_000 and result.psi < 0.01


def test_invalid_inputs_raise_specific_errors(spark, tiny, tmp_path):
    append_rows(
        tmp_path, "prediction_log", [{"total_orders": None}, {"total_orders": math.nan}]
    )
    missing_values_path = f"{tmp_path}/prediction_log.parquet"
    with pytest.raises(MissingInputError):
        drift.drift_check(spark, tiny, live=f"{tmp_path}/absent.csv")
    with pytest.raises(MissingColumnsError, match="feature_store.*probability"):
        drift.drift_check(spark, tiny, column="probability")
    with pytest.raises(EmptyInputError, match="live"):
        drift.drift_check(spark, tiny, live=missing_values_path)
    with pytest.raises(EmptyInputError, match="baseline"):
        drift.drift_check(spark, tiny, baseline=missing_values_path)
