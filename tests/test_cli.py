"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

from holdfast.cli import JOBS, build_parser, main
from holdfast.plans.labels import churn_window_sensitivity
from tests.support import assert_same_rows


def test_passes_typed_options_to_job(spark, tiny, out_dir):
    options = ["--as-of", "2024-01-31", "--windows", "7", "14", "--save", out_dir]
    assert main(["churn_window_sensitivity", tiny, *options]) == 0
    expected = churn_window_sensitivity(
        spark, tiny, as_of=date(2024, 1, 31), windows=[7, 14]
    )
    assert_same_rows(spark.read.parquet(out_dir), expected)


def test_parses_jdbc_properties_as_json():
    arguments = [
        "extract_from_database",
        "jdbc:derby:shop",
        "--properties",
        '{"fetchsize": "5"}',
    ]
    assert build_parser().parse_args(arguments).properties == {"fetchsize": "5"}


def test_missing_input_prints_error_and_returns_exit_code_one(spark, tmp_path, capsys):
    assert main(["churn_labels", str(tmp_path)]) == 1
    assert "Input does not exist" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
