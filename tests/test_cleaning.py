"""Tests for cleaning, encoding, profiling and feature validation on small hand-written tables."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from holdfast.errors import MissingColumnsError, ValidationError
from holdfast.operators.cleaning import (
    drop_redundant,
    filter_iqr,
    impute_mode,
    normalize_column_names,
)
from holdfast.operators.encoding import encode_categories
from holdfast.operators.profiling import (
    correlation_matrix,
    describe_numeric,
    flag_correlated_columns,
)
from holdfast.operators.validation import require_valid_features
from holdfast.plans import features
from holdfast.sources.tables import create_local_table
from tests.support import append_rows, read_arrow_table, collect_sorted_rows


def create_df(spark, schema: str, rows: list):
    column_names = [column.split()[0] for column in schema.split(", ")]
    records = (
        dict(zip(column_names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    )
    return create_local_table(spark, records, schema)


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1, 2")
    assert normalize_column_names(df.toDF(" Signup Date ", "A  B")).columns == [
        "signup_date",
        "a__b",
    ]
    with pytest.raises(ValidationError, match="country"):
        normalize_column_names(df.toDF("Country", "country "))


@pytest.mark.parametrize("last, stays", [(7, True), (8, False)])
def test_iqr_upper_bound_is_inclusive(spark, last, stays):
    filtered_df = filter_iqr(create_df(spark, "x int", [1, 2, 3, 4, last, None]), "x")
    assert collect_sorted_rows(filtered_df) == [
        (1,),
        (2,),
        (3,),
        (4,),
        *[(last,)] * stays,
    ]


def test_iqr_bounds_are_exact_for_decimals(spark):
    totals = [
        Decimal(text)
        for text in ("-0.21", "-0.20", "0.10", "0.15", "0.20", "0.25", "0.30")
    ]
    df = create_df(
        spark, "x decimal(12,2)", [*totals, Decimal("0.60"), Decimal("0.61")]
    )
    assert [x for (x,) in collect_sorted_rows(filter_iqr(df, "x"))] == [
        *totals[1:],
        Decimal("0.60"),
    ]


def test_category_codes_follow_unicode_code_point_order(spark):
    sorted_categories = [" UK", "Éire", "UK", "USA", "uk", "Éire", "Ａ", "\U0001f30d"]
    df = create_df(spark, "country string", [None, "", *reversed(sorted_categories)])
    expected = [
        (None, -1),
        ("", -1),
        *((name, code) for code, name in enumerate(sorted_categories)),
    ]
    assert collect_sorted_rows(encode_categories(df, "country")) == expected


def test_impute_mode_breaks_ties_by_smallest_value(spark):
    rows = [("b", True, None), ("a", False, None), (None, None, None), ("", None, "")]
    imputed_df = impute_mode(
        create_df(spark, "x string, y boolean, z string", rows), ["x", "y", "z"]
    )
    assert collect_sorted_rows(imputed_df) == [
        *[("a", False, None)] * 3,
        ("b", True, None),
    ]


def test_describe_numeric_interpolates_quantiles_and_skips_missing_values(spark):
    df = create_df(
        spark, "x double, flag boolean", [1.0, 2.0, 3.0, 4.0, None, math.nan]
    )
    (profile,) = collect_sorted_rows(describe_numeric(df))
    assert profile == pytest.approx(("x", 4, 2.5, 1.290994, 1.0, 1.75, 2.5, 3.25, 4.0))


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "id AS x", "-2 * id AS y", "0.1D AS z"
    )
    matrix = {
        (a, b): abs_corr
        for a, b, _, abs_corr in collect_sorted_rows(correlation_matrix(df))
    }
    assert matrix["x", "y"] == matrix["y", "x"] == pytest.approx(1)
    assert matrix["x", "z"] is None and matrix["z", "z"] is None
    assert drop_redundant(df, flag_correlated_columns(df)).columns == ["x", "z"]
    assert (
        drop_redundant(df, flag_correlated_columns(df, protect=["y"])).columns
        == df.columns
    )


def test_transform_features_keeps_first_labelled_row_per_customer(spark, tmp_path):
    column_names = ("customer_id", "signup_date", "country", "total_orders", "churned")
    rows = [
        (1, "2021-03-09", "Gone", 1, None),
        (1, "2021-03-09", "B", -4, 2),
        (1, "2022-04-09", "Gone", 9, 0),
        (None, "2021-02-30", "A", None, 1),
        (None, "2022-04-09", "Gone", 9, 0),
        (2, "2021-3-9", "", 3, 0),
        (3, "2021-03-09\n", None, 3, 0),
    ]
    history = [
        {"row_id": n, **dict(zip(column_names, row))} for n, row in enumerate(rows)
    ]
    data_dir = append_rows(tmp_path, "customer_history", reversed(history))
    assert collect_sorted_rows(features.transform_features(spark, data_dir)) == [
        (None, None, None, 1, 2020, 1, 0),
        (1, None, 0, 2, 2021, 3, 1),
        (2, None, 3, 0, 2020, 1, -1),
        (3, None, 3, 0, 2020, 1, -1),
    ]


def test_transform_features_reports_missing_columns(spark, tiny, tmp_path):
    history = read_arrow_table(tiny, "customer_history").drop_columns(
        ["total_orders", "churned"]
    )
    with pytest.raises(MissingColumnsError, match=r"\['churned', 'total_orders'\]"):
        features.transform_features(
            spark, append_rows(tmp_path, "customer_history", history)
        )


@pytest.mark.parametrize(
    "rows, failure",
    [
        ([], "non_empty"),
        ([(1, 2), (1, 0)], "binary_label"),
        ([(1, None)], "binary_label"),
        ([(None, 1), (None, 0)], "unique_customer"),
    ],
)
def test_feature_validation_reports_first_failed_check(spark, rows, failure):
    with pytest.raises(ValidationError, match=failure):
        require_valid_features(
            create_df(spark, "customer_id bigint, churned int", rows)
        )


def test_feature_table_reuses_checkpoints_only_for_unchanged_inputs(
    spark, tmp_path, out_dir
):
    def list_checkpoint_files() -> set:
        return set((tmp_path / "out" / "feature_table_steps").rglob("part-*"))

    append_rows(tmp_path, "shop_customers", [(1,)])
    data_dir = append_rows(
        tmp_path, "shop_orders", [(1, 1, datetime(2024, 8, 1), "completed")]
    )
    initial_rows = collect_sorted_rows(
        features.build_feature_table(spark, data_dir, out_dir)
    )
    initial_files = list_checkpoint_files()
    assert initial_rows == [(1, None, 1, 0, 2020, 1, -1)]
    assert (
        collect_sorted_rows(features.build_feature_table(spark, data_dir, out_dir))
        == initial_rows
    )
    assert list_checkpoint_files() == initial_files

    later_df = features.build_feature_table(
        spark, data_dir, out_dir, as_of=date(2025, 1, 1)
    )
    assert later_df.first().churned == 1
    append_rows(tmp_path, "shop_orders", [(2, 1, None, "completed")])
    assert (
        features.build_feature_table(spark, data_dir, out_dir).first().total_orders == 2
    )

    append_rows(tmp_path, "shop_customers", [(1,)])
    with pytest.raises(ValidationError, match="unique_customer"):
        features.build_feature_table(spark, data_dir, out_dir)
    assert read_arrow_table(out_dir, "feature_table").num_rows == 1
