"""Tests that splits, folds and samples are exactly sized, unbiased and independent of layout."""

import math
from collections import Counter

import pytest

from holdfast.operators.sampling import sample_rows, split_train_test, stratified_folds
from holdfast.plans import drift, features
from tests.support import (
    append_rows,
    assert_same_rows,
    read_arrow_table,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def rearranged(small, tmp_path_factory) -> str:
    """Write a copy of the feature store with its rows reordered and split across several files."""
    data_dir = tmp_path_factory.mktemp("rearranged")
    table = read_arrow_table(small, "feature_store").sort_by(
        [("signup_month", "descending")]
    )
    for offset in range(0, table.num_rows, 5000):
        append_rows(data_dir, "feature_store", table.slice(offset, 5000))
    return str(data_dir)


@pytest.mark.parametrize("rows", [0, 1, 15, 16])
def test_holdout_size_is_20_percent_rounded_up(spark, rows):
    split_rows = collect_sorted_rows(split_train_test(spark.range(rows), "id"))
    assert len(split_rows) == rows
    assert sum(is_test for _, is_test in split_rows) == -(-rows // 5)


def test_split_is_unbiased_and_deterministic(spark, small, rearranged):
    split_df = features.split_train_test(spark, small)
    assert_same_rows(split_df, features.split_train_test(spark, rearranged))
    assert collect_sorted_rows(split_df) != collect_sorted_rows(
        features.split_train_test(spark, small, seed=7)
    )

    features_pdf = (
        read_arrow_table(small, "feature_store")
        .to_pandas()
        .merge(split_df.toArrow().to_pandas())
    )
    assert features_pdf.is_test.sum() == math.ceil(len(features_pdf) / 5)
    for column in ("churned", "signup_year"):
        for _, group in features_pdf.groupby(column):
            assert abs(group.is_test.mean() - 0.2) < 5 * math.sqrt(0.16 / len(group))


@pytest.mark.parametrize("class_sizes", [(1, 1), (2, 2), (4, 7), (5, 8), (6, 1, 4, 2)])
def test_folds_are_balanced_per_class_and_overall(spark, class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(labels)), "id bigint, churned int")
    fold_assignments = collect_sorted_rows(stratified_folds(df, "id"))
    assert [label for _, label, _ in fold_assignments] == labels
    for label_subset in (set(labels), *({label} for label in labels)):
        fold_sizes = Counter(
            fold for _, label, fold in fold_assignments if label in label_subset
        )
        assert fold_sizes.keys() <= {0, 1, 2}
        assert (
            max(fold_sizes.values()) - min(fold_sizes[fold] for fold in range(3)) <= 1
        )


def test_folds_are_deterministic(spark, small, rearranged):
    assert_same_rows(
        *(
            features.stratified_folds(spark, data_dir)
            for data_dir in (small, rearranged)
        )
    )


def test_sample_has_exact_size_and_is_deterministic(spark, small, rearranged):
    sample_df = drift.sample_live_log(spark, small)
    assert_same_rows(sample_df, drift.sample_live_log(spark, rearranged))
    sampled_rows = set(collect_sorted_rows(sample_df))
    assert len(sampled_rows) == 10_000
    assert sampled_rows <= set(
        collect_sorted_rows(
            read_arrow_table(small, "feature_store").select(sample_df.columns)
        )
    )


def test_sample_larger_than_table_returns_all_rows(spark):
    assert_same_rows(sample_rows(spark.range(7), 100, "id"), spark.range(7))


def test_split_scans_large_input_twice(spark):
    num_rows = 6_000_000
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    split_df = split_train_test(
        spark.range(num_rows).mapInArrow(count_rows, "id long"), "id"
    )
    assert rows_read.value == 2 * num_rows
    assert split_df.where("is_test").count() == num_rows // 5
