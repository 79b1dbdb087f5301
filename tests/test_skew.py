"""Tests that joins and row indexing stay correct and balanced without broadcast or collect."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators.lookup import lookup_join
from holdfast.operators.ranking import with_row_index
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

NUM_ROWS = 24_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table split evenly between hot key 7, null keys and distinct keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(0, NUM_ROWS, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(NUM_ROWS // 2).selectExpr(
        "nullif(id, 0) AS key", "string(id) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(facts, names, nothing_is_small, how):
    salted_df = lookup_join(facts, names, ["key"], how)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, facts.join(names, "key", how).select(salted_df.columns))


def test_null_safe_join_matches_hot_null_key(facts, names, nothing_is_small):
    joined_df = lookup_join(facts, names, ["key"], null_safe=True)
    assert collect_sorted_rows(
        joined_df.where("key IS NULL").groupBy("name").count()
    ) == [("0", NUM_ROWS // 3)]


def test_hot_keys_are_distributed_across_partitions(facts, names, nothing_is_small):
    joined_df = lookup_join(facts, names, ["key"], "left")
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("part")).groupBy("part").count()
    )
    assert (
        max(size for _, size in collect_sorted_rows(partition_sizes_df)) < NUM_ROWS / 3
    )


def test_small_lookup_table_is_broadcast(facts, names):
    plan = get_physical_plan(lookup_join(facts, names, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_row_index_is_contiguous_across_range_partitions(spark, nothing_is_small):
    unsorted_df = spark.range(5000).selectExpr("id * 37 % 5000 AS place")
    assert collect_sorted_rows(with_row_index(unsorted_df, ["place"], "number")) == [
        (n, n) for n in range(5000)
    ]
