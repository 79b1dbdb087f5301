"""Tests that upserts are applied exactly once despite interrupted writes and retries."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.plans.order_stats import merge_order_batch, merge_order_stats
from holdfast.sources import keyed_table
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import BIGINT, TEXT, schema_of
from holdfast.sources.storage import stored_bytes
from holdfast.sources.tables import create_local_table
from tests.support import append_rows, get_physical_plan, collect_sorted_rows

SCHEMA = schema_of(key=BIGINT, total=BIGINT, note=TEXT)


def open_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SCHEMA, ["key"], {"total": F.sum("total")})


def batch(spark, *rows: tuple):
    return create_local_table(
        spark, (dict(zip(SCHEMA.names, row)) for row in rows), SCHEMA
    )


def get_active_data_dirs(table: KeyedTable) -> set[str]:
    return {path.rsplit("/", 1)[0] for path in table.read().inputFiles()}


def test_merges_column_values_across_compactions(spark, out_dir, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 2)
    table = open_table(spark, out_dir)
    assert collect_sorted_rows(table.read()) == []
    for step, note in enumerate(["a", "b", "c", None], start=1):
        table.upsert(f"day/{step}", batch(spark, (0, 1, note), (step, 5, "own")))
        inserted_rows = [(key, 5, "own") for key in range(1, step + 1)]
        assert collect_sorted_rows(table.read()) == [(0, step, note), *inserted_rows]
        assert len(get_active_data_dirs(table)) <= 2


def test_small_upserts_do_not_rewrite_large_base_commit(spark, out_dir):
    table = open_table(spark, out_dir)
    table.upsert("base", spark.range(200_000).selectExpr("id AS key", "1L AS total"))
    assert "Exchange" not in get_physical_plan(table.read())
    base_dirs = get_active_data_dirs(table)
    base_bytes = stored_bytes(spark, out_dir)
    for step in range(40):
        table.upsert(f"small-{step}", batch(spark, (step % 2, 1, str(step))))
    assert (
        base_dirs < get_active_data_dirs(table)
        and len(get_active_data_dirs(table)) <= keyed_table.MAX_LIVE_COMMITS
    )
    assert stored_bytes(spark, out_dir) < 1.2 * base_bytes
    assert collect_sorted_rows(table.read().where("key < 3")) == [
        (0, 21, "38"),
        (1, 21, "39"),
        (2, 1, None),
    ]


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, out_dir, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    open_table(spark, out_dir).upsert("first", batch(spark, (1, 1, "a")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "create_marker", fail_commit)
        open_table(spark, out_dir).upsert("second", batch(spark, (1, 10, "b")))
    assert collect_sorted_rows(open_table(spark, out_dir).read()) == [(1, 1, "a")]

    for _ in range(2):
        open_table(spark, out_dir).upsert("second", batch(spark, (1, 10, "b")))
    assert collect_sorted_rows(open_table(spark, out_dir).read()) == [(1, 11, "b")]


def test_commits_are_visible_across_sequential_writers(spark, out_dir):
    writer_a = open_table(spark, out_dir)
    writer_b = open_table(spark, out_dir)
    writer_a.upsert("x=[a]*", batch(spark, (1, 1, "a")))
    writer_b.upsert("[a]*", batch(spark, (1, 10, "b")))
    writer_b.upsert("x=[a]*", batch(spark, (1, 100, "c")))
    assert collect_sorted_rows(writer_a.read()) == [(1, 11, "b")]


def test_merge_handles_out_of_order_and_duplicate_batches(spark, tmp_path, out_dir):
    march = datetime(2024, 3, 1)
    june = datetime(2024, 6, 1)
    batches = {
        "june": [
            (1, 7, june, "completed", Decimal("1.00")),
            (2, 7, june, "returned", Decimal(9)),
        ],
        "march": [
            (3, 7, march, "completed", Decimal(2)),
            (4, 7, march, "completed", Decimal(6)),
        ],
        "undated": [(5, 7, None, "completed", None), (6, 8, None, "completed", None)],
    }
    for batch_id, orders in batches.items():
        append_rows(tmp_path / batch_id, "shop_orders", orders)
    for batch_id in ("june", "undated", "june", "march"):
        stats_df = merge_order_batch(
            spark, f"{tmp_path}/{batch_id}/shop_orders.parquet", out_dir, batch_id
        )
    assert collect_sorted_rows(stats_df) == [
        (7, 4, june, 3.0, 3),
        (8, 1, None, None, 1),
    ]


def test_merge_replaces_only_changed_quarters(spark, tmp_path, out_dir):
    def run_merge(name: str, *orders: tuple) -> tuple[list[tuple], int]:
        rows = [(n, *order, "completed", Decimal(2)) for n, order in enumerate(orders)]
        stats_df = merge_order_stats(
            spark, append_rows(tmp_path / name, "shop_orders", rows), out_dir
        )
        return collect_sorted_rows(stats_df), len(
            list(tmp_path.glob("out/order_stats/commit-*"))
        )

    march, july, august = (datetime(2024, month, 1) for month in (3, 7, 8))
    initial_orders = [(7, march), (7, july), (8, july)]
    assert run_merge("first", *initial_orders) == run_merge("same", *initial_orders)
    expected_with_august = [(7, 3, august, 2.0, 2), (8, 1, july, 2.0, 1)]
    assert run_merge("grown", *initial_orders, (7, august)) == (expected_with_august, 3)
    assert run_merge("returned", (7, march), (7, july)) == ([(7, 2, july, 2.0, 2)], 4)
    assert run_merge("emptied", (7, march)) == ([(7, 1, march, 2.0, 1)], 5)
    assert run_merge("restored", *initial_orders, (7, august)) == (
        expected_with_august,
        6,
    )
