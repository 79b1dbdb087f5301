"""Tests for Hilbert curve sharding."""

import re
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.support import edge_case_documents, read_fixture_rows, make_df
from tests.support import recorded_plans, collect_sorted_rows


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{axis}" for axis in range(dimensions)]
    grid = spark.range(2 ** (dimensions * bits)).selectExpr(
        *(
            f"int(shiftright(id, {n * bits}) % {2**bits}) AS {axis}"
            for n, axis in enumerate(axes)
        )
    )
    indexed_df = hilbert_index(grid.withColumn("cell", F.array(*axes)), axes, bits)
    curve_indices, cells = zip(
        *collect_sorted_rows(indexed_df.select("curve_index", "cell"))
    )
    assert curve_indices == tuple(range(2 ** (dimensions * bits)))
    assert all(sum(abs(x - y) for x, y in zip(*step)) == 1 for step in pairwise(cells))


def test_curve_shards_assigns_balanced_ranges_without_python_udfs(spark, small):
    with recorded_plans(spark) as plans:
        rows = jobs.curve_shards(spark, small).collect()
    plan_text = "".join(plans)
    assert "crc32" in plan_text and not re.search(
        "EvalPython|InPandas|InArrow|SinglePartition", plan_text
    )
    assert_balanced_contiguous_shards(rows, 40)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_fixture_rows(small, "documents")
    }
    expected = {
        n: (len(text) + 16, zlib.crc32(text), "rows", None) for n, text in texts.items()
    }
    assert {
        r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows
    } == expected


def test_single_hot_key_is_split_across_shards_by_weight(spark, nothing_is_small):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "'same' AS source", "id % 50 + 1 AS bytes"
    )
    sharded_df = assign_shards(docs, ["source"], 7, weight=F.col("bytes"))
    sizes = [
        size
        for _, size in collect_sorted_rows(sharded_df.groupBy("shard").sum("bytes"))
    ]
    assert len(sizes) == 7 and all(abs(size - sum(sizes) / 7) <= 50 for size in sizes)
    assert [
        n for *_, n in collect_sorted_rows(sharded_df.select("shard", "slot", "doc_id"))
    ] == list(range(5000))


def test_written_shards_allow_data_skipping_on_either_dimension(spark, out_dir):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "pow(id DIV 64, 3) AS y"
    )
    write_shards(docs, out_dir, ["x", "y"], 16)
    assert collect_sorted_rows(
        spark.read.parquet(out_dir).drop("shard")
    ) == collect_sorted_rows(docs)
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in Path(out_dir).glob("*/*.parquet")
    ]
    assert [row_group.num_rows for row_group in row_groups] == [256] * 16
    for column, filter_value in ((1, 20), (2, 27.0)):
        column_stats = [row_group.column(column).statistics for row_group in row_groups]
        assert (
            sum(stats.min <= filter_value <= stats.max for stats in column_stats) == 4
        )


def test_assigns_slot_to_every_edge_case_row(odd):
    sharded_df = assign_shards(odd.drop("text"), ["source", "lang"], 5)
    assert sharded_df.columns.count("shard") == 1
    rows = sharded_df.collect()
    assert len(rows) == len(edge_case_documents()) and {
        row["rank"] for row in rows
    } == {"own"}
    assert_balanced_contiguous_shards(rows, 5)


def test_handles_fewer_rows_than_shards_and_empty_input(spark, odd_dir, nothing):
    rows = jobs.curve_shards(spark, odd_dir).collect()
    assert_balanced_contiguous_shards(rows, 40)
    assert [(row.size, row.text_crc32) for row in rows if row.doc_id == 2] == [(16, 0)]
    assert assign_shards(nothing, ["source", "lang", "text"], 3).count() == 0


def test_all_null_dimensions_fall_back_to_doc_id_order(spark):
    sharded_df = assign_shards(
        make_df(spark, [(2,), (None,), (1,)]), ["source", "lang", "text"], 3
    )
    assert collect_sorted_rows(sharded_df.select("doc_id", "shard")) == [
        (None, 0),
        (1, 1),
        (2, 2),
    ]
