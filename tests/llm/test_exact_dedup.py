"""Tests for exact deduplication."""

from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from holdfast.llm.jobs_sql import EXACT_DUPLICATES
from tests.llm.support import run_sql, write_test_table
from tests.support import assert_same_rows, collect_sorted_rows

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_job_matches_reference_sql(spark, small):
    expected = run_sql(EXACT_DUPLICATES, small, "documents")
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.exact_duplicates(spark, small), expected)


def test_keeps_longest_text_by_code_points_then_smallest_id(spark, tmp_path):
    texts = [
        (1, "ab"),
        (3, "a\tb"),
        (2, "a b"),
        (4, "a b"),
        (5, None),
        (6, "\x0b"),
        (7, "AB"),
    ]
    result = jobs.exact_duplicates(
        spark, write_test_table(tmp_path, "documents", texts)
    )
    groups_by_doc = {
        row.doc_id: (row.keep_id, row.group_size) for row in result.collect()
    }
    assert groups_by_doc == {
        1: (2, 3),
        2: (2, 3),
        3: (2, 3),
        4: (4, 1),
        5: (6, 2),
        6: (6, 2),
        7: (7, 1),
    }


def test_groups_correctly_with_hash_collisions_and_skew(spark, nothing_is_small):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id DIV 3)) AS text"
    )
    result = find_exact_duplicates(
        docs, content_hash=lambda content: F.crc32(content) % 2
    )
    keep_ids = {n: 0 if n % 3 == 0 else n - n % 3 + 1 for n in range(6000)}
    expected = [
        (n, keep_id, 2 if keep_id else 2000, n == keep_id)
        for n, keep_id in keep_ids.items()
    ]
    assert collect_sorted_rows(result.select(DEDUP_RESULT_COLUMNS)) == expected


def test_finds_duplicates_in_edge_case_rows(odd):
    assert collect_sorted_rows(
        find_exact_duplicates(odd).select(DEDUP_RESULT_COLUMNS)
    ) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (-(2**63), -(2**63), 1, True),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        *((n, n, 1, True) for n in (4, 5, 6, 7)),
        *[(8, 8, 2, True)] * 2,
    ]


def test_drop_preserves_columns_and_deduplicates_identical_rows(odd):
    deduped_df = drop_exact_duplicates(odd)
    assert deduped_df.dtypes == odd.dtypes
    expected_ids = [None, -(2**63), 1, 2, 4, 5, 6, 7, 8]
    assert collect_sorted_rows(deduped_df.select("doc_id", "kept")) == [
        (doc_id, "own") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_rows(nothing):
    assert drop_exact_duplicates(nothing).count() == 0
