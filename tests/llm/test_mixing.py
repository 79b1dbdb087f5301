"""Tests for mixing sources to target weights."""

import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.mixing import count_copies, measure_documents, mix_sources, plan_mix
from tests.llm.support import edge_case_documents, read_fixture_rows
from tests.support import recorded_plans, collect_sorted_rows


def compute_expected_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_mix_meets_targets(rows: list, documents: list[tuple]) -> None:
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for text, source in documents:
        word_count = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source_sizes[source] += word_count
        max_doc_sizes[source] = max(max_doc_sizes[source], word_count)
    targets = compute_expected_targets(source_sizes)
    assert len(rows) == len(documents)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_job_meets_all_targets_without_python_udfs(spark, small):
    with recorded_plans(spark) as plans:
        rows = jobs.source_mix(spark, small).collect()
    plan_text = "".join(plans)
    assert "regexp" in plan_text and not re.search(
        "EvalPython|InPandas|InArrow|NestedLoop", plan_text
    )
    documents = [
        (row["text"], row["source"]) for row in read_fixture_rows(small, "documents")
    ]
    assert_mix_meets_targets(rows, documents)


def test_edge_case_rows_meet_targets_with_null_source_sorted_last(spark, odd_dir):
    documents = [(text, source) for _, text, _, source in edge_case_documents()]
    assert_mix_meets_targets(jobs.source_mix(spark, odd_dir).collect(), documents)


def test_thresholds_match_full_sort_and_are_monotonic_in_budget(
    spark, nothing_is_small
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id % 10 = 0, 'rare', 'hot') AS source"
    )
    measured = measure_documents(docs, size=F.col("doc_id") % 7 + 1)
    plan = plan_mix(measured, {"hot": 8, "rare": 1}, [0.1, 0.5, 1.3], max_epochs=2)
    copy_counts = count_copies(measured, plan).toPandas().sort_values("position")
    for _, group in copy_counts.groupby(["source", "budget"]):
        target = group["target"].iloc[0]
        source_size = group["source_size"].iloc[0]
        midpoints = group["size"].cumsum() - group["size"] / 2
        assert (
            group["copies"]
            == target // source_size + (midpoints <= target % source_size)
        ).all()
    by_budget = copy_counts.pivot(index="doc_id", columns="budget", values="copies")
    assert (by_budget[0.1] <= by_budget[0.5]).all() and (
        by_budget[0.5] <= by_budget[1.3]
    ).all()


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(odd):
    mixed = mix_sources(odd, {"ä": 1, None: 1}, budget=1.0, max_epochs=3)
    assert mixed.dtypes == odd.dtypes
    expected = [(doc_id, "own") for doc_id in (None, 4, 7) for _ in range(3)]
    assert collect_sorted_rows(mixed.select("doc_id", "copies")) == expected


def test_mix_is_independent_of_partitioning(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    original_mix, repartitioned_mix = (
        mix_sources(df, [2, 1], 0.5) for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(original_mix.select("doc_id")) == collect_sorted_rows(
        repartitioned_mix.select("doc_id")
    )


def test_empty_input_returns_no_rows_and_negative_weights_raise(nothing):
    assert mix_sources(nothing, [1]).count() == 0
    with pytest.raises(ValueError, match="weight"):
        mix_sources(nothing, [1, -1])
