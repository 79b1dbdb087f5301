"""Tests for the pipeline from raw documents to packed sequences."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from holdfast.operators.staging import stage
from tests.llm.support import (
    LABELS_SCHEMA,
    edge_case_documents,
    write_test_table,
    read_fixture_rows,
)
from tests.support import list_scratch_dirs


def collect_stage_outputs(spark, docs, data_dir: str) -> list[list]:
    outputs, input_dtypes = [], docs.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir))
        outputs.append(docs.collect())
    return outputs


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_every_stage_transforms_its_input(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    cleaned, exact_deduped, near_deduped, mixed, pieces = collect_stage_outputs(
        spark, docs, planted
    )

    cleaned_ids = ids(cleaned)
    confusion_matrix = Counter(
        (r["toxic"], r["doc_id"] in cleaned_ids)
        for r in read_fixture_rows(planted, "labels")
    )
    assert (
        confusion_matrix[1, False] > 4 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
    )
    normalized_texts = [
        [re.sub(r"(?a)\s", "", row.text) for row in rows]
        for rows in (cleaned, exact_deduped)
    ]
    assert sorted(normalized_texts[1]) == sorted(set(normalized_texts[0]))
    assert ids(near_deduped) < ids(exact_deduped) < cleaned_ids
    assert ids(mixed).keys() < ids(near_deduped).keys() and set(
        ids(mixed).values()
    ) == {1, 2}
    assert ids([piece for piece in pieces if piece.start == 0]) == ids(mixed)


def test_all_stages_handle_edge_case_rows(spark, odd, tmp_path):
    write_test_table(tmp_path, "documents", edge_case_documents())
    outputs = collect_stage_outputs(
        spark,
        odd,
        write_test_table(tmp_path, "labels", [(1, 0), (2, None)], LABELS_SCHEMA),
    )
    assert [len(rows) for rows in outputs[:3]] == [12, 8, 7]
    assert ids([piece for piece in outputs[4] if piece.start == 0]) == ids(outputs[3])


def test_interrupted_run_resumes_after_completed_stages(
    spark, tmp_path, out_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    write_test_table(tmp_path, "documents", [(1, "one text"), (2, "one  text")])
    data_dir = write_test_table(tmp_path, "labels", [], LABELS_SCHEMA)
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, out_dir)

    scratch_dirs = list_scratch_dirs(spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert ids(corpus_pipeline.run(spark, data_dir, out_dir).collect()) == {2: 2}
    assert list_scratch_dirs(spark) == scratch_dirs


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0)]])
def test_empty_corpus_returns_no_pieces(spark, tmp_path, labels):
    write_test_table(tmp_path, "labels", labels, LABELS_SCHEMA)
    assert (
        corpus_pipeline.run(
            spark, write_test_table(tmp_path, "documents", [])
        ).collect()
        == []
    )
