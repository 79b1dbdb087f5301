"""Corpus fixtures for the operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import (
    LABELS_SCHEMA,
    edge_case_documents,
    write_test_table,
    read_fixture_rows,
    make_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_test_table(
        tmp_path_factory.mktemp("odd"), "documents", edge_case_documents()
    )


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> DataFrame:
    return with_conflicting_columns(spark.read.parquet(f"{odd_dir}/documents.parquet"))


@pytest.fixture(scope="session")
def planted(tmp_path_factory, small) -> str:
    """Write the fixture documents and labels, plus copies of long texts with a fake AWS key added."""
    data_dir = tmp_path_factory.mktemp("planted")
    docs = [tuple(row.values()) for row in read_fixture_rows(small, "documents")]
    longest_docs = sorted(docs, key=lambda doc: len(doc[1]))[-10:]
    near_duplicates = [
        (10_000 + doc_id, f"{text} AKIA{'MADEUP00' * 2}", *rest)
        for doc_id, text, *rest in longest_docs
    ]
    labels = [
        (row["doc_id"], row["toxic"]) for row in read_fixture_rows(small, "labels")
    ]
    write_test_table(data_dir, "labels", labels, LABELS_SCHEMA)
    return write_test_table(data_dir, "documents", docs + near_duplicates)


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return make_df(spark, [])
