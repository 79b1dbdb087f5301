"""Tests for running corpus jobs from the command line."""

from holdfast.cli import discover_jobs, main
from holdfast.llm import jobs
from tests.support import collect_sorted_rows


def test_cli_passes_options_to_corpus_job(spark, tiny, out_dir):
    assert (
        main(
            ["curve_shards", tiny, "--shards", "2", "--save", out_dir],
            discover_jobs(jobs),
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(out_dir).select("shard").distinct()
    ) == [(0,), (1,)]
