"""Tests for parallelizing random forest training across Spark tasks."""

from holdfast.models import forest
from holdfast.models.training import fit_forest, prepare_examples


def test_distributing_trees_across_idle_cores_produces_same_forest(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id % 11 AS x", "id % 7 AS y", "int(id % 3 = 0) AS churned"
    )
    examples = prepare_examples(df, ["x", "y"])
    partition_counts = []
    original_count_bins = forest._count_bins

    def count_bins_spy(binned_df, *args):
        partition_counts.append(binned_df.rdd.getNumPartitions())
        return original_count_bins(binned_df, *args)

    monkeypatch.setattr(forest, "_count_bins", count_bins_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    baseline_model = fit_forest(examples, trees=7, depth=2)
    monkeypatch.setattr(forest, "_DRAWS_WORTH_A_TASK", 1)
    assert fit_forest(examples, trees=7, depth=2).nodes == baseline_model.nodes
    assert partition_counts == [2, 2, 6, 6]
