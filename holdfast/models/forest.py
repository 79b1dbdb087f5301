"""Train a random forest on aggregated rows, growing all trees one level at a time.

Bootstrap sampling draws each row Poisson(1) times. Rows with the same label and bins form a cell
that no split can separate, and its ``n`` rows are drawn Poisson(n) times in total. One draw per
cell and tree is therefore equivalent to a row-level bootstrap, and cost scales with the cell count.

At each level, tasks build histograms of their cells by node, feature and bin. Spark aggregates the
histograms and selects each node's split, so only the nodes are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.models.model import ModelInput
from holdfast.operators.quantiles import order_statistics
from holdfast.operators.staging import materialize, stage_with_metrics
from holdfast.settings import LABEL
from holdfast.sources.schemas import TREE_NODE

_CELLS_PER_TASK = 20_000
_DRAWS_WORTH_A_TASK = 250_000


def grow_forest(
    tally: DataFrame,
    inputs: Sequence[ModelInput],
    trees: int,
    depth: int,
    bins: int,
    seed: int,
) -> pa.Table:
    """Train unpruned Gini trees on examples weighted by ``copies`` and return their nodes."""
    if trees < 1 or depth < 0 or bins < 2:
        raise ValueError(
            "A forest needs a tree, two bins and a depth that is not negative"
        )
    features = [model_input.feature for model_input in inputs]
    seed = seed % 2**64
    edges = _bin_edges(tally, features, bins)
    cells = _aggregate_binned_examples(tally, features, edges, trees).persist()
    levels = [_init_level(np.arange(trees), np.zeros(trees))]
    try:
        # Even a forest without splits needs one pass to compute the churn rates of its roots.
        for level in range(max(depth, 1)):
            nodes = levels[-1]
            sort_keys = np.random.default_rng([seed, 0, level]).random(
                (len(nodes), len(features))
            )
            feature_subsets = sort_keys.argsort(axis=1)[:, : math.isqrt(len(features))]
            best = _best_splits(
                _count_bins(cells, levels[:-1], feature_subsets, trees, seed)
            )
            best = best.toArrow().sort_by("node").to_pandas().set_index("node")
            nodes.loc[best.index, "share"] = best.share
            splits = best[best.gain > 0]
            if splits.empty or not depth:
                break
            nodes.loc[splits.index, "tested"] = feature_subsets[
                splits.index, splits.choice
            ]
            nodes.loc[splits.index, "cut"] = splits.bin
            nodes.loc[splits.index, "left"] = 2 * np.arange(len(splits))
            churn_rates = splits[["left_share", "right_share"]].to_numpy().ravel()
            levels.append(
                _init_level(nodes.tree.to_numpy()[splits.index].repeat(2), churn_rates)
            )
    finally:
        cells.unpersist()
    return _node_table(levels, inputs, edges)


def _init_level(trees: np.ndarray, churn_rates: np.ndarray) -> pd.DataFrame:
    """Create a level of leaf nodes. Once a node is split, bins up to ``cut`` of feature ``tested``
    go to the child at index ``left`` in the next level, and the rest go to ``left + 1``.
    """
    return pd.DataFrame(
        {"tree": trees, "share": churn_rates, "tested": 0, "cut": 0, "left": -1}
    )


def _bin_edges(
    tally: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return each feature's split candidates: value midpoints, or quantiles if high-cardinality."""
    melted = tally.select(
        F.posexplode(F.array(*features)).alias("feature", "value"), "copies"
    )
    values = materialize(
        melted.groupBy("feature", "value").agg(F.sum("copies").alias("copies"))
    )
    high_cardinality = [
        feature
        for feature, n in values.groupBy("feature").count().collect()
        if n > bins
    ]
    use_quantiles = F.col("feature").isin(high_cardinality)
    candidates = values.where(~use_quantiles).select("feature", "value")
    if high_cardinality:
        ranks = [f"(n - 1) * {step} DIV {bins}" for step in range(1, bins)]
        quantiles = order_statistics(
            values.where(use_quantiles), "value", ranks, ["feature"], "copies"
        )
        candidates = candidates.union(quantiles.select("feature", "value"))
    by_feature = candidates.toArrow().to_pandas().groupby("feature")["value"]
    sorted_values = ((feature, np.unique(vals)) for feature, vals in by_feature)
    return [
        vals if feature in high_cardinality else (vals[:-1] + vals[1:]) / 2
        for feature, vals in sorted_values
    ]


def _aggregate_binned_examples(
    tally: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray], trees: int
) -> DataFrame:
    """Sum ``copies`` by ``bins`` and ``label``, partitioned so that each task has one ``part``.

    Partitioning and row order depend only on the cells, so sampling is deterministic across passes,
    storage layouts and clusters. If cores would otherwise be idle, a part is replicated to several
    tasks, each of which processes every ``tree_step``-th tree starting from its ``first_tree``.
    """

    def bucketize(feature: str, feature_edges: np.ndarray) -> Column:
        return F.size(
            F.filter(F.lit(feature_edges), lambda edge: F.col(feature) > edge)
        )

    label = F.coalesce(
        F.col(LABEL).cast("double"), F.raise_error("A training row has no label")
    )
    bins = F.array(*map(bucketize, features, edges))
    binned = tally.groupBy(bins.alias("bins"), label.alias("label"))
    cells, metrics = stage_with_metrics(
        binned.agg(F.sum("copies").alias("copies")), cells=F.count("*")
    )
    num_parts = max(math.ceil(metrics["cells"] / _CELLS_PER_TASK), 2)
    cores = tally.sparkSession.sparkContext.defaultParallelism
    step = max(
        min(cores, metrics["cells"] * trees // _DRAWS_WORTH_A_TASK) // num_parts, 1
    )
    replicated = cells.select(
        "*",
        F.pmod(F.hash("bins"), F.lit(num_parts)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(step - 1))).alias("first_tree"),
        F.lit(step).alias("tree_step"),
    )
    partition_id = F.col("part") * step + F.col("first_tree")
    return replicated.repartitionById(
        num_parts * step, partition_id
    ).sortWithinPartitions("bins", "label")


def _count_bins(
    cells: DataFrame,
    above: Sequence[pd.DataFrame],
    offered: np.ndarray,
    trees: int,
    seed: int,
) -> DataFrame:
    """Count sampled ``rows`` and ``churned`` rows per part by node, candidate feature and bin."""
    # The closure captures only plain arrays, so executors do not need this package installed.
    splits = [
        level[["tested", "cut", "left"]].to_numpy("int32").T.copy() for level in above
    ]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        part = pa.Table.from_batches(buffered)
        bins = part["bins"].combine_chunks().flatten().to_numpy()
        labels = part["label"].to_numpy()
        copies = part["copies"].to_numpy()
        num_features = len(bins) // len(part)
        num_bins = int(bins.max()) + 1
        for tree in range(
            part["first_tree"][0].as_py(), trees, part["tree_step"][0].as_py()
        ):
            weights = np.random.default_rng(
                [seed, 1, part["part"][0].as_py(), tree]
            ).poisson(copies)
            cell = np.flatnonzero(weights)
            node = np.full(len(cell), tree)
            for split_feature, split_bin, left in splits:
                active = np.flatnonzero(left.take(node) >= 0)
                cell, node = cell.take(active), node.take(active)
                is_right = bins.take(
                    cell * num_features + split_feature.take(node)
                ) > split_bin.take(node)
                node = left.take(node).astype("int64") + is_right
            rows, churned = weights.take(cell), (weights * labels).take(cell)
            for choice, feature in enumerate(offered.take(node, axis=0).T):
                keys = node * num_bins + bins.take(cell * num_features + feature)
                keys, inverse = np.unique(keys, return_inverse=True)
                sums = (
                    np.bincount(inverse, vals).astype("float64")
                    for vals in (rows, churned)
                )
                columns = [
                    np.full(len(keys), choice),
                    *np.divmod(keys, num_bins),
                    *sums,
                ]
                yield pa.record_batch(
                    columns, ["choice", "node", "bin", "rows", "churned"]
                )

    return cells.mapInArrow(
        build_histograms,
        "choice long, node long, bin long, rows double, churned double",
    )


def _best_splits(counts: DataFrame) -> DataFrame:
    """Return each node's churn ``share`` and best split. ``gain`` is positive if impurity drops."""
    totals = (
        counts.repartition("node")
        .groupBy("node", "choice", "bin")
        .agg(F.sum("rows").alias("rows"), F.sum("churned").alias("churned"))
    )
    feature_window = Window.partitionBy("node", "choice")
    stats = totals.withColumns(
        {
            f"{side}_{name}": F.sum(name).over(window)
            for side, window in (
                ("left", feature_window.orderBy("bin")),
                ("all", feature_window),
            )
            for name in ("rows", "churned")
        }
    ).selectExpr(
        "*",
        "all_churned / all_rows AS share",
        "left_churned / left_rows AS left_share",
        "try_divide(all_churned - left_churned, all_rows - left_rows) AS right_share",
    )
    # Within a node, this is proportional to the decrease in Gini impurity.
    gain = "coalesce(left_rows * (all_rows - left_rows) * pow(left_share - right_share, 2), 0)"
    split = "struct(gain, choice, bin, share, left_share, right_share)"
    best = F.expr(f"max_by({split}, struct(gain, -choice, -bin)) AS best")
    return (
        stats.withColumn("gain", F.expr(gain))
        .groupBy("node")
        .agg(best)
        .select("node", "best.*")
    )


def _node_table(
    levels: Sequence[pd.DataFrame],
    inputs: Sequence[ModelInput],
    edges: Sequence[np.ndarray],
) -> pa.Table:
    """Flatten the levels into a node table with per-tree node numbers and scaled thresholds."""
    nodes = pd.concat(levels, ignore_index=True)
    sizes = [len(level) for level in levels]
    nodes["node_no"] = nodes.groupby("tree").cumcount()
    nodes["child"] = nodes.left + np.repeat(np.cumsum(sizes), sizes)
    internal = nodes[nodes.left >= 0]
    scaled_edges = [
        (vals - scaler.center) / scaler.spread for vals, scaler in zip(edges, inputs)
    ]
    left_node = nodes.node_no.to_numpy()[internal.child]
    splits = {
        "feature": np.array([model_input.feature for model_input in inputs], object)[
            internal.tested
        ],
        "threshold": [
            scaled_edges[feature][cut]
            for feature, cut in zip(internal.tested, internal.cut)
        ],
        "left_node": left_node,
        "right_node": left_node + 1,
    }
    table = nodes.join(pd.DataFrame(splits, internal.index)).sort_values(
        ["tree", "node_no"]
    )
    table = table.rename(columns={"tree": "tree_no", "share": "churn_share"})
    schema = to_arrow_schema(TREE_NODE)
    return pa.Table.from_pandas(
        table, schema, preserve_index=False
    ).replace_schema_metadata()
