"""Vectorized decision tree inference.

Thousands of nodes are too many for a generated ``CASE`` expression, so each tree is traversed level
by level over Arrow batches. Split thresholds divide the feature space into a grid. Rows in the same
cell follow the same paths, so each task evaluates a cell once and caches the result.
"""

from collections.abc import Callable, Sequence
from math import prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cache size limit that bounds task memory. Uncached cells are recomputed in each batch.
_REMEMBERED_CELLS = 250_000
# Small batches traverse several trees at once, up to this many (row, tree) paths.
_PATHS_PER_BATCH = 10_000


class Trees:
    """A model's tree nodes, stored as arrays indexed by position in the node table."""

    def __init__(self, node_table: pa.Table, features: Sequence[str]):
        nodes = node_table.to_pandas()
        node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        is_leaf = nodes["feature"].isna().to_numpy()

        def get_child_idx(side: str) -> np.ndarray:
            # Leaves point to themselves, so rows that reach a leaf early stay there.
            node_no = np.where(is_leaf, nodes["node_no"], nodes[side]).astype("int64")
            return node_index.get_indexer(
                pd.MultiIndex.from_arrays([nodes["tree_no"], node_no])
            )

        self._roots = (
            nodes[nodes["node_no"] == 0].sort_values("tree_no").index.to_numpy()
        )
        self._arrays = (
            is_leaf,
            pd.Index(features).get_indexer(nodes["feature"]).clip(min=0),
            nodes["threshold"].to_numpy("float64"),
            np.column_stack(
                [get_child_idx("left_node"), get_child_idx("right_node")]
            ).ravel(),
            nodes["churn_share"].to_numpy("float64"),
        )

    def mean_share(
        self,
        inputs: Sequence[Column],
        trees: int | None = None,
        depth: int | None = None,
    ) -> Column:
        """Return each row's churn probability averaged across trees, given its scaled inputs.

        ``trees`` limits scoring to the first N trees, and ``depth`` limits the traversal depth.
        """
        predict_batch = self.walker(trees, depth)

        @F.pandas_udf("double")
        def walk_trees(*columns: pd.Series) -> pd.Series:
            return pd.Series(predict_batch(np.column_stack(columns)))

        # A model with no inputs still needs one column to determine the batch length.
        return walk_trees(*(inputs or [F.lit(0.0)]))

    def walker(
        self, trees: int | None = None, depth: int | None = None
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes ``mean_share`` for a matrix with one column per input."""
        # The closures capture plain arrays, so executors do not need this package installed.
        is_leaf, feature, threshold, children, node_probs = self._arrays
        roots, max_depth = self._roots[:trees], len(is_leaf) if depth is None else depth
        is_split = ~is_leaf & ~np.isnan(threshold)
        grid = {
            i: np.unique(threshold[is_split & (feature == i)])
            for i in np.unique(feature[is_split])
        }
        cached_ids, cached_probs = pd.Index([], "int64"), np.empty(0)
        max_cache_size, max_paths = _REMEMBERED_CELLS, _PATHS_PER_BATCH

        def predict(batch: np.ndarray) -> np.ndarray:
            values = batch.ravel()
            row_offsets = np.arange(0, batch.size, batch.shape[1])
            prob_sum = np.zeros(len(batch))
            trees_per_chunk = max(max_paths // max(len(batch), 1), 1)
            for start in range(0, len(roots), trees_per_chunk):
                idx = roots[start : start + trees_per_chunk, None].repeat(
                    len(batch), axis=1
                )
                for _ in range(max_depth):
                    if is_leaf.take(idx).all():
                        break
                    is_right = values.take(
                        row_offsets + feature.take(idx)
                    ) > threshold.take(idx)
                    idx = children.take(2 * idx + is_right)
                for tree_probs in node_probs.take(idx):
                    prob_sum += tree_probs
            return prob_sum / len(roots)

        def predict_with_cache(batch: np.ndarray) -> np.ndarray:
            nonlocal cached_ids, cached_probs
            cell_ids = np.zeros(len(batch), "int64")
            for feature_idx, bin_edges in grid.items():
                # NaN exceeds no threshold, so it maps to the first bin.
                bin_idx = bin_edges.searchsorted(
                    np.fmax(batch[:, feature_idx], -np.inf)
                )
                cell_ids = cell_ids * (len(bin_edges) + 1) + bin_idx
            cache_idx, probs = cached_ids.get_indexer(cell_ids), cached_probs
            if len(misses := np.flatnonzero(cache_idx < 0)):
                new_ids, first_idx, inverse = np.unique(
                    cell_ids[misses], return_index=True, return_inverse=True
                )
                cache_idx[misses] = len(cached_ids) + inverse
                probs = np.concatenate([probs, predict(batch[misses[first_idx]])])
                if len(probs) <= max_cache_size:
                    cached_ids, cached_probs = (
                        pd.Index(np.concatenate([cached_ids, new_ids])),
                        probs,
                    )
            return probs.take(cache_idx)

        cell_ids_fit_int64 = (
            prod(len(bin_edges) + 1 for bin_edges in grid.values()) < 2**63
        )
        return predict_with_cache if cell_ids_fit_int64 else predict
