"""Test batch tree traversal against a row-by-row reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.models import trees
from holdfast.models.trees import Trees


def generate_random_trees(
    rng: np.random.Generator, features: list[str]
) -> list[list[dict]]:
    def make_node(tree_no: int, node_no: int) -> dict:
        split = {
            "feature": features[rng.integers(len(features))],
            "threshold": float(rng.integers(8)),
            "left_node": 2 * node_no + 1,
            "right_node": 2 * node_no + 2,
        }
        node = {"tree_no": tree_no, "node_no": node_no, "churn_share": rng.random()}
        return node | (split if node_no < 20 else dict.fromkeys(split))

    return [
        [make_node(tree_no, node_no) for node_no in range(41)] for tree_no in range(12)
    ]


@pytest.mark.parametrize("width, room", [(3, 10_000), (3, 200), (60, 10_000)])
def test_cached_batch_predictions_match_row_by_row_traversal(width, room, monkeypatch):
    monkeypatch.setattr(trees, "_REMEMBERED_CELLS", room)
    rng = np.random.default_rng(0)
    features = [f"x{n}" for n in range(width)]
    forest = generate_random_trees(rng, features)

    def predict_row(row: np.ndarray) -> float:
        total = 0.0
        for nodes in forest:
            node = nodes[0]
            while node["feature"]:
                is_right = row[features.index(node["feature"])] > node["threshold"]
                node = nodes[node["right_node" if is_right else "left_node"]]
            total += node["churn_share"]
        return total / len(forest)

    node_table = pa.Table.from_pylist([node for nodes in forest for node in nodes])
    predict_batch = Trees(node_table, features).walker()
    values = [*np.arange(-1, 9, 0.5), np.nan, np.inf, -np.inf]
    for batch_size in (150, 1, 1500, 0, 300):
        rows = rng.choice(values, (batch_size, width))
        assert predict_batch(rows).tolist() == [predict_row(row) for row in rows]
