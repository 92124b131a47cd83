"""A fitted MLlib tree ensemble stored as flat arrays with one entry per node, for use on executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

NODE_BYTES, OPERAND_BYTES = 40, 8


class Forest(NamedTuple):
    """Trees stored contiguously, each identified by its root node index in ``roots``.

    For a leaf, ``left`` is -1 and ``value`` is its contribution to the margin. ``weight`` is the total
    weight of the training rows that reach a node. A split's ``operands`` hold its threshold or, for a
    categorical feature (``categories`` > 0), the category codes that go left.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    categories: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    operand_bounds: np.ndarray
    operands: np.ndarray

    def goes_left(self, node: int, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature values that go to the node's left child."""
        operands = self.operands[
            self.operand_bounds[node] : self.operand_bounds[node + 1]
        ]
        if self.categories[node] <= 0:
            return values <= operands[0]
        is_left = np.zeros(self.categories[node], bool)
        is_left[operands.astype(np.intp)] = True
        return is_left.take(values.astype(np.intp))

    def outputs(self, root: int, feature_matrix: np.ndarray) -> np.ndarray:
        """Return one tree's leaf value for each sample. ``feature_matrix`` has shape (features, samples)."""
        values = np.empty(feature_matrix.shape[1])
        stack = [(root, np.arange(feature_matrix.shape[1]))]
        while stack:
            node, row_indices = stack.pop()
            if self.left[node] < 0:
                values[row_indices] = self.value[node]
            elif len(row_indices):
                is_left = self.goes_left(
                    node, feature_matrix[self.feature[node]].take(row_indices)
                )
                stack += [
                    (self.left[node], row_indices[is_left]),
                    (self.right[node], row_indices[~is_left]),
                ]
        return values


def flatten(nodes: pa.Table, tree_weights: np.ndarray) -> Forest:
    """Build a forest from complete trees in MLlib's node table, scaling each tree's predictions by its weight."""
    nodes = (
        nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    node_ids = nodes["id"].to_numpy()
    operands = nodes["leftCategoriesOrThreshold"]
    root_offsets = np.arange(len(node_ids), dtype=np.int32) - node_ids
    children = (
        nodes[child_col].to_numpy() for child_col in ("leftChild", "rightChild")
    )
    return Forest(
        np.flatnonzero(node_ids == 0),
        *(np.where(child < 0, child, root_offsets + child) for child in children),
        nodes["featureIndex"].to_numpy(),
        nodes["numCategories"].to_numpy(),
        nodes["prediction"].to_numpy() * tree_weights[nodes["treeID"].to_numpy()],
        nodes["weight"].to_numpy(),
        operands.offsets.to_numpy(),
        operands.values.to_numpy(),
    )
