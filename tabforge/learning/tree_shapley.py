"""Exact path-dependent TreeSHAP values (Lundberg et al., 2020) for a batch of rows.

For a given feature subset, a leaf's weight is a product over the features on its path. A present feature
contributes 1 if the row meets its split conditions and 0 otherwise; an absent one contributes its cover, the
fraction of training weight on that path. The Shapley value of such a product is the integral of a low-degree
polynomial (Owen, 1972), which Gauss-Legendre quadrature computes exactly. Products are built top-down and
their sums attributed bottom-up (Yu et al., 2022), so each node is visited once and no paths are stored.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from tabforge.learning.trees import Forest

# A row's split decisions must fit in a 64-bit mask. Larger trees leave few rows to deduplicate anyway.
_MAX_SPLITS = 64
# The target number of matrix cells per batch, and the maximum number of distinct rows per tree traversal.
_BATCH_CELLS, _KINDS_AT_ONCE = 2_000_000, 4_096


def coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge small batches into larger ones, since each batch traverses every tree regardless of its size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(rows.size for rows in buffer) >= _BATCH_CELLS:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def expected_value(forest: Forest) -> float:
    """Return the SHAP base value: the forest's output with every feature absent."""
    root_weights = forest.weight[forest.roots].repeat(
        np.diff(forest.roots, append=len(forest.left))
    )
    return float((forest.value * forest.weight / root_weights)[forest.left < 0].sum())


def contributions(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Compute a SHAP value per row and feature. Rows with identical split decisions are deduplicated per tree."""
    feature_matrix = np.ascontiguousarray(rows.T)
    shap_values = np.zeros_like(feature_matrix)
    points, weights = np.polynomial.legendre.leggauss(
        min(_depth(forest), len(feature_matrix)) // 2 + 1
    )
    presence_probs, weights = (points[:, None] + 1) / 2, weights[:, None] / 2
    for root, end in pairwise([*forest.roots, len(forest.left)]):
        splits = root + np.flatnonzero(forest.left[root:end] >= 0)
        unique_indices, group_ids = _kinds(forest, splits, feature_matrix)
        chunks = np.split(
            unique_indices, range(_KINDS_AT_ONCE, len(unique_indices), _KINDS_AT_ONCE)
        )
        tree_shap = np.hstack(
            [
                _compute_tree_shap(
                    forest, root, feature_matrix.take(chunk, 1), presence_probs, weights
                )
                for chunk in chunks
            ]
        )
        for feature in np.unique(forest.feature[splits]):
            shap_values[feature] += tree_shap[feature].take(group_ids, mode="clip")
    return shap_values.T


def _kinds(
    forest: Forest, splits: np.ndarray, feature_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by their split decisions. Return one representative row index per group and each row's group ID."""
    row_indices = np.arange(feature_matrix.shape[1])
    if len(splits) > _MAX_SPLITS:
        return row_indices, row_indices
    bitmasks = np.zeros(len(row_indices), np.min_scalar_type(2 ** len(splits) - 1))
    for node in splits:
        bitmasks += bitmasks + forest.goes_left(
            node, feature_matrix[forest.feature[node]]
        )
    if 2 ** len(splits) > len(row_indices):
        return np.unique(bitmasks, return_index=True, return_inverse=True)[1:]
    # A lookup table of all possible bitmasks is no larger than the row count here, and avoids a sort.
    lookup = np.full(2 ** len(splits), -1)
    bitmasks = bitmasks.astype(np.intp)
    lookup[bitmasks] = row_indices
    unique_bitmasks = np.flatnonzero(lookup >= 0)
    unique_indices, lookup[unique_bitmasks] = (
        lookup[unique_bitmasks],
        row_indices[: len(unique_bitmasks)],
    )
    return unique_indices, lookup.take(bitmasks)


def _compute_tree_shap(
    forest: Forest,
    root: int,
    feature_matrix: np.ndarray,
    presence_probs: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    shap_values = np.zeros_like(feature_matrix)
    initial_state = (np.ones(feature_matrix.shape[1], bool), 1.0)
    # Three cases per row: it failed an earlier split on the feature, fails the current one, or passes all of them.
    passed_before = np.array([0, 1, 1])
    passes_now = np.array([0, 0, 1])

    def traverse(
        node: int,
        product: np.ndarray,
        feature_states: dict[int, tuple[np.ndarray, float]],
    ) -> np.ndarray:
        if forest.left[node] < 0:
            return forest.value[node] * product
        feature = forest.feature[node]
        is_left, (passed, cover) = forest.goes_left(
            node, feature_matrix[feature]
        ), feature_states.get(feature, initial_state)
        parent_factor = cover + presence_probs * (passed_before - cover)
        subtree_sum = 0
        for child, passes in (
            (forest.left[node], passed & is_left),
            (forest.right[node], passed & ~is_left),
        ):
            child_cover = cover * forest.weight[child] / forest.weight[node]
            case = np.add(passed, passes, dtype=np.intp)
            child_factor = child_cover + presence_probs * (passes_now - child_cover)
            child_sum = traverse(
                child,
                product * (child_factor / parent_factor).take(case, 1),
                feature_states | {feature: (passes, child_cover)},
            )
            # An earlier split on the same feature also counts these leaves, so subtract its term to avoid double counting.
            attribution = (passes_now - child_cover) / child_factor - (
                passed_before - cover
            ) / parent_factor
            shap_values[feature] += np.einsum(
                "pr,pr->r", child_sum, attribution.take(case, 1)
            )
            subtree_sum = subtree_sum + child_sum
        return subtree_sum

    traverse(root, weights, {})
    return shap_values


def _depth(forest: Forest) -> int:
    depth, nodes = 0, forest.roots
    while len(splits := nodes[forest.left[nodes] >= 0]):
        depth = depth + 1
        nodes = np.append(forest.left[splits], forest.right[splits])
    return depth
