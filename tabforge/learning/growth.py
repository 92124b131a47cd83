"""Level-wise regression tree growth from per-node histograms aggregated by Spark.

Splits are chosen as in MLlib: by variance reduction, with categories ordered by their mean target.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from tabforge.learning.binned import BinnedRows, Bins
from tabforge.learning.histograms import (
    EPSILON,
    ROWS,
    SQUARES,
    SUM,
    WEIGHT,
    TreeUpdate,
    TreeRouting,
    TargetFunction,
)
from tabforge.learning.settings import Boosting

# Maximum histogram memory per task. A level that needs more is split across several jobs.
_JOB_BYTES = 16 << 20
# Nodes with more rows than this use histogram subtraction (parent minus sibling).
# For smaller nodes, the savings do not justify the rounding error.
_LARGE_NODE_ROWS = 40_000


@dataclass(eq=False)
class _Node:
    number: int
    totals: np.ndarray | None = None
    feature: int = -1
    gain: float = -1.0
    goes_left: np.ndarray | None = None
    children: Sequence["_Node"] = ()

    @property
    def mean(self) -> float:
        return (
            float(self.totals[SUM] / self.totals[WEIGHT])
            if self.totals[WEIGHT]
            else 0.0
        )

    @property
    def variance(self) -> float:
        return float(_variance(self.totals)) if self.totals[WEIGHT] else 0.0


def _variance(stats: np.ndarray) -> np.ndarray:
    return (stats[SQUARES] - stats[SUM] * stats[SUM] / stats[WEIGHT]) / stats[WEIGHT]


class Tree:
    """A regression tree over binned features."""

    def __init__(self, bins: Bins, settings: Boosting) -> None:
        self._bins, self._settings = bins, settings
        self._nodes, self._depth = [_Node(0)], 0
        self._by_difference: dict[_Node, tuple[np.ndarray, _Node]] = {}

    def grow(
        self, rows: BinnedRows, target: TargetFunction, features: Iterator[np.ndarray]
    ) -> "Tree":
        """Fit the tree to ``target`` with one job per level. ``features`` yields each node's candidate features."""
        level = self._nodes[:1]
        while level:
            routes, children = self._routes(), []
            for nodes in batched(level, max(1, _JOB_BYTES // self._bins.node_bytes)):
                histograms = self._sums(rows, routes, nodes, target)
                if self._depth == 0:
                    nodes[0].totals = histograms[:, 0, : self._bins.bounds[1]].cumsum(
                        axis=1
                    )[:, -1]
                if self._depth < self._settings.depth:
                    children += self._split(nodes, histograms, features)
            self._depth += 1
            at_max_depth = self._depth >= self._settings.depth
            level = (
                []
                if at_max_depth
                else [
                    child
                    for child in reversed(children)
                    if abs(child.variance) >= EPSILON
                ]
            )
        return self

    def increment(self, weight: float) -> TreeUpdate:
        """Return the routing arrays and weighted node predictions that tasks use to update their margins."""
        return self._routes(), weight * np.array([node.mean for node in self._nodes])

    def node_table(self) -> list[dict]:
        """Return the nodes depth-first in MLlib's persistence format, merging sibling leaves with equal predictions."""
        records = []

        def visit(node: _Node) -> dict:
            record = {
                "id": len(records),
                "prediction": node.mean,
                "impurity": node.variance,
                "impurityStats": node.totals[[WEIGHT, SUM, SQUARES]].tolist(),
                "rawCount": int(node.totals[ROWS]),
                "gain": -1.0,
                "leftChild": -1,
                "rightChild": -1,
                "split": {
                    "featureIndex": -1,
                    "leftCategoriesOrThreshold": [],
                    "numCategories": -1,
                },
            }
            records.append(record)
            if node.children:
                left, right = map(visit, node.children)
                if (
                    left["leftChild"] == right["leftChild"] == -1
                    and left["prediction"] == right["prediction"]
                ):
                    record["prediction"] = left["prediction"]
                    del records[-2:]
                else:
                    record.update(
                        gain=node.gain,
                        leftChild=left["id"],
                        rightChild=right["id"],
                        split=self._test(node),
                    )
            return record

        visit(self._nodes[0])
        return records

    def _test(self, node: _Node) -> dict:
        left_bins = np.flatnonzero(node.goes_left)
        is_categorical = node.feature in self._bins.categories
        split_values = (
            left_bins.astype(float)
            if is_categorical
            else self._bins.edges[node.feature][left_bins[-1:]]
        )
        return {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": split_values.tolist(),
            "numCategories": len(node.goes_left) if is_categorical else -1,
        }

    def _routes(self) -> TreeRouting:
        bin_counts = np.diff(self._bins.bounds)
        leaf_feature = bin_counts.argmin()
        features = []
        targets = []
        for node in self._nodes:
            if node.children:
                features.append(node.feature)
                targets.append(
                    np.where(node.goes_left, *(child.number for child in node.children))
                )
            else:
                features.append(leaf_feature)
                targets.append(np.full(bin_counts[leaf_feature], node.number))
        starts = np.cumsum([0, *map(len, targets[:-1])])
        return (
            self._depth,
            np.array(features),
            starts,
            np.concatenate(targets).astype(np.min_scalar_type(len(targets))),
        )

    def _sums(
        self,
        rows: BinnedRows,
        routes: TreeRouting,
        nodes: Sequence[_Node],
        target: TargetFunction,
    ) -> np.ndarray:
        large_nodes = {
            node: self._by_difference.pop(node)
            for node in nodes
            if node in self._by_difference
        }
        derived = {
            node: (parent_hist, sibling)
            for node, (parent_hist, sibling) in large_nodes.items()
            if sibling in nodes
        }
        scanned = [node for node in nodes if node not in derived]
        histograms = dict(
            zip(
                scanned,
                rows.sums(routes, [node.number for node in scanned], target).swapaxes(
                    0, 1
                ),
            )
        )
        for node, (parent_hist, sibling) in derived.items():
            difference = parent_hist - histograms[sibling]
            histograms[node] = np.where(difference[ROWS] > 0, difference, 0)
        return np.stack([histograms[node] for node in nodes], axis=1)

    def _sides(
        self, histograms: np.ndarray, feature: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's bin order for a feature, and the left and right statistics of each candidate split."""
        hist = histograms[
            ..., self._bins.bounds[feature] : self._bins.bounds[feature + 1]
        ]
        order = np.arange(hist.shape[-1])
        if feature in self._bins.categories:
            means = np.divide(
                hist[SUM],
                hist[WEIGHT],
                out=np.full(hist.shape[1:], np.inf),
                where=hist[WEIGHT] != 0,
            )
            order = means.argsort(kind="stable")
            hist = np.take_along_axis(hist, order[None], axis=-1)
        cumulative = hist.cumsum(axis=-1)
        return order, cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]

    def _gains(
        self, variances: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            weight = left[WEIGHT] + right[WEIGHT]
            gains = (
                variances
                - left[WEIGHT] / weight * _variance(left)
                - right[WEIGHT] / weight * _variance(right)
            )
        has_min_rows = (
            np.minimum(left[ROWS], right[ROWS]) >= self._settings.min_leaf_rows
        )
        return np.where(has_min_rows & (gains >= self._settings.min_gain), gains, 0)

    def _split(
        self,
        nodes: Sequence[_Node],
        histograms: np.ndarray,
        features: Iterator[np.ndarray],
    ) -> list[_Node]:
        """Apply each node's best split if its gain is positive, and return the new children."""
        shape = (len(nodes), len(self._bins.edges))
        variances = np.array([[node.variance] for node in nodes])
        gains = np.zeros(shape)
        cuts = np.zeros(shape, int)
        for feature in np.flatnonzero(np.diff(self._bins.bounds) > 1):
            feature_gains = self._gains(
                variances, *self._sides(histograms, feature)[1:]
            )
            gains[:, feature], cuts[:, feature] = feature_gains.max(
                axis=1
            ), feature_gains.argmax(axis=1)
        for index, (node, candidates) in enumerate(zip(nodes, features)):
            feature = int(candidates[gains[index, candidates].argmax()])
            if gains[index, feature] > 0:
                node.feature, node.gain = feature, float(gains[index, feature])
                self._divide(node, histograms[:, index], cuts[index, feature])
        return [child for node in nodes for child in node.children]

    def _divide(self, node: _Node, histogram: np.ndarray, cut: int) -> None:
        order, *sides = self._sides(histogram, node.feature)
        node.goes_left = order.argsort() <= cut
        node.children = [
            _Node(node_id, side[:, cut].copy())
            for node_id, side in enumerate(sides, len(self._nodes))
        ]
        self._nodes += node.children
        smaller, larger = sorted(node.children, key=lambda child: child.totals[ROWS])
        if (
            larger.totals[ROWS] > _LARGE_NODE_ROWS
            and self._depth + 1 < self._settings.depth
        ):
            self._by_difference[larger] = histogram.copy(), smaller
