"""Executor-side routines for binning rows and building residual histograms per tree node.

A *block* is a columnar batch of rows: each feature's bin ``codes``, ``labels`` and ``margins``, plus optional
``weights`` and ``draws`` (a bitmask of the rounds in which a row is sampled). ``is_last`` marks a task's final block.
"""

import gc
import math
import pickle
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

MARGIN_BIN_SCHEMA = (
    "step int, bin bigint, hits bigint, misses bigint, low double, high double"
)

# Indices of the statistics accumulated per bin.
STATISTICS = WEIGHT, SUM, SQUARES, ROWS = range(4)
EPSILON = float(np.finfo(float).eps)

# Below the number of objects created by a worker's imports, but above the number held by a task.
_GC_FREEZE_MIN_OBJECTS = 10_000
# Just below the largest allocation that still raises the C allocator's threshold for retaining free memory.
_ALLOCATOR_WARMUP_BYTES = 30 << 20
# Up to _FEW_EDGES edges, values are compared with every edge. Above that, a lookup grid of _GRID_STEPS cells is used.
_FEW_EDGES, _GRID_STEPS = 16, 4_096
# Batch size for histogram accumulation, followed by the thresholds for feature bundling, which only
# pays off when the batch is large and has several rows per bin combination.
_SUMMED_ROWS = 100_000
_FEWEST_BUNDLED_ROWS = 20_000
_ROWS_PER_COMBINATION = 6
# Batch size for counting margins per bin.
_COUNT_BATCH_ROWS = 500_000

# A plain column, or a dictionary-encoded one as (distinct values, per-row indices).
ColumnValues = np.ndarray | tuple[np.ndarray, np.ndarray]
Block = dict[str, ColumnValues | list[ColumnValues] | int]
# Tree depth, each node's split feature, each node's offset into the transition table, and the
# transition table itself, which maps each bin to the next node.
TreeRouting = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# A tree's routing and each node's contribution to the margin.
TreeUpdate = tuple[TreeRouting, np.ndarray]
# Computes a tree's training target from labels and margins.
TargetFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def own_label(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the labels unchanged, as the target for the first tree."""
    return labels


def squared_error_slope(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the squared error."""
    return 2 * (labels - margins)


def log_loss_slope(signs: np.ndarray, half_log_odds: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the log loss, for labels of -1 and 1."""
    with np.errstate(over="ignore"):
        return 4 * signs / (1 + np.exp(2 * signs * half_log_odds))


def decode_column(column: ColumnValues) -> np.ndarray:
    """Return one value per row, decoding the column if it is dictionary-encoded."""
    return (
        column[0].take(column[1], mode="clip") if isinstance(column, tuple) else column
    )


def take_rows(column: ColumnValues, rows: np.ndarray) -> ColumnValues:
    """Select the given row indices from a column, preserving its encoding."""
    if isinstance(column, tuple):
        return column[0], column[1].take(rows, mode="clip")
    return column.take(rows, axis=-1, mode="clip")


def compute_bin_edges(
    sample: np.ndarray, sample_weights: np.ndarray, expected_weight: float, bins: int
) -> np.ndarray:
    """Compute one feature's edges for bins of roughly equal weight. The value 0 is assigned the remaining weight."""
    values, inverse = np.unique(sample[sample != 0], return_inverse=True)
    weights = np.bincount(inverse, sample_weights[sample != 0])
    if (zero_weight := expected_weight - weights.sum()) > 100 * EPSILON * len(inverse):
        values = np.append(values, 0)
        weights = np.append(weights, zero_weight)
    order = values.argsort()
    edges = (values[order[:-1]] + values[order[1:]]) / 2
    if len(values) > bins:
        edge_indices, target = [], expected_weight / bins
        for index, (before, after) in enumerate(
            pairwise(weights[order].cumsum().tolist())
        ):
            if abs(before - target) < abs(after - target):
                edge_indices.append(index)
                target += expected_weight / bins
        edges = edges[edge_indices]
    return edges


def unpack(rows: Iterable[tuple[bytes]]) -> Iterator[Block]:
    """Unpickle a task's blocks, flagging the final one with ``is_last``."""
    for (payload,), next_row in pairwise(chain(rows, [None])):
        yield pickle.loads(payload) | {"is_last": next_row is None}


def assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of sorted ``edges`` below it.

    Only values that share a grid cell with an edge need a binary search.
    """
    if len(edges) <= _FEW_EDGES:
        return (values > edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
    low, high = edges[[0, -1]].tolist()
    if not 0 < high - low < np.inf:
        return edges.searchsorted(values)
    value_cells, edge_cells = (
        ((array.clip(low, high) - low) / (high - low) * _GRID_STEPS).astype(np.intp)
        for array in (values, edges)
    )
    edges_per_cell = np.bincount(edge_cells)
    codes = np.where(edges_per_cell > 0, -1, edges_per_cell.cumsum()).take(value_cells)
    unresolved = np.flatnonzero(codes < 0)
    codes[unresolved] = edges.searchsorted(values[unresolved])
    return codes


def _get_leaf_values(
    routes: TreeRouting, codes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Route each row to its leaf and return that node's entry in ``values``. Leaves transition to themselves."""
    (depth, features, starts, transitions), num_rows = routes, codes.shape[1]
    positions = codes[features[0]].astype(np.intp)
    rows = np.arange(num_rows)
    offsets = (features * num_rows).take(transitions)
    starts = starts.take(transitions)
    buffer = np.empty_like(positions)
    # Indices are always in range; mode="clip" is used because the default mode buffers ``out``.
    for _ in range(depth - 1):
        bins = codes.take(
            np.add(offsets.take(positions, out=buffer, mode="clip"), rows, out=buffer),
            mode="clip",
        )
        np.add(starts.take(positions, out=buffer, mode="clip"), bins, out=positions)
    return values.take(transitions).take(positions, mode="clip")


def advanced(block: Block, increments: Sequence[TreeUpdate]) -> Block:
    """Return a copy of the block with the given trees' predictions added to its margins."""
    margins = block["margins"]
    for routes, values in increments:
        margins = margins + _get_leaf_values(routes, block["codes"], values)
    return block | {"margins": margins}


def sum_squared_errors(block: Block, increments: Sequence[TreeUpdate]) -> np.ndarray:
    """Return the row count, followed by the sum of squared errors after each additional tree."""
    labels = decode_column(block["labels"])
    totals = [len(labels)]
    for increment in increments:
        block = advanced(block, [increment])
        totals.append(np.square(labels - block["margins"]).sum())
    return np.array(totals)


def margin_bins(
    blocks: Iterable[Block], increments: Sequence[TreeUpdate], width: float
) -> Iterator[tuple[bytes]]:
    """After each additional tree, yield pickled counts of labels -1 and 1 per margin bin, with min and max margins."""
    batch = []
    for block in blocks:
        batch.append(block)
        if (
            block["is_last"]
            or sum(len(b["margins"]) for b in batch) >= _COUNT_BATCH_ROWS
        ):
            signs = np.concatenate([decode_column(b["labels"]) for b in batch])
            rows_by_class = [np.flatnonzero(signs == sign) for sign in (-1, 1)]
            for step, increment in enumerate(increments):
                batch = [advanced(b, [increment]) for b in batch]
                margins = np.concatenate([b["margins"] for b in batch])
                for label, rows in enumerate(rows_by_class):
                    if len(rows):
                        yield (
                            pickle.dumps(
                                _count_margin_bins(
                                    np.sort(margins.take(rows)), width, step, label
                                )
                            ),
                        )
            batch = []


def _count_margin_bins(
    sorted_margins: np.ndarray, width: float, step: int, label: int
) -> dict[str, np.ndarray]:
    bins = np.floor(sorted_margins / width).clip(-(2.0**62), 2.0**62).astype(np.int64)
    starts = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    counts = np.diff(starts, append=len(sorted_margins))
    return {
        "step": np.full(len(starts), step, np.int32),
        "bin": bins[starts],
        "hits": counts * label,
        "misses": counts * (1 - label),
        "low": sorted_margins[starts],
        "high": sorted_margins[starts + counts - 1],
    }


def _freeze_gc() -> None:
    """Exclude long-lived objects from garbage collection.

    A worker runs the collector after each task, and scanning all its modules takes longer than a level's histograms.
    """
    # Counting frozen objects would also traverse them all; gc.get_objects() lists only the unfrozen ones.
    if len(gc.get_objects()) > _GC_FREEZE_MIN_OBJECTS:
        gc.freeze()


def _warm_up_allocator() -> None:
    """Allocate and free one large buffer, so the allocator reuses pages instead of requesting new ones per block."""
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def summed(
    blocks: Iterable[Block],
    routes: TreeRouting,
    nodes: list[int],
    bounds: list[int],
    target: TargetFunction,
    draw: int,
) -> Iterator[np.ndarray]:
    """Yield a task's histograms, indexed by (statistic, node, bin). ``bounds`` delimits each feature's bins."""
    _freeze_gc()
    _warm_up_allocator()
    hist = np.zeros((len(STATISTICS), len(nodes), bounds[-1]))
    slot_by_node = np.full(len(routes[1]), -1)
    slot_by_node[nodes] = range(len(nodes))
    batch = []
    for block in blocks:
        batch.append(
            _select_active_rows(
                block,
                _get_leaf_values(routes, block["codes"], slot_by_node),
                target,
                draw,
            )
        )
        if block["is_last"] or _is_buffer_full(batch):
            _accumulate_histograms(
                hist,
                bounds,
                **{
                    name: np.hstack([rows[name] for rows in batch]) for name in batch[0]
                },
            )
            batch = []
        # Yield inside the loop: the end of a task's input can arrive tens of milliseconds after its last block.
        if block["is_last"]:
            yield hist


def _select_active_rows(
    block: Block, slots: np.ndarray, target: TargetFunction, draw: int
) -> dict[str, np.ndarray]:
    """Filter to the sampled rows that have a histogram slot, replacing labels and margins with ``targets``."""
    rows = {
        name: block[name]
        for name in ("codes", "labels", "margins", "weights")
        if name in block
    } | {"slots": slots}
    is_active = slots >= 0
    if "draws" in block:
        is_active &= block["draws"] & (1 << draw) > 0
    if not is_active.all():
        indices = np.flatnonzero(is_active)
        rows = {name: take_rows(column, indices) for name, column in rows.items()}
    rows = {name: decode_column(column) for name, column in rows.items()}
    rows["targets"] = target(rows.pop("labels"), rows.pop("margins"))
    return rows


def _is_buffer_full(batch: Sequence[dict[str, np.ndarray]]) -> bool:
    return sum(len(rows["slots"]) for rows in batch) >= _SUMMED_ROWS


def _accumulate_histograms(
    hist: np.ndarray,
    bounds: list[int],
    slots: np.ndarray,
    codes: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | None = None,
) -> None:
    """Add rows to ``hist`` in place. Bundled features share one pass by marginalizing their joint histogram."""
    weighted = targets if weights is None else weights * targets
    squares = weighted * targets
    cells = np.empty_like(slots)
    nodes = hist.shape[1]
    widths = np.diff(bounds).tolist()
    max_combinations = (
        len(slots) // (_ROWS_PER_COMBINATION * nodes)
        if len(slots) >= _FEWEST_BUNDLED_ROWS
        else 0
    )
    for bundle in _bundle_features(widths, max_combinations):
        size = nodes * math.prod(widths[feature] for feature in bundle)
        joint_index = slots.astype(
            np.promote_types(np.min_scalar_type(size), codes.dtype)
        )
        for feature in bundle:
            joint_index *= widths[feature]
            joint_index += codes[feature]
        cells[:] = joint_index
        counts = np.bincount(cells, None, size)
        for statistic, terms in zip(STATISTICS, (weights, weighted, squares, None)):
            joint = counts if terms is None else np.bincount(cells, terms, size)
            for feature in bundle[:-1]:
                joint = joint.reshape(nodes, widths[feature], -1)
                hist[statistic, :, bounds[feature] : bounds[feature + 1]] += joint.sum(
                    axis=2
                )
                joint = joint.sum(axis=1)
            hist[
                statistic, :, bounds[bundle[-1]] : bounds[bundle[-1] + 1]
            ] += joint.reshape(nodes, -1)


def _bundle_features(widths: list[int], max_combinations: int) -> Iterator[list[int]]:
    """Greedily group features into bundles with at most ``max_combinations`` bin combinations.

    A feature that fits with no other is yielded alone. The feature with the most bins comes last in each bundle.
    """
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    while remaining:
        bundle = [remaining.pop()]
        capacity = max_combinations // widths[bundle[0]]
        while num_candidates := bisect_right(
            remaining, capacity, key=widths.__getitem__
        ):
            bundle.insert(0, remaining.pop(num_candidates - 1))
            capacity //= widths[bundle[0]]
        yield bundle
