"""Executor-side helpers that pack rows into columnar blocks, then sample and bin them for training.

A *packed block* holds the ``features``, ``labels`` and ``folds`` of consecutive rows of one partition. Its ``number`` is
the ID of its first row. ``kinds`` marks each label as 0, 1 or other, and ``is_finite`` flags the rows valid for training.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tabforge.learning.histograms import (
    Block,
    ColumnValues,
    assign_bins,
    compute_bin_edges,
    take_rows,
    decode_column,
)

BLOCK_COUNTS_DTYPE = np.dtype(
    [
        ("task", np.int32),
        ("block", np.int64),
        ("fold", float),
        ("kind", np.int8),
        ("rows", np.int64),
    ]
)
OTHER_LABEL_KIND = 2
SAMPLE_MASK_SCHEMA = "task int, place int, first bigint, words binary"

# Small enough for a block's columns to fit in the CPU cache.
_BLOCK_ROWS = 40_000


def pack(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Pack record batches with a ``vectors`` column into pickled blocks, preserving row order."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield _pack_block(pa.Table.from_batches(buffer), width)
            buffer = []
    if buffer:
        yield _pack_block(pa.Table.from_batches(buffer), width)


def _pack_block(rows: pa.Table, width: int) -> pa.RecordBatch:
    vectors = (
        rows["vectors"].combine_chunks().flatten().to_numpy().reshape(len(rows), width)
    )
    labels = rows["labels"].to_numpy()
    block = {
        "number": rows["numbers"][0].as_py(),
        "features": [
            _encode_if_low_cardinality(np.ascontiguousarray(values))
            for values in vectors.T
        ],
        "labels": _encode_if_low_cardinality(labels),
        "folds": _dictionary_encode(rows["folds"].to_numpy()),
        "kinds": np.select([labels == 0, labels == 1], [0, 1], OTHER_LABEL_KIND).astype(
            np.uint8
        ),
        "is_finite": np.isfinite(vectors).all(axis=1) & np.isfinite(labels),
    }
    return pa.record_batch({"block": [pickle.dumps(block)]})


def _dictionary_encode(values: np.ndarray) -> ColumnValues:
    encoded = pa.array(values).dictionary_encode()
    return np.array(encoded.dictionary), encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _encode_if_low_cardinality(values: np.ndarray) -> ColumnValues:
    dictionary, indices = _dictionary_encode(values)
    return (dictionary, indices) if 2 * len(dictionary) <= len(values) else values


def _map_values(
    column: ColumnValues, func: Callable[[np.ndarray], np.ndarray]
) -> ColumnValues:
    return (func(column[0]), column[1]) if isinstance(column, tuple) else func(column)


def _weights(labels: ColumnValues, class_weights: Sequence[float]) -> ColumnValues:
    return _map_values(
        labels, lambda values: np.where(values == 1, class_weights[1], class_weights[0])
    )


def _get_fold_row_indices(block: Block, folds: np.ndarray | None) -> np.ndarray:
    if folds is None:
        return np.arange(len(block["kinds"]))
    return np.flatnonzero(
        decode_column(
            _map_values(block["folds"], lambda fold_ids: np.isin(fold_ids, folds))
        )
    )


def census(task: int, blocks: Iterable[Block]) -> Iterator[tuple]:
    """Yield row counts per block, fold and label kind."""
    for block in blocks:
        folds, fold_indices = block["folds"]
        for label_kind in range(OTHER_LABEL_KIND + 1):
            counts = np.bincount(fold_indices[block["kinds"] == label_kind]).tolist()
            yield from (
                (task, block["number"], fold, label_kind, count)
                for fold, count in zip(folds.tolist(), counts)
                if count
            )


def sampled(
    blocks: Iterable[Block],
    folds: np.ndarray | None,
    picks: Mapping[int, list[int]],
    class_weights: Sequence[float],
) -> Iterator[tuple[int, tuple]]:
    """Yield each feature's sampled values and weights, along with the total weight of all rows in ``folds``.

    ``picks`` maps each block ID to its sample indices, relative to the block's rows in ``folds``.
    """
    values, weights, total_weight = [], [], 0.0
    for block in blocks:
        if len(row_indices := _get_fold_row_indices(block, folds)):
            row_weights, sample_indices = (
                decode_column(
                    _weights(take_rows(block["labels"], row_indices), class_weights)
                ),
                picks[block["number"]],
            )
            values.append(
                [
                    decode_column(take_rows(column, row_indices[sample_indices]))
                    for column in block["features"]
                ]
            )
            weights.append(row_weights[sample_indices])
            # Sum sequentially, as MLlib does, because its bin edges depend on the floating-point rounding.
            total_weight += row_weights.cumsum()[-1]
    for feature, chunks in enumerate(zip(*values)):
        yield feature, (np.concatenate(chunks), np.concatenate(weights), total_weight)


def edges_of(samples: Iterable[tuple], share: float, bins: int) -> np.ndarray:
    """Compute one feature's bin edges from the per-partition output of :func:`sampled`."""
    values, weights, total_weights = zip(*samples)
    return compute_bin_edges(
        np.nan_to_num(np.concatenate(values)),
        np.concatenate(weights),
        share * sum(total_weights),
        bins,
    )


def binned(
    block: Block,
    folds: np.ndarray | None,
    edges: Sequence[np.ndarray],
    class_weights: Sequence[float] | None,
) -> Block:
    """Bin the rows in ``folds`` into a training block. With ``class_weights``, labels are mapped to -1 and 1."""
    row_indices = _get_fold_row_indices(block, folds)
    if not block["is_finite"].take(row_indices).all():
        raise ValueError("features and labels must be finite numbers")
    codes = np.empty(
        (len(edges), len(row_indices)), np.min_scalar_type(max(map(len, edges)))
    )
    # Column dictionaries also contain values from other folds, which have not been checked for finiteness.
    sanitize = np.asarray if block["is_finite"].all() else np.nan_to_num
    for feature, (column, bin_edges) in enumerate(
        zip(block["features"], edges, strict=True)
    ):
        codes[feature] = decode_column(
            _map_values(
                take_rows(column, row_indices),
                lambda values, bin_edges=bin_edges: assign_bins(
                    sanitize(values), bin_edges
                ),
            )
        )
    labels = take_rows(block["labels"], row_indices)
    columns = {
        "codes": codes,
        "labels": labels,
        "margins": np.zeros(len(row_indices)),
        "is_last": block["is_last"],
    }
    if class_weights:
        columns["labels"] = _map_values(labels, lambda values: 2 * values - 1)
        if set(class_weights) != {1}:
            columns["weights"] = _weights(labels, class_weights)
    return columns


def draw_pieces(
    batches: Iterable[pa.RecordBatch],
    starts: np.ndarray,
    homes: Sequence[tuple[int, int]],
    word: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Split position-sorted ``draws`` at block boundaries and tag each chunk with its block's partition and index."""
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    names = ["task", "place", "first", "words"]
    for batch in filter(len, batches):
        positions, draws = batch["position"].to_numpy(), batch[
            "draws"
        ].to_numpy().astype(word)
        block_indices = starts.searchsorted(positions, "right") - 1
        offsets = np.flatnonzero(np.diff(block_indices, prepend=-1))
        chunks = zip(offsets, np.split(draws, offsets[1:]))
        records = [
            (*homes[block_indices[offset]], positions[offset], chunk.tobytes())
            for offset, chunk in chunks
        ]
        yield pa.record_batch(list(map(pa.array, zip(*records), types)), names)


def joined_draws(
    task: int,
    pieces: Iterable[tuple[int, bytes]],
    blocks: Sequence[int],
    word: np.dtype,
) -> Iterator[np.ndarray]:
    """Concatenate a partition's sorted chunks into one array of draws per block.

    ``blocks`` holds the block count of each partition. An empty block has no chunks and yields an empty array.
    """
    pieces = iter(pieces)
    piece = next(pieces, None)
    for block_index in range(blocks[task]):
        buffer = bytearray()
        while piece is not None and piece[0] == block_index:
            buffer += piece[1]
            piece = next(pieces, None)
        yield np.frombuffer(buffer, word)


def unpickled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each pickled ``columns`` value into a record batch."""
    for batch in batches:
        yield from (
            pa.record_batch(pickle.loads(payload.as_py()))
            for payload in batch["columns"]
        )
