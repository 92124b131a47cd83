"""BPE merging of pre-token bytes into tokens, using a heap over a linked list of each pre-token's parts.

Most pre-tokens are words, too short to justify a Python loop each. Pre-tokens of similar length are
therefore merged in vectorized batches: their heaps and linked lists are stored in NumPy arrays, and
each step merges the lowest-ranked pair of every row. Length buckets with too few pre-tokens fall back
to a scalar loop. Both paths produce the same ids in O(n log n) steps.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from tabforge.llm.arrays import get_bytes_and_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_RANK = np.iinfo(np.int32).max

# Batch size in bytes, chosen so the arrays fit in the CPU cache, and the minimum row count worth vectorizing.
_BYTES_AT_ONCE, _MIN_ROWS = 1 << 17, 128


class PairMerger:
    """Applies BPE merges in vocabulary rank order: lowest-ranked pair first, leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pair_ranks = {
            ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]]: rank
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        }
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        # Looking up a pair that forms no token returns index -1, which selects the trailing _NO_RANK.
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def merge(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        lengths = np.diff(get_bytes_and_offsets(pre_tokens)[1])
        depths = np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        row_indices = [np.empty(0, np.int64)]
        merged = [pa.array([], _TOKEN_IDS_TYPE)]
        for depth in np.unique(depths).tolist():
            bucket_rows = np.flatnonzero(depths == depth)
            batch_size = max(1, _BYTES_AT_ONCE >> depth)
            for rows in np.array_split(bucket_rows, -(-len(bucket_rows) // batch_size)):
                batch = pre_tokens.take(rows)
                row_indices.append(rows)
                if len(rows) >= _MIN_ROWS:
                    merged.append(self._merge_side_by_side(batch, depth))
                else:
                    merged.append(
                        pa.array(
                            [
                                merge_bytes(pre_token, self._ranks)
                                for pre_token in batch.to_pylist()
                            ],
                            _TOKEN_IDS_TYPE,
                        )
                    )
        return pa.concat_arrays(merged).take(np.argsort(np.concatenate(row_indices)))

    def _merge_side_by_side(
        self, pre_tokens: pa.BinaryArray, depth: int
    ) -> pa.ListArray:
        """Merge a batch of pre-tokens of up to ``2 ** depth`` bytes, concatenated in ``parts`` with -1 separators."""
        data, offsets = get_bytes_and_offsets(pre_tokens)
        parts = np.insert(self._byte_ids[data], offsets, -1)
        row_starts = offsets + np.arange(1, len(offsets) + 1)
        next_idx = np.arange(1, len(parts) + 1)
        prev_idx = np.arange(-1, len(parts) - 1)
        ranks = np.full((len(pre_tokens), 1 << depth), _NO_RANK)
        ranks[np.arange(1 << depth) < np.diff(offsets)[:, None]] = self._rank(
            parts[:-1], parts[1:]
        )[parts[:-1] >= 0]
        heaps = _RankHeaps(ranks)
        rows = np.arange(len(pre_tokens))
        while len(rows):
            rows, position, rank = heaps.lowest(rows)
            row_start = row_starts[rows]
            left = row_start + position
            prev_part, right = prev_idx[left], next_idx[left]
            next_part = next_idx[right]
            parts[left], parts[right] = rank, -1
            next_idx[left], prev_idx[next_part] = next_part, left
            heaps.change(rows, right - row_start, _NO_RANK)
            heaps.change(rows, position, self._rank(rank, parts[next_part]))
            with_prev = np.flatnonzero(position)
            heaps.change(
                rows[with_prev],
                (prev_part - row_start)[with_prev],
                self._rank(parts[prev_part[with_prev]], rank[with_prev]),
            )
        remaining = np.flatnonzero(parts >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, row_starts).astype(np.int32),
            parts[remaining].astype(np.int32),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]


class _RankHeaps:
    """One tournament tree per row: each leaf packs a rank and its position, and each parent is its children's minimum."""

    def __init__(self, ranks: np.ndarray) -> None:
        self._width = ranks.shape[1]
        self._depth = self._width.bit_length() - 1
        levels = [ranks << self._depth | np.arange(self._width)]
        for _ in range(self._depth):
            levels.append(np.minimum(levels[-1][:, 0::2], levels[-1][:, 1::2]))
        # Node 1 is the root and node n has children 2n and 2n + 1; node 0 is padding.
        self._nodes = np.hstack([levels[-1], *reversed(levels)]).ravel()

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows that still have a mergeable pair, with the position and rank of each one's lowest-ranked pair."""
        roots = self._nodes[rows * (2 * self._width) + 1]
        active = np.flatnonzero(roots >> self._depth != _NO_RANK)
        return (
            rows[active],
            roots[active] & (self._width - 1),
            roots[active] >> self._depth,
        )

    def change(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Update the rank of one leaf per row and propagate the change to the root. Rows must be distinct."""
        row_starts = rows * (2 * self._width)
        node = positions + self._width
        key = ranks << self._depth | positions
        for _ in range(self._depth):
            flat_indices = row_starts + node
            self._nodes[flat_indices] = key
            np.minimum(key, self._nodes[flat_indices ^ 1], out=key)
            node >>= 1
        self._nodes[row_starts + 1] = key


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Return the token ids of a single pre-token, tracking its parts in a linked list indexed by start offset."""
    length, get_rank = len(pre_token), ranks.get
    next_idx = list(range(1, length + 2))
    prev_idx = list(range(-1, length))
    heap = [
        (rank, i, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_idx[start]
        # A heap entry is stale once either part has been merged; a part merged into its predecessor has next_idx 0.
        if not middle or next_idx[middle] != end:
            continue
        next_idx[start], next_idx[middle], prev_idx[end] = end, 0, start
        if (
            start
            and (rank := get_rank(pre_token[(prev_start := prev_idx[start]) : end]))
            is not None
        ):
            heappush(heap, (rank, prev_start, end))
        if (
            end < length
            and (rank := get_rank(pre_token[start : (next_end := next_idx[end])]))
            is not None
        ):
            heappush(heap, (rank, start, next_end))
    token_ids, start = [], 0
    while start < length:
        token_ids.append(ranks[pre_token[start : next_idx[start]]])
        start = next_idx[start]
    return tuple(token_ids)
