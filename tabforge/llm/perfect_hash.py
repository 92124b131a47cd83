"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabforge.llm.arrays import get_bytes_and_offsets, splitmix64


class PerfectHash:
    """Maps n distinct keys to n slots without collisions, with vectorized lookups over Arrow arrays.

    A key's hash selects a bucket. Each bucket stores either a seed that maps its keys to free slots
    or, for a single-key bucket, the slot itself encoded as a negative number.
    """

    def __init__(self, keys: pa.BinaryArray) -> None:
        hashes = _hash_bytes(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs one or more keys, all distinct")
        self._keys = keys
        self._seeds = _find_displacements(hashes)
        self._key_in_slot = np.argsort(self.slots(keys)).astype(np.int32)

    def slots(self, values: pa.BinaryArray) -> np.ndarray:
        """Return the slot of each value. Values that are not keys map to an arbitrary key's slot."""
        hashes = _hash_bytes(values)
        table_size = len(self._seeds)
        seeds = self._seeds[hashes % table_size]
        return np.where(
            seeds < 0,
            ~seeds,
            _compute_slots(hashes, seeds.astype(np.uint64), table_size),
        )

    def find(self, values: pa.BinaryArray) -> np.ndarray:
        """Return the index of each value in the keys, or -1 if it is not found."""
        key_indices = self._key_in_slot[self.slots(values)]
        return np.where(pc.equal(self._keys.take(key_indices), values), key_indices, -1)


def _find_displacements(hashes: np.ndarray) -> np.ndarray:
    """Find each bucket's seed, largest buckets first, testing each seed on all pending buckets of a size at once."""
    table_size = len(hashes)
    buckets = (hashes % table_size).astype(np.int64)
    bucket_sizes = np.bincount(buckets)[buckets]
    seeds = np.zeros(table_size, np.int64)
    occupied = np.zeros(table_size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        for seed in count():
            if not len(pending):
                break
            slots = _compute_slots(hashes[pending], seed, table_size)
            collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
            assigned = ~np.isin(buckets[pending], buckets[pending[collisions]])
            seeds[buckets[pending[assigned]]], occupied[slots[assigned]] = seed, True
            pending = pending[~assigned]
    seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return seeds


def _compute_slots(
    hashes: np.ndarray, seeds: np.ndarray | int, table_size: int
) -> np.ndarray:
    return (splitmix64(hashes + seeds) % table_size).astype(np.int64)


def _hash_bytes(values: pa.BinaryArray) -> np.ndarray:
    """Hash each value by summing the SplitMix64 hashes of its (position, byte) pairs."""
    data, offsets = get_bytes_and_offsets(values)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(positions << 8 | data))]
    )
    return np.diff(prefix_sums[offsets])
