"""Hashed word shingle sets and a rarest-first shingle ordering for prefix filtering."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, log2

from tabforge.llm.arrays import splitmix64, slice_by_size, split_words
from tabforge.llm.columns import sanitize_text

# Odd multiplier for the polynomial hash over a shingle's word hashes (modulo 2 ** 64).
_HASH_BASE = 0x100000001B3
_SHINGLES_PER_BATCH = 1 << 22
_CELL_BITS = 22


def shingle_sets(texts: pa.StringArray, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces a single shingle, and a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    offsets = words.offsets.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    hashes = hashes[encoded.indices.to_numpy()]
    remaining_words = offsets[1:].repeat(np.diff(offsets)) - np.arange(
        len(hashes), dtype=np.int32
    )
    rolling_hashes = hashes
    for step in range(1, shingle_words):
        rolling_hashes = rolling_hashes * _HASH_BASE + np.roll(hashes, -step) * (
            remaining_words > step
        )
    shingles = splitmix64(rolling_hashes).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        yield _sorted_unique(
            shingles[start : max(end - shingle_words + 1, min(start + 1, end))]
        )


def set_name(shingles: np.ndarray) -> int:
    """Return a signed 64-bit hash that identifies a sorted shingle set."""
    return xxhash.xxh3_64_intdigest(shingles) - 2**63


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


@dataclass(frozen=True)
class ShingleOrder:
    """The most frequent ``shingles`` in a corpus and their ``magnitudes`` (integer log2 of the count).

    The ordering affects performance only, not which documents match. With frequent shingles last,
    shared boilerplate does not produce candidate pairs as long as the documents have enough unique content.
    """

    shingles: np.ndarray
    magnitudes: np.ndarray

    def table(self) -> np.ndarray:
        """Build the magnitude lookup table for :func:`select_rarest_prefix`, indexed by each shingle's low bits."""
        table = np.zeros(1 << _CELL_BITS, np.int8)
        np.maximum.at(table, self.shingles & len(table) - 1, self.magnitudes)
        return table


def order_shingles(
    documents: DataFrame, text: str, shingle_words: int, max_shingles: int
) -> ShingleOrder:
    """Find the most frequent shingles across all documents.

    Counts are approximate: tasks emit only the shingles that repeat within a batch of a few million.
    """
    texts = documents.select(sanitize_text(text))
    partial_counts = texts.mapInArrow(
        partial(_count_repeated_shingles, shingle_words=shingle_words),
        "shingle bigint, sets bigint",
    )
    totals = partial_counts.groupBy("shingle").agg(
        log2(F.sum("sets")).cast("tinyint").alias("magnitude")
    )
    top_shingles = (
        totals.orderBy(desc("magnitude"), "shingle").limit(max_shingles).toArrow()
    )
    return ShingleOrder(*(column.to_numpy() for column in top_shingles.columns))


def select_rarest_prefix(
    shingles: np.ndarray, magnitude_table: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, int | None]:
    """Return the ``prefix_length`` rarest of the sorted ``shingles`` and their anchor.

    Shingles are ranked by a :meth:`ShingleOrder.table`, with ties broken by hash. The anchor is the
    first prefix shingle with the same magnitude as the last. Near-duplicates usually share an anchor,
    even when their prefixes start with different rare shingles.
    """
    magnitudes = magnitude_table[shingles & len(magnitude_table) - 1]
    prefix_indices = magnitudes.argsort(kind="stable")[:prefix_length]
    return shingles[prefix_indices], (
        shingles[(magnitudes == magnitudes[prefix_indices[-1]]).argmax()]
        if len(prefix_indices)
        else None
    )


def _count_repeated_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    sets_by_hash, num_shingles = {}, 0
    for texts in (texts for batch in batches for texts in slice_by_size(batch[0])):
        for shingles in shingle_sets(texts, shingle_words):
            sets_by_hash[set_name(shingles)] = shingles
            num_shingles += len(shingles)
        if num_shingles >= _SHINGLES_PER_BATCH:
            yield _build_shingle_count_batch(list(sets_by_hash.values()))
            sets_by_hash, num_shingles = {}, 0
    if num_shingles:
        yield _build_shingle_count_batch(list(sets_by_hash.values()))


def _build_shingle_count_batch(sets: list[np.ndarray]) -> pa.RecordBatch:
    all_shingles = np.concatenate(sets)
    all_shingles.sort()
    shingles, duplicate_counts = np.unique(
        all_shingles[1:][all_shingles[1:] == all_shingles[:-1]], return_counts=True
    )
    return pa.record_batch({"shingle": shingles, "sets": duplicate_counts + 1})
