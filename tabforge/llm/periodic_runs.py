"""Detection of periodic repetition in text, as produced by looping generators and broken scrapers.

A *run* is a maximal span of words that repeats with its smallest period: no adjacent word can extend
it. Texts are split into blocks of doubling sizes. Each block size covers periods of four to eight
blocks, and the smallest size also covers all shorter periods, so every run contains whole blocks that
recur one period later. ``block_matches`` locates those blocks, and each match is extended word by word
to the boundaries of its run. This takes O(n log² n) time for a text of n words and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from tabforge.functions.columns import col
from tabforge.llm.arrays import factorize, get_bytes_and_offsets, split_words
from tabforge.llm.block_matches import TransformedBlocks
from tabforge.llm.columns import map_texts

_RESULT_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN_FIELDS = ["start", "length", "period"]

# Lookahead range, in blocks, of the windows searched for a block's next occurrence.
_NEAREST, _FARTHEST = 4, 8


@dataclass(frozen=True)
class PeriodicRunFinder:
    """Finds runs of at least ``min_words`` words and ``min_repeats`` periods, and collapses each to its first period.

    Words are split on ASCII whitespace and compared exactly. A null or empty text has no runs and
    collapses to the empty string. Texts are never truncated and need about 200 bytes of memory per word.
    Rows are processed independently, so duplicate rows and null ids are preserved, and empty input
    produces empty output.
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.min_words < 2:
            raise ValueError("a run has at least two words and two periods")

    def find_in_batch(self, texts: pa.StringArray) -> pa.StructArray:
        """Compute :func:`find_runs` for a batch of non-null texts, searched as one concatenated sequence."""
        words = split_words(texts)
        bounds = words.offsets.to_numpy().astype(np.int64)
        text_idx = pc.list_parent_indices(words).to_numpy()
        # Give each text its own range of codes so that runs cannot cross text boundaries.
        codes = text_idx * len(text_idx) + factorize(words.values)
        start, end, period = self._runs(
            codes, (np.diff(bounds) // self.min_repeats)[text_idx]
        ).T

        runs = pa.StructArray.from_arrays(
            [start - bounds[text_idx[start]], end - start, period], _RUN_FIELDS
        )
        keep_indices = np.flatnonzero(_uncovered_mask(start + period, end, len(codes)))
        collapsed = pc.binary_join(
            _group_by_text(words.values.take(keep_indices), keep_indices, bounds), " "
        )
        return pa.StructArray.from_arrays(
            [_group_by_text(runs, start, bounds), collapsed], ["runs", "collapsed"]
        )

    def trim_batch(self, texts: pa.StringArray) -> pa.StringArray:
        """Remove the words after each run's first period, along with the whitespace preceding each of them."""
        runs, (data, offsets) = self.find_in_batch(texts).field(
            "runs"
        ), get_bytes_and_offsets(texts)
        if not len(runs.values):
            return texts
        word_ends = _find_word_ends(data, offsets)
        start, length, period = (
            runs.values.field(name).to_numpy() for name in _RUN_FIELDS
        )
        start = (
            start
            + np.searchsorted(word_ends, offsets, "right")[
                pc.list_parent_indices(runs).to_numpy()
            ]
        )
        # Treat the batch's trailing whitespace as an extra word that belongs to no run.
        word_mask = _uncovered_mask(start + period, start + length, len(word_ends) + 1)
        byte_mask = word_mask.repeat(np.diff(word_ends, prepend=0, append=len(data)))
        trimmed_offsets = np.append(False, byte_mask).cumsum(dtype=np.int32)[offsets]
        return pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(trimmed_offsets), pa.py_buffer(data[byte_mask])
        )

    def _runs(self, codes: np.ndarray, max_period: np.ndarray) -> np.ndarray:
        """Return sorted (start, end, period) rows. ``max_period`` is the longest period that fits each word's text."""
        runs, block_size, min_lookahead = (
            np.empty((0, 3), np.int64),
            self._smallest_block(),
            0,
        )
        while (
            len(
                positions := np.flatnonzero(
                    max_period >= max(min_lookahead * block_size, 1)
                )
            )
            >= block_size
        ):
            blocks = TransformedBlocks(codes[positions], block_size)
            block_max_period = max_period[positions[::block_size]]
            for lookahead in range(min_lookahead, _FARTHEST):
                matches = blocks.occurrences(
                    np.flatnonzero(block_max_period >= lookahead * block_size),
                    lookahead,
                )
                seeds = self._worth_extending(
                    _find_seed_chains(matches, positions, lookahead), block_size, runs
                )
                if new_runs := [
                    run
                    for seed in seeds.tolist()
                    for run in self._extend(codes, *seed, block_size)
                ]:
                    runs = _deduplicate_runs(np.vstack([runs, new_runs]))
            block_size, min_lookahead = 2 * block_size, _NEAREST
        return runs

    def _smallest_block(self) -> int:
        """Return the largest block size for which even the shortest run has a whole block among its recurring words."""
        min_recurring_words = self.min_words - self.min_words // self.min_repeats
        return 1 << (min_recurring_words + 1).bit_length() - 2

    def _is_long_enough(
        self, length: np.ndarray, period: np.ndarray | int
    ) -> np.ndarray:
        return length >= np.maximum(self.min_words, self.min_repeats * period)

    def _worth_extending(
        self, seeds: np.ndarray, block_size: int, runs: np.ndarray
    ) -> np.ndarray:
        """Filter to seeds that could extend to a new run. This avoids O(n²) time on a text that repeats one word."""
        start, end, period = seeds.T
        # A seed spanning two periods inside a known run shares that run's shorter period, so it would be a duplicate.
        max_known_end = np.append(0, np.maximum.accumulate(runs[:, 1]))[
            np.searchsorted(runs[:, 0], start, "right")
        ]
        is_known = (end + period <= max_known_end) & (end - start >= period)
        return seeds[
            (period > 0)
            & ~is_known
            & self._is_long_enough(end - start + 2 * (block_size - 1) + period, period)
        ]

    def _extend(
        self, codes: np.ndarray, start: int, end: int, period: int, block_size: int
    ) -> Iterator[tuple[int, ...]]:
        """Extend a seed to its full run by comparing words directly. The run ends within one block on either side."""
        low = max(start - block_size, 0)
        high = min(end + block_size, len(codes) - period)
        mismatches = low + np.flatnonzero(
            codes[low:high] != codes[low + period : high + period]
        )
        starts = np.append(low, mismatches + 1)
        ends = np.append(mismatches, high) + period
        return (
            (starts[i], ends[i], period)
            for i in np.flatnonzero(self._is_long_enough(ends - starts, period))
        )


def find_runs(
    text: str | Column, finder: PeriodicRunFinder = PeriodicRunFinder()
) -> Column:
    """Return a struct column with the text's ``runs`` and the ``collapsed`` text.

    Runs may overlap and are sorted by start, then period. Each has a zero-based ``start``, a ``length``
    and a ``period``, all in words. The collapsed text omits every word that falls after the first
    period of any run, and joins the remaining words with single spaces.
    """
    return map_texts(text, lambda: finder.find_in_batch, _RESULT_SCHEMA)


def collapse_runs(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    finder: PeriodicRunFinder = PeriodicRunFinder(),
) -> DataFrame:
    """Return the key, ``runs`` and ``collapsed`` for each input row. Other columns are ignored, whatever their names."""
    runs_df = documents.select(
        col(key).alias("id"), find_runs(text, finder).alias("found")
    )
    return runs_df.select(col("id").alias(key), "found.*")


def trim_runs(
    documents: DataFrame,
    text: str = "text",
    finder: PeriodicRunFinder = PeriodicRunFinder(),
) -> DataFrame:
    """Trim every run to its first period, preserving all rows, columns and the remaining text's formatting.

    The result has the same words as the collapsed text but keeps line breaks and indentation. Texts
    without runs, including null and empty ones, are returned unchanged. No shuffle is required.
    """
    trimmed = map_texts(text, lambda: finder.trim_batch, "string")
    return documents.withColumn(text, when(col(text).isNotNull(), trimmed))


def _uncovered_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the given length that is true at positions outside every [start, end) interval."""
    coverage_deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return coverage_deltas.cumsum()[:-1] == 0


def _find_word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exclusive end offset of each word in a buffer of concatenated texts."""
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_boundary = np.append(is_space, True)
    is_boundary[offsets] = True
    return np.flatnonzero(~is_space & is_boundary[1:]) + 1


def _find_seed_chains(
    matches: np.ndarray, positions: np.ndarray, lookahead: int
) -> np.ndarray:
    """Return a (start, end, distance) seed for each chain of consecutive blocks that recur at the same distance."""
    block_size = len(matches)
    offsets, edges = np.nonzero(np.diff(matches, prepend=False, append=False))
    starts = positions[edges[0::2] * block_size]
    ends = positions[edges[1::2] * block_size - 1] + 1
    return np.column_stack([starts, ends, lookahead * block_size + offsets[0::2]])


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Drop duplicates found at multiples of a run's period, and sort by start, then period."""
    sorted_runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return sorted_runs[
        np.sort(np.unique(sorted_runs[:, :2], axis=0, return_index=True)[1])
    ]


def _group_by_text(
    items: pa.Array, positions: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, bounds).astype(np.int32), items
    )
