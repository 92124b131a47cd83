"""Per-text statistics on repeated word n-grams and duplicate lines, computed over Arrow batches."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabforge.llm.arrays import factorize, splitmix64

# Odd multiplier for the polynomial rolling hash (modulo 2 ** 64).
_HASH_BASE = 0x100000001B3


class RepeatedNgrams(NamedTuple):
    """Start positions, occurrence counts and seen-before flags of the n-grams that repeat within their text."""

    n: int
    starts: np.ndarray
    occurrences: np.ndarray
    seen_before: np.ndarray


class TokenizedBatch:
    """A batch of texts, split on ASCII whitespace and flattened into one sequence of words."""

    def __init__(self, texts: pa.StringArray) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        lengths = pc.utf8_length(tokens.flatten()).to_numpy()
        is_word = lengths > 0
        self._texts = len(texts)
        self._owner = pc.list_parent_indices(tokens).to_numpy()[is_word]
        # Include the text index in the hash so that n-grams only match within the same text.
        self._hashes = splitmix64(
            self._owner << 32 | factorize(tokens.flatten())[is_word]
        )
        self._chars_before = np.concatenate([[0], np.cumsum(lengths[is_word])])
        self.counts = np.bincount(self._owner, minlength=self._texts)
        self.chars = np.diff(self._chars_before[np.cumsum(self.counts)], prepend=0)

    def repeats(self, longest: int) -> Iterator[RepeatedNgrams]:
        """Yield the repeated n-grams for each n from 1 to ``longest``.

        An n-gram can only repeat if its first n - 1 words do, so each step extends only those rolling hashes.
        """
        starts = np.arange(len(self._hashes))
        hashes = np.zeros_like(self._hashes)
        text_end = np.cumsum(self.counts)[self._owner]
        for n in range(1, longest + 1):
            in_bounds = starts + n <= text_end[starts]
            starts = starts[in_bounds]
            hashes = hashes[in_bounds] * _HASH_BASE + self._hashes[starts + n - 1]
            codes = factorize(hashes)
            occurrences = np.bincount(codes)[codes]
            is_repeated = occurrences > 1
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            # Codes are assigned in order of first appearance, so only a first occurrence raises the running maximum.
            seen_before = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
            yield RepeatedNgrams(
                n, starts, occurrences[is_repeated], seen_before[is_repeated]
            )

    def covered(self, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Count the words and characters per text covered by the n-grams at ``starts``. Overlaps count once."""
        ends = starts + n
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        text_indices = self._owner[starts]
        chars = self._chars_before[ends] - self._chars_before[starts]
        return _sum_by_text(text_indices, ends - starts, self._texts), _sum_by_text(
            text_indices, chars, self._texts
        )

    def heaviest(
        self, starts: np.ndarray, n: int, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the maximum of occurrences times characters over the given n-grams, capped at each text's total."""
        max_chars = np.zeros(self._texts, np.int64)
        chars = self._chars_before[starts + n] - self._chars_before[starts]
        np.maximum.at(max_chars, self._owner[starts], occurrences * chars)
        return np.minimum(max_chars, self.chars)


def count_duplicate_lines(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's non-blank line count, duplicate line count and fraction of characters in duplicate lines.

    The first occurrence of a line does not count as a duplicate.
    """
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(raw_lines.flatten())).to_numpy() > 0
    )
    lines = raw_lines.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(raw_lines).to_numpy()[has_word]
    lengths = pc.utf8_length(lines).to_numpy()
    num_texts = len(texts)
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(text_indices << 32 | factorize(lines), return_index=True)[1]
    ] = False
    duplicate_char_ratio = share(
        _sum_by_text(text_indices, lengths * is_duplicate, num_texts),
        _sum_by_text(text_indices, lengths, num_texts),
    )
    return (
        np.bincount(text_indices, minlength=num_texts),
        _sum_by_text(text_indices, is_duplicate, num_texts),
        duplicate_char_ratio,
    )


def share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return the ratio of two counts, treating 0 / 0 as 0."""
    return numerator / np.maximum(denominator, 1)


def _sum_by_text(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.bincount(text_indices, values, num_texts).astype(np.int64)
