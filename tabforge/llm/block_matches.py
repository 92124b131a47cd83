"""Find repeated blocks in a sequence using convolution-based matching (Clifford and Clifford 2007).

A block matches the subsequence at a given offset if and only if their squared differences sum to zero. That
sum equals the two sums of squares minus twice the cross-correlation, and one product of number-theoretic
transforms gives the correlations for as many offsets as the block length. Sums are computed modulo a prime,
so there are no false negatives, and the false positive rate is about one in 470 million positions.
"""

from collections.abc import Iterator

import numpy as np

from tabforge.llm.number_transform import PRIME, mod_prime, transform

# Transform blocks in batches of about this many words so that they fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 14


class TransformedBlocks:
    """A sequence of integer codes, split into blocks of ``size`` (a power of two) with precomputed transforms."""

    def __init__(self, codes: np.ndarray, size: int) -> None:
        self.size, self.count = size, len(codes) // size
        padded = np.pad(mod_prime(codes), (0, (self.count + 2) * size - len(codes)))
        prefix_squares = np.append(0, mod_prime(padded * padded).cumsum())
        # Entry [d, j] is the sum of squares of the block-length subsequence starting at offset d in block j.
        self._squares = (
            (prefix_squares[size:-1] - prefix_squares[: -size - 1])
            .reshape(-1, size)
            .T.copy()
        )
        batches = self._in_runs(padded.reshape(-1, size))
        self._spectra = np.hstack(
            [
                transform(np.vstack([batch.T, np.zeros_like(batch.T)]))
                for batch in batches
            ]
        )
        # A window spans two blocks. Shifting the second by half the transform length negates its odd frequencies.
        self._windows = (
            self._spectra[:, :-1]
            + np.resize([1, -1], 2 * size)[:, None] * self._spectra[:, 1:]
        )
        # Reversing the frequencies turns convolution into correlation; the scale factor yields twice the correlation.
        self._spectra = mod_prime(
            self._spectra[-np.arange(2 * size)] * pow(size, -1, PRIME)
        )

    def occurrences(self, blocks: np.ndarray, block_offset: int) -> np.ndarray:
        """Return a mask where [d, j] means block j is in ``blocks`` and repeats ``block_offset`` blocks plus d words later."""
        matches = np.zeros((self.size, self.count), bool)
        for batch in self._in_runs(blocks[blocks + block_offset < self.count]):
            products = mod_prime(
                self._spectra.take(batch, axis=1)
                * self._windows.take(batch + block_offset, axis=1)
            )
            squares = self._squares[0, batch] + self._squares.take(
                batch + block_offset, axis=1
            )
            matches[:, batch] = (
                mod_prime(squares) == transform(products, inverse=True)[: self.size]
            )
        return matches

    def _in_runs(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = max(_WORDS_PER_BATCH // self.size, 8)
        return (
            blocks[start : start + batch_size]
            for start in range(0, len(blocks), batch_size)
        )
