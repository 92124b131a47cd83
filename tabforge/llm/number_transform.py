"""Number-theoretic transform (NTT): a Fourier transform modulo a prime, for convolutions without rounding error."""

import numpy as np

# 7 * 2 ** 26 + 1 and its primitive root. The prime is small enough that only products need reducing, not sums.
PRIME, _GENERATOR = 469_762_049, 3


def mod_prime(values: np.ndarray) -> np.ndarray:
    """Return the non-negative residues modulo ``PRIME``. NumPy's floor division is much faster than its modulo."""
    multiples = values // PRIME
    multiples *= PRIME
    return np.subtract(values, multiples, out=multiples)


def transform(columns: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Compute the NTT of each column of residues. The column length must be a power of two.

    The ``inverse`` transform is unnormalised: it returns the original columns multiplied by their length.
    """
    size = len(columns)
    twiddles = _modular_powers(
        pow(_GENERATOR, (-1 if inverse else 1) * (PRIME - 1) // size, PRIME), size // 2
    )
    # Row k holds frequency k of all interleaved subsequences. Each butterfly stage merges them in pairs.
    values = columns.reshape(1, -1)
    while len(values) < size:
        even = values[:, : values.shape[1] // 2]
        odd = values[:, values.shape[1] // 2 :]
        odd = (
            mod_prime(odd * twiddles[:: len(twiddles) // len(values), None])
            if len(values) > 1
            else odd
        )
        merged = np.empty((2, *even.shape), np.int64)
        np.add(even, odd, out=merged[0])
        np.subtract(even, odd, out=merged[1])
        values = merged.reshape(2 * len(values), -1)
    return mod_prime(values)


def _modular_powers(root: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(root, len(powers), PRIME) % PRIME]
        )
    return powers
