"""NumPy views of Arrow text batches, for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_by_size(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Split a batch into slices of whole texts, so working memory scales with the longest text, not the batch."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end].cast(pa.string())


def get_bytes_and_offsets(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all values, and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_counts(texts: pa.StringArray) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values in each text."""
    data, offsets = get_bytes_and_offsets(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    return np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, dropping empty strings."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    cumulative_word_counts = np.append(0, is_word.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        cumulative_word_counts[tokens.offsets.to_numpy()], tokens.values.filter(is_word)
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, using the SplitMix64 increment and finaliser."""
    state = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)
