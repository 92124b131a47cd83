"""Exact token counting in bounded memory for documents of any length.

A tokenizer uses hundreds of bytes per token, so long texts are encoded in overlapping chunks. A
byte-level BPE tokenizer first splits text into pre-tokens, left to right with no lookbehind, and never
merges across them. If two chunks share a pre-token boundary far enough from the end of the first, they
can be spliced there: the first chunk is correct up to the boundary and the second from it onward.
Texts that fit in one chunk need no offsets. They are counted word by word with the same tokenizer, since
a space after a visible character always starts a pre-token. Each task caches its per-word token counts.
"""

import json
import os
from bisect import bisect_left
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from tabforge.llm.arrays import get_bytes_and_offsets
from tabforge.llm.columns import TextKernel, map_texts
from tabforge.llm.vocabulary_files import read_vocabulary

# Characters of lookahead the split pattern needs to delimit a pre-token, as in "'ll".
_LOOKAHEAD = 3

_REMEMBERED_WORDS, _REMEMBERED_CHARS = 1 << 19, 40


def count_tokens(
    text: str | Column,
    tokenizer_file: str = "byte_bpe_50k.json",
    chunk_chars: int = 16_384,
    overlap: int = 64,
) -> Column:
    """Return the token count of the full text as a bigint, or 0 for null or empty text.

    No special tokens are added, and a special token that appears literally in the text counts as one
    token. If two chunks share no boundary, ``overlap`` is doubled until they do, so the count is
    independent of ``chunk_chars`` and ``overlap``. A pre-token longer than a chunk is still encoded whole.
    Rows are counted independently, so duplicates are preserved and empty input produces empty output.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    tokenizer_json = read_vocabulary(tokenizer_file)
    guard_chars = _compute_guard_chars(json.loads(tokenizer_json))

    def make_kernel() -> TextKernel:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor could trim whitespace from the offsets.
        tokenizer.post_processor = None
        return ChunkedTokenCounter(
            tokenizer, chunk_chars, overlap, guard_chars
        ).count_batch

    return map_texts(text, make_kernel, "bigint")


def _compute_guard_chars(tokenizer_config: dict) -> int:
    """Return the number of trailing characters in a chunk whose pre-tokens may be affected by truncation.

    Raises ``ValueError`` if splicing is not known to be exact for the tokenizer.
    """
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    added_tokens = tokenizer_config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    uses_context = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or uses_context
        or tokenizer_config["normalizer"]
    ):
        raise ValueError(
            "only a byte-level tokenizer that leaves its text unchanged can be spliced"
        )
    return _LOOKAHEAD + max(
        (len(token["content"]) for token in added_tokens), default=0
    )


class _Chunk:
    """The encoding of ``text[start:end]``, addressed by character offsets into the full text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        self._encoding = tokenizer.encode(text[start:end], add_special_tokens=False)

    def __len__(self) -> int:
        return len(self._encoding)

    def boundaries(self, low: int, high: int) -> dict[int, int]:
        """Map the offset of each boundary between pre-tokens in ``[low, high)`` to the number of preceding tokens."""
        start_token, end_token = (
            bisect_left(range(len(self)), offset, key=self._place_of)
            for offset in (low, high)
        )
        token_to_word = self._encoding.token_to_word
        return {
            self._place_of(i): i
            for i in range(max(start_token, 1), end_token)
            if token_to_word(i) != token_to_word(i - 1)
        }

    def _place_of(self, token_index: int) -> int:
        return self.start + self._encoding.token_to_chars(token_index)[0]


@dataclass(frozen=True)
class ChunkedTokenCounter:
    """Counts tokens chunk by chunk, ignoring boundaries within ``guard`` characters of a chunk's end."""

    tokenizer: Tokenizer
    chunk_chars: int
    overlap: int
    guard: int
    _word_counts: dict[str, int] = field(default_factory=dict, init=False)

    def count_batch(self, batch: pa.StringArray) -> pa.Int64Array:
        """Return :meth:`count` for each text in the batch. The batch must not contain nulls."""
        added_tokens_contain_space = any(
            " " in token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        use_word_counts = (pc.utf8_length(batch).to_numpy() <= self.chunk_chars) & (
            not added_tokens_contain_space
        )
        counts = np.empty(len(batch), np.int64)
        counts[use_word_counts] = self._count_by_words(batch.filter(use_word_counts))
        counts[~use_word_counts] = list(
            map(self.count, batch.filter(~use_word_counts).to_pylist())
        )
        return pa.array(counts)

    def count(self, text: str) -> int:
        """Return the same token count as encoding the full text in one call."""
        # ``token_offset`` plus a token's index in the current chunk is its index in the full text.
        token_offset, overlap, next_start = 0, self.overlap, self.chunk_chars
        current_chunk = _Chunk(self.tokenizer, text, 0, next_start + overlap)
        while current_chunk.end < len(text):
            next_chunk = _Chunk(
                self.tokenizer,
                text,
                next_start,
                current_chunk.end + self.chunk_chars + self.overlap,
            )
            current_boundaries, next_boundaries = (
                chunk.boundaries(next_start, current_chunk.end - self.guard)
                for chunk in (current_chunk, next_chunk)
            )
            if shared_boundaries := current_boundaries.keys() & next_boundaries.keys():
                splice_point = max(shared_boundaries)
                token_offset += (
                    current_boundaries[splice_point] - next_boundaries[splice_point]
                )
                current_chunk, overlap, next_start = (
                    next_chunk,
                    self.overlap,
                    current_chunk.end + self.chunk_chars,
                )
            else:
                overlap *= 2
                current_chunk = _Chunk(
                    self.tokenizer, text, current_chunk.start, next_start + overlap
                )
        return token_offset + len(current_chunk)

    def _count_by_words(self, texts: pa.StringArray) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(texts)
        # Visible ASCII, or the second byte of a character from U+00C0 to U+07FF, none of which is whitespace.
        ends_visible_char = (data > 0x20) & (data < 0x7F) | (
            np.roll(data, 1) >= 0xC3
        ) & (np.roll(data, 1) < 0xE0)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[offsets] = (
            ends_visible_char[:-1] & (data[1:] == 0x20),
            True,
        )
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        token_counts = np.array(
            self._count_words(words.dictionary.to_pylist()), np.int64
        )[words.indices.to_numpy()]
        return np.diff(
            np.append(0, token_counts.cumsum())[np.searchsorted(word_offsets, offsets)]
        )

    def _count_words(self, words: list[str]) -> list[int]:
        cache = self._word_counts
        if len(cache) > _REMEMBERED_WORDS:
            cache.clear()
        uncached_words = [word for word in words if word not in cache]
        new_counts = dict(
            zip(
                uncached_words,
                map(
                    len,
                    self.tokenizer.encode_batch_fast(
                        uncached_words, add_special_tokens=False
                    ),
                ),
            )
        )
        cache.update(
            (word, count)
            for word, count in new_counts.items()
            if len(word) <= _REMEMBERED_CHARS
        )
        return [
            new_counts[word] if word in new_counts else cache[word] for word in words
        ]
