"""Pre-tokenization for byte-level BPE, which never merges across pre-token boundaries.

Which characters count as letters or digits depends on the regex engine's Unicode tables. Token ids
must match those tiktoken produces at serving time, so characters that tiktoken does not recognize
yet are treated as unassigned, regardless of the installed ``regex`` version.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from tabforge.llm.arrays import get_bytes_and_offsets

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_NONCHARACTER = "￿"

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)


class RunSplitter:
    """Vectorized pre-tokenizer that finds the matches of :data:`SPLIT_PATTERN` from changes in character category."""

    def __init__(self, char_categories: np.ndarray) -> None:
        self._kinds = char_categories

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's pre-tokens as UTF-8 bytes. Texts must not be null."""
        data, offsets = get_bytes_and_offsets(texts)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True)).astype(
            np.int32
        )
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_start = np.zeros(len(char_offsets), bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        split_offsets = char_offsets[self._starts(code_points, is_text_start)]
        pre_tokens = pa.Array.from_buffers(
            pa.binary(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(split_offsets, offsets).astype(np.int32), pre_tokens
        )

    def _starts(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token. Like ``is_text_start``, it also marks the batch end."""
        categories = self._kinds[code_points]
        is_start = is_text_start.copy()
        is_start[1:-1] |= categories[1:] != categories[:-1]
        # Split off the last whitespace character before non-whitespace; a plain space prefixes the next pre-token.
        last_spaces = np.flatnonzero(
            (categories[:-1] == _SPACE)
            & (categories[1:] != _SPACE)
            & ~is_text_start[1:-1]
        )
        is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
            last_spaces
        ] != ord(" ")
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


class PatternSplitter:
    """Regex-based pre-tokenizer that supports any split pattern, processing one text at a time."""

    def __init__(self, pattern: str, unknown_chars: str) -> None:
        self._pattern = regex.compile(pattern)
        self._stand_ins = dict.fromkeys(map(ord, unknown_chars), _NONCHARACTER)
        self._any_unknown = _character_class(unknown_chars or _NONCHARACTER)

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's pre-tokens as UTF-8 bytes. Texts must not be null."""
        has_unknown_chars = pc.match_substring_regex(
            texts, self._any_unknown
        ).to_pylist()
        return pa.array(
            list(map(self._pieces, texts.to_pylist(), has_unknown_chars)),
            pa.list_(pa.binary()),
        )

    def _pieces(self, text: str, has_unknown_chars: bool) -> list[str]:
        if not has_unknown_chars:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(text.translate(self._stand_ins))
        ]


def get_pre_tokenizer(pattern: str) -> RunSplitter | PatternSplitter:
    """Return the fastest splitter for the pattern. It embeds its lookup tables, so it can be serialized to executors."""
    if pattern == SPLIT_PATTERN:
        return RunSplitter(_classify_code_points())
    return PatternSplitter(pattern, find_chars_unknown_to_tiktoken())


def find_chars_unknown_to_tiktoken() -> str:
    """Return the characters that the ``regex`` package classifies as letters or digits but tiktoken does not."""
    regex_chars = regex.findall(_LETTER_OR_DIGIT, _all_characters())
    # With a single-byte vocabulary, the token ids are exactly the UTF-8 bytes of the matched characters.
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "probe", pat_str=_LETTER_OR_DIGIT, mergeable_ranks=ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(regex_chars)
            - set(bytes(encoding.encode_ordinary("".join(regex_chars))).decode())
        )
    )


def _classify_code_points() -> np.ndarray:
    """Build a lookup table from code point to character category."""
    chars = _all_characters()
    categories = np.full(len(chars), _SIGN, np.uint8)
    for category, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, chars):
            categories[slice(*match.span())] = category
    categories[list(map(ord, find_chars_unknown_to_tiktoken()))] = _SIGN
    return categories


def _all_characters() -> str:
    return "".join(map(chr, range(sys.maxunicode + 1)))


def _character_class(chars: str) -> str:
    """Build an RE2 character class that matches the given characters, written as code point ranges."""
    code_points = np.unique([ord(char) for char in chars])
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return (
        "[" + "".join(rf"\x{{{span[0]:X}}}-\x{{{span[-1]:X}}}" for span in ranges) + "]"
    )
