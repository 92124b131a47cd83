"""Byte-level BPE encoding and decoding as column functions.

Each batch of texts is split into pre-tokens, and each distinct pre-token is encoded once. A minimal perfect
hash looks up those already in the vocabulary, avoiding a Python loop over words. The rest are merged pairwise
using a heap over a linked list of their bytes, which takes O(n log n) even for a very long pre-token.
Rows are encoded independently, so duplicate rows are preserved and empty input produces empty output.
"""

import base64
from collections.abc import Mapping
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabforge.functions.columns import col
from tabforge.llm.columns import map_texts
from tabforge.llm.pair_merges import PairMerger
from tabforge.llm.perfect_hash import PerfectHash
from tabforge.llm.pre_tokens import SPLIT_PATTERN, get_pre_tokenizer
from tabforge.llm.vocabulary_files import read_vocabulary


class BytePairVocabulary:
    """Maps each token's bytes to its rank, which is also its token id. There are no special tokens.

    The lowest-ranked pair is merged first, with ties going to the leftmost pair.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "the vocabulary must hold all 256 bytes, and no rank twice"
            )
        self._merger = PairMerger(ranks)
        self._pre_tokenizer = get_pre_tokenizer(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.fromiter(ranks.values(), np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @classmethod
    def from_file(
        cls,
        ranks_file: str = "byte_bpe_multi_50k.tiktoken",
        pattern: str = SPLIT_PATTERN,
    ) -> Self:
        """Load a vocabulary from a tiktoken file with one base64-encoded token and its rank per line."""
        entries = (
            line.rpartition(" ")
            for line in read_vocabulary(ranks_file).splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )

    def encode_batch(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text to token ids. Texts must not be null."""
        pre_tokens = self._pre_tokenizer.split(texts)
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        positions = self._whole_tokens.find(dict_encoded.dictionary)
        needs_merge = positions < 0
        num_distinct = len(positions)
        single_token_ids = pa.ListArray.from_arrays(
            np.arange(num_distinct + 1, dtype=np.int32), self._ids[positions]
        )
        merged_ids = self._merger.merge(dict_encoded.dictionary.filter(needs_merge))
        row_indices = np.where(
            needs_merge,
            num_distinct + np.cumsum(needs_merge) - 1,
            np.arange(num_distinct),
        )
        ids = pa.concat_arrays([single_token_ids, merged_ids]).take(
            row_indices[dict_encoded.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, ids.values, None))
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), decoded, None)


def encode(text: str | Column, vocabulary: BytePairVocabulary) -> Column:
    """Encode the full text as an ``array<int>`` of token ids. Null and empty texts produce an empty array."""
    return map_texts(text, lambda: vocabulary.encode_batch, "array<int>")


def decode(ids: str | Column, vocabulary: BytePairVocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

    @arrow_udf("binary")
    def decode_udf(batch: pa.Array) -> pa.Array:
        return vocabulary.decode_batch(batch)

    return decode_udf(col(ids))


def round_trip(text: str | Column, vocabulary: BytePairVocabulary) -> Column:
    """Encode and decode the text in a single Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        ids = vocabulary.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode_batch(ids)], ["ids", "decoded"]
        )

    return map_texts(
        text, lambda: encode_and_decode, "struct<ids: array<int>, decoded: binary>"
    )
