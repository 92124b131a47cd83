"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku, Jain and Das Sarma 2007).

Texts are hashed to 64-bit fingerprints map-side, and the fingerprints are deduplicated before the
search. Fingerprints within Hamming distance d differ in at most d blocks, so they match when the
remaining blocks are used as the join key. Oversized buckets are split recursively in the same way,
using the bits on which their members may still differ.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
)

from tabforge.functions.columns import constant
from tabforge.llm.columns import document_key, map_texts, materialize_and_coalesce
from tabforge.llm.components import connected_components
from tabforge.llm.verdicts import keep_group_representatives
from tabforge.operators.frames import union_all
from tabforge.operators.joins import lookup_join
from tabforge.runtime import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16

# Blocks per join key. At distance 2, three of five blocks give 38 bits, selective enough for billions of documents.
_KEY_BLOCKS = 3
_BUCKET_BYTES = 32


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is a single shingle; null or blank text returns 0.
    """
    return map_texts(
        text,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Int64Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, k, None) for k in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        chunks = (
            hashes[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
        )
        bit_counts = sum(
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
            for chunk in chunks
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 32
) -> DataFrame:
    """Return all pairs ``low`` < ``high`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The result may contain duplicate pairs. Only buckets of at most ``bucket_rows`` rows (or ``2**max_distance``,
    if larger) are self-joined, so the work per fingerprint is bounded regardless of the number of near-duplicates.
    """
    max_bucket_size = max(bucket_rows, 2**max_distance)
    # Each hash table buckets fingerprints by one mask and is identified by its index in ``masks``. Table 0 has one bucket.
    masks = [0]
    tables_to_split = [0]
    small_buckets = []
    bucket_keys = ["table", "bits"]
    pending = fingerprints.select("fingerprint", lit(0).alias("table"))
    while True:
        child_tables = {}
        for table in tables_to_split:
            first_child = len(masks)
            masks += _refine_masks(masks[table], max_distance)
            child_tables[table] = list(range(first_child, len(masks)))
        table_ids = constant(child_tables, "map<string, array<int>>")[
            col("table").cast("string")
        ]
        masked_bits = col("fingerprint").bitwiseAND(
            constant(masks, "array<bigint>")[col("table")]
        )
        members = pending.select(
            "fingerprint", explode(table_ids).alias("table")
        ).withColumn("bits", masked_bits)
        oversized_buckets, num_oversized = materialize_and_coalesce(
            members.groupBy(*bucket_keys).count().filter(col("count") > max_bucket_size)
        )
        if not num_oversized:
            break
        flagged = lookup_join(
            members, oversized_buckets, bucket_keys, num_oversized * _BUCKET_BYTES
        )
        small_buckets.append(flagged.filter("count IS NULL").drop("count"))
        pending = materialize(flagged.filter("count IS NOT NULL"))
        tables_to_split = sorted(oversized_buckets.agg(collect_set("table")).first()[0])
    bucketed = union_all([*small_buckets, members])
    low, high = (
        bucketed.withColumnRenamed("fingerprint", name) for name in ("low", "high")
    )
    return (
        low.join(high, bucket_keys)
        .filter(f"low < high AND bit_count(low ^ high) <= {max_distance}")
        .select("low", "high")
    )


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return signed masks such that fingerprints within ``max_distance`` that match under ``mask`` match under at least one."""
    free_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    num_blocks = min(max_distance + _KEY_BLOCKS, len(free_bits))
    blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        ~sum(excluded_blocks) for excluded_blocks in combinations(blocks, max_distance)
    ]


@dataclass(frozen=True)
class SimHashGrouper:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null and empty texts have fingerprint 0 and get no special handling. Rows with null or duplicate IDs
    are grouped by their own text, which is never truncated. Other columns may have any name. Empty
    input produces empty output.
    """

    shingle_words: int = 3
    max_distance: int = 2

    def report(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the key, the bigint ``fingerprint`` and the ``component_id`` for each input row.

        ``component_id`` is the smallest key in the row's group, and is null only if all of its keys are null.
        """
        component_id = coalesce("leader.id", "id").alias("component_id")
        return self._with_leaders(documents, key, text).select(
            col("id").alias(key), "fingerprint", component_id
        )

    def deduplicate(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per group, with all its columns: the row with the smallest key, nulls last.

        Ties between rows with the same key and text are broken arbitrarily.
        """
        return keep_group_representatives(
            documents, self._with_leaders(documents, key, text), key, text
        )

    def _with_leaders(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Return each row's key, fingerprint and group representative (``leader``, null for single-row groups)."""
        fingerprint_col = fingerprint(text, self.shingle_words).alias("fingerprint")
        fingerprinted = materialize(
            documents.select(*document_key(key, text), fingerprint_col)
        )
        min_key = F.min(
            struct(col("id").isNull().alias("nameless"), "id", "version")
        ).alias("first")
        distinct_fingerprints, _ = materialize_and_coalesce(
            fingerprinted.groupBy("fingerprint").agg(min_key, count("*").alias("rows"))
        )

        components = connected_components(
            find_near_duplicate_pairs(distinct_fingerprints, self.max_distance)
        ).withColumnRenamed("node", "fingerprint")
        duplicates = distinct_fingerprints.join(
            components, "fingerprint", "left"
        ).filter("rows > 1 OR component IS NOT NULL")
        members, _ = materialize_and_coalesce(
            duplicates.withColumn("component", coalesce("component", "fingerprint"))
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        return lookup_join(
            fingerprinted,
            lookup_join(members, representatives, ["component"]).select(
                "fingerprint", "leader"
            ),
            ["fingerprint"],
        )
