"""Join per-document results back to the full corpus while avoiding a shuffle of unmatched documents."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tabforge.functions.columns import col
from tabforge.limits import BROADCAST_BYTES
from tabforge.llm.columns import document_key, packed, materialize_and_coalesce
from tabforge.operators.joins import lookup_join, estimate_row_bytes
from tabforge.runtime import materialize

# The Bloom filter is a table of indexed 64-bit words. Each key sets a few bits in a single word.
_WORD_ROW_BYTES = 24
_MIN_WORDS = 16
_BITS_PER_KEY = 3


def join_verdicts(df: DataFrame, verdicts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``verdicts``, which must have one row per key, using null-safe key equality.

    ``verdicts`` is broadcast if it fits within the broadcast limit. Otherwise, a Bloom filter sized to
    that limit is broadcast, and only candidate matches are shuffled and joined. The remaining rows are
    rescanned without a shuffle, so ``df`` should be materialized. Bloom filter false positives add
    rows to the join but never change the result.
    """
    verdicts = materialize(verdicts)
    size_bytes = verdicts.agg(F.sum(estimate_row_bytes(verdicts))).first()[0] or 0
    if size_bytes <= BROADCAST_BYTES.of(df):
        return lookup_join(df, verdicts, keys, size_bytes)
    candidates, unmatched = split_by_bloom_filter(
        df, verdicts, keys, max(_MIN_WORDS, BROADCAST_BYTES.of(df) // _WORD_ROW_BYTES)
    )
    return lookup_join(candidates, verdicts, keys, size_bytes).unionByName(
        unmatched, allowMissingColumns=True
    )


def without(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti join ``df`` against ``rejected``, using all columns of ``rejected`` as null-safe join keys."""
    flagged = join_verdicts(
        df, rejected.distinct().withColumn("_rejected", lit(True)), rejected.columns
    )
    return flagged.filter(F.col("_rejected").isNull()).drop("_rejected")


def keep_group_representatives(
    documents: DataFrame, members: DataFrame, key: str, text: str
) -> DataFrame:
    """Keep one representative row per group and all ungrouped rows, preserving every column.

    ``members`` holds each row's ``id`` and ``version``, and those of its ``leader`` (null for ungrouped rows).
    """
    grouped = members.filter(F.col("leader").isNotNull())
    is_leader = F.col("id").eqNullSafe(F.col("leader.id")) & (
        F.col("version") == F.col("leader.version")
    )
    member_counts = grouped.groupBy("id", "version", is_leader.alias("leads")).count()
    duplicates, _ = materialize_and_coalesce(
        member_counts.filter("NOT leads OR count > 1")
    )
    packed_docs = packed(documents, *document_key(key, text))
    deduplicated = without(packed_docs, duplicates.select("id", "version"))
    duplicate_leaders = duplicates.filter("leads")
    if duplicate_leaders.count():
        leader_rows = (
            join_verdicts(packed_docs, duplicate_leaders, ["id", "version"])
            .filter("leads")
            .select(*packed_docs.columns)
        )
        deduplicated = deduplicated.unionByName(
            leader_rows.dropDuplicates(["id", "version"])
        )
    return deduplicated.select("row.*")


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches with ``members`` and definite non-matches. Broadcasts at most ``words`` rows."""
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )

    bloom = materialize(
        members.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.join(broadcast(bloom), word_index == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(is_candidate).drop(*bloom.columns), probed.filter(
        ~is_candidate
    ).drop(*bloom.columns)
