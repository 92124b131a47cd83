"""Equi-joins that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tabforge.functions.columns import col, quoted
from tabforge.limits import BROADCAST_BYTES, GROUP_ROWS, SHUFFLE_PARTITIONS
from tabforge.operators.frames import filled_cells, stack
from tabforge.runtime import materialize

_WORD_BYTES = 8
_MAX_SALTS = 1_000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including the full contents of strings and arrays."""
    return sum(
        (_estimate_value_bytes(col(f.name), f.dataType) for f in df.schema),
        lit(_WORD_BYTES),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(_WORD_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            payload = octet_length(value)
        case ArrayType(elementType=element_type):
            payload = aggregate(
                value,
                word_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=val_type):
            keys = map_keys(value)
            vals = map_values(value)
            payload = _estimate_value_bytes(
                keys, ArrayType(key_type)
            ) + _estimate_value_bytes(vals, ArrayType(val_type))
        case StructType():
            payload = sum(
                (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
                word_bytes,
            )
        case _:
            return word_bytes
    return word_bytes + coalesce(payload, lit(0))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key, using null-safe equality.

    The lookup table is materialized and measured unless ``lookup_bytes`` is given. If it fits the
    broadcast threshold, ``df`` is not shuffled. Otherwise both sides are shuffled and skewed keys are
    salted. Skew is detected by counting ``df`` by key, unless ``key_counts`` provides a ``count`` per
    key, which is required for streaming input.
    """
    if lookup_bytes is None:
        lookup_df = materialize(lookup_df)
        lookup_bytes = (
            lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
        )
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    ]
    if lookup_bytes <= BROADCAST_BYTES.of(df):
        lookup_df = broadcast(lookup_df)
    else:
        counts = (
            df.groupBy(*map(col, keys)).count() if key_counts is None else key_counts
        )
        df, lookup_df = _salt_skewed_keys(df, lookup_df, keys, counts)
        join_conditions.append("_salt = _salted_copy")
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        expr(" AND ".join(join_conditions)),
        "left",
    )
    return joined_df.drop(*key_aliases.values(), "_salt", "_salted_copy")


def _salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys in ``df`` and replicate their lookup rows once per salt value."""
    num_salts = min(max(SHUFFLE_PARTITIONS.of(df), 2), _MAX_SALTS)
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    # Any key outside the top num_salts accounts for less than 1 / num_salts of the rows.
    skewed_keys = (
        key_counts.filter(F.col("count") > GROUP_ROWS.of(df))
        .orderBy(desc("count"))
        .limit(num_salts)
    )
    is_skewed = key_hash.isin(
        [key for (key,) in skewed_keys.select(key_hash).collect()]
    ) | (filled_cells(keys) == 0)
    # Salting by input partition ID also spreads duplicate rows, and is deterministic across task retries.
    salt = when(is_skewed, spark_partition_id() % num_salts).otherwise(0)
    salt_values = sequence(lit(0), when(is_skewed, num_salts - 1).otherwise(0))
    return df.withColumn("_salt", salt), lookup_df.withColumn(
        "_salted_copy", explode(salt_values)
    )


def _with_membership_flag(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, keys_df.distinct().withColumn("_member", lit(True)), keys_df.columns
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on all of its columns, without duplicating rows."""
    return (
        _with_membership_flag(df, keys_df)
        .filter(F.col("_member").isNotNull())
        .drop("_member")
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, the complement of :func:`semi_join`."""
    return (
        _with_membership_flag(df, keys_df)
        .filter(F.col("_member").isNull())
        .drop("_member")
    )


def pivot_tables_by_key(
    dfs: Mapping[str, DataFrame], keys: Sequence[str], value_column: str
) -> DataFrame:
    """Pivot ``value_column`` from several DataFrames into one row per key, with a column named after each input.

    Rows are matched by key rather than position, in a single shuffle regardless of the number of inputs.
    """
    union_df = stack(
        {
            name: df.select(*map(col, keys), col(value_column))
            for name, df in dfs.items()
        },
        "_table",
    )
    return union_df.groupBy(*map(col, keys)).agg(
        *(
            F.max(when(F.col("_table") == name, col(value_column))).alias(name)
            for name in dfs
        )
    )
