"""Running totals and row numbers that avoid sorting a whole table or a skewed group in one task.

A plain window sorts each of its partitions in a single task. Here the sort order is first split
into range slices at sampled boundary keys. Each slice is windowed separately, then offset by the
subtotals of the preceding slices. Ranking metrics, category codes and splits all build on this.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    from_json,
    get,
    lit,
    row_number,
    struct,
    when,
)

from tabforge.functions.columns import col, constant
from tabforge.limits import SHUFFLE_PARTITIONS, SLICE_ROWS
from tabforge.operators.frames import sample_for_partitioning, with_row_id

_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 4


def running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each weight, within groups of ``by``.

    ``_before`` sums the weight over the group's preceding rows and ``_total`` over the whole group.
    The order is ascending with nulls first; negate a numeric key to sort descending. Sort keys should
    be unique within a group, since equal keys share a slice: pre-aggregate ties or add a tie-breaker.
    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    group_cols = [col(name) for name in by]
    order_cols = [col(key) for key in order_by]
    row_count = df.count()
    rows_per_slice = SLICE_ROWS.of(df)
    if by and row_count <= rows_per_slice:
        return df.withColumns(_window_totals(weights, group_cols, order_cols))

    num_slices = min(
        row_count // rows_per_slice + 2,
        _SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.of(df),
    )
    sliced_df = _assign_range_slices(
        df, [*group_cols, *order_cols], num_slices, row_count
    )
    subtotals_df = sliced_df.groupBy("_slice", *group_cols).agg(
        *(F.sum(w).alias(f"_{name}") for name, w in weights.items())
    )
    windowed_df = sliced_df.withColumns(
        _window_totals(weights, [F.col("_slice"), *group_cols], order_cols)
    )
    names = list(weights)
    with_offsets_df = (
        _add_slice_offsets_by_group(windowed_df, subtotals_df, names, by)
        if by
        else _add_slice_offsets(windowed_df, subtotals_df, names, num_slices)
    )
    adjusted_totals = {}
    for name in names:
        before_name = f"{name}_before"
        total_name = f"{name}_total"
        adjusted_totals[before_name] = col(before_name) + coalesce(
            F.col("_carried")[before_name], lit(0)
        )
        adjusted_totals[total_name] = coalesce(
            F.col("_carried")[total_name], col(total_name)
        )
    return with_offsets_df.withColumns(adjusted_totals).drop("_slice", "_carried")


def _window_totals(
    weights: Mapping[str, Column],
    partition_cols: Sequence[Column],
    order_cols: Sequence[Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, weight in weights.items():
        totals[f"{name}_before"] = coalesce(
            F.sum(weight).over(preceding_window), lit(0)
        )
        totals[f"{name}_total"] = F.sum(weight).over(full_window)
    return totals


def _add_slice_offsets(
    df: DataFrame, subtotals_df: DataFrame, names: Sequence[str], num_slices: int
) -> DataFrame:
    """Add ``_carried`` with each row's slice offsets and the grand totals. Expects one subtotal row per slice."""
    subtotals_by_slice = {row["_slice"]: row.asDict() for row in subtotals_df.collect()}
    offset_cols = []
    for name in names:
        prefix_sums = accumulate(
            (
                subtotals_by_slice.get(i, {}).get(f"_{name}") or 0
                for i in range(num_slices)
            ),
            initial=0,
        )
        offsets = constant(
            list(prefix_sums), f"array<{dict(subtotals_df.dtypes)[f'_{name}']}>"
        )
        offset_cols += [
            offsets[F.col("_slice")].alias(f"{name}_before"),
            offsets[num_slices].alias(f"{name}_total"),
        ]
    return df.withColumn("_carried", struct(*offset_cols))


def _add_slice_offsets_by_group(
    df: DataFrame, subtotals_df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``_carried`` offsets for groups that span multiple slices; single-slice groups need none."""
    subtotal_cols = {name: col(f"_{name}") for name in names} | {"_slices": lit(1)}
    offsets_df = (
        subtotals_df.withColumns(
            _window_totals(subtotal_cols, [col(name) for name in by], [F.col("_slice")])
        )
        .filter(F.col("_slices_total") > 1)
        .select(struct("*").alias("_carried"))
    )
    join_conditions = [
        col(name).eqNullSafe(F.col("_carried")[name]) for name in ("_slice", *by)
    ]
    # Each boundary splits at most one group, so the broadcast has at most two rows per boundary.
    return df.join(broadcast(offsets_df), join_conditions, "left")


def _assign_range_slices(
    df: DataFrame, keys: Sequence[Column], num_slices: int, row_count: int
) -> DataFrame:
    """Add ``_slice``, assigning each row to one of at most ``num_slices`` similarly sized key ranges.

    Keys are sampled by hash and the boundaries are embedded in the plan as a literal. Unlike range
    partitioning, the assignment is therefore deterministic across reads and retries.
    """
    keyed_df = df.withColumn(
        "_key", struct(*(key.alias(f"part_{i}") for i, key in enumerate(keys)))
    )
    sample_df = sample_for_partitioning(
        keyed_df.select("_key"),
        ["_key"],
        num_slices * _SAMPLES_PER_SLICE - 1,
        row_count,
    )
    boundaries_df = sample_df.selectExpr(
        f"filter(sort_array(collect_list(_key)), (key, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0) AS cuts"
    )
    num_boundaries, boundaries_json = boundaries_df.selectExpr(
        "size(cuts)", "to_json(cuts)"
    ).first()

    # Unroll the binary search into one projection per step so that, unlike a loop, it stays in codegen.
    boundaries = from_json(lit(boundaries_json), boundaries_df.schema["cuts"].dataType)
    slice_index = F.col("_slice")
    sliced_df = keyed_df.withColumn("_slice", lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        at_or_above_boundary = get(boundaries, slice_index + (2**bit - 1)) <= F.col(
            "_key"
        )
        sliced_df = sliced_df.withColumn(
            "_slice",
            when(at_or_above_boundary, slice_index + 2**bit).otherwise(slice_index),
        )
    return sliced_df.drop("_key")


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers per group in ascending order. Sort keys should be unique within a group."""
    ranked_df = running_totals(df, order_by, {"_rows": lit(1)}, by)
    return ranked_df.withColumn(name, F.col("_rows_before") + start).drop(
        "_rows_before", "_rows_total"
    )


def add_row_numbers_with_ties(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add zero-based row numbers, allowing any number of tied sort keys or duplicate rows."""
    return add_row_numbers(with_row_id(df, "_copy"), [*order_by, "_copy"], name).drop(
        "_copy"
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], count: int, name: str = "place"
) -> DataFrame:
    """Return the first ``count`` rows in sort order, numbered from 1. Each task keeps only its local top N."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn(name, row_number().over(Window.orderBy(*order_by)))
