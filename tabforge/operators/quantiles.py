"""Exact quantiles by iterative histogram refinement, without sorting or shuffling the values.

Spark's exact ``percentile`` holds all values of a group in one task. Here each scan only counts the
values per bucket to locate the bucket containing each quantile. If that bucket has a single distinct
value, as is typical for rounded measurements, the quantile is resolved. Otherwise the next scan splits
only that bucket into about a million sub-buckets. Three scans are enough for a trillion values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, explode, expr, inline, lead

from tabforge.functions.columns import col, constant
from tabforge.operators.frames import unpivot_numeric_columns, union_all
from tabforge.operators.joins import lookup_join
from tabforge.runtime import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Round the value to ten significant bits (Veltkamp splitting), which preserves ordering.
_COARSE_BUCKET_SQL = (
    f"nanvl(value * {2**43 + 1}D - (value * {2**43 + 1}D - value), value)"
)
_FINE_BUCKET_SQL = f"floor((value - low) / (high - low) * {2**20})"


def exact_quantiles(
    df: DataFrame, by: Sequence[str], shares: Sequence[float], few_groups: bool = False
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` of non-null ``value``s per group and probability (``share``).

    One row per group and probability is kept between scans, in shared storage or, with ``few_groups``, embedded
    in the query plan. Use ``few_groups`` when the group count is fixed by the schema, as with columns and folds.
    """
    keys = [col(name) for name in by]
    values = df.filter("value IS NOT NULL")
    buckets = (
        _count_buckets(values, keys, _COARSE_BUCKET_SQL)
        .withColumn("share", explode(constant(list(shares), "array<double>")))
        .withColumn("position", expr("share * (total - 1)"))
    )
    resolved_dfs = []
    while True:
        target_buckets, size_bytes = _materialize_buckets(
            _find_bucket_at_position(buckets, keys), few_groups
        )
        resolved_dfs.append(target_buckets.filter("quantile IS NOT NULL"))
        pending_df = target_buckets.filter("quantile IS NULL")
        if pending_df.isEmpty():
            return union_all(resolved_dfs).select(*keys, "share", "quantile")
        bounds_df = pending_df.groupBy(*keys).agg(
            expr("collect_list(struct(share, position, low, high)) AS wanted")
        )
        joined_df = lookup_join(values, bounds_df, by, size_bytes).select(
            *keys, "value", inline("wanted")
        )
        buckets = _count_buckets(
            joined_df.filter("value BETWEEN low AND high"),
            [*keys, "share", "position"],
            _FINE_BUCKET_SQL,
        )


def _count_buckets(
    df: DataFrame, keys: Sequence[str | Column], bucket_sql: str
) -> DataFrame:
    """Build a histogram per group with each bucket's count (``cells``), min, max and preceding count (``before``).

    The window runs over a group's buckets, about a million at most, rather than its raw values.
    """
    # Hashing a 64-bit key is collision-free and avoids aggregating on keys that differ in only a few bits.
    counts = df.groupBy(*keys, expr(f"xxhash64({bucket_sql})")).agg(
        *map(expr, ("count(*) AS cells", "min(value) AS low", "max(value) AS high"))
    )
    window = Window.partitionBy(*keys).orderBy("low")
    count_sum = F.sum("cells")
    return counts.select(
        *keys,
        "cells",
        "low",
        "high",
        (count_sum.over(window) - F.col("cells")).alias("before"),
        count_sum.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("total"),
        lead("low").over(window).alias("next_value"),
    )


def interpolation_sql(lower: str, upper: str, fraction: str) -> str:
    """Return a SQL expression that linearly interpolates between two values. Infinite endpoints never yield NaN."""
    use_lower = f"{fraction} = 0 OR abs({lower}) = double('inf')"
    return f"IF({use_lower}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"


def _find_bucket_at_position(buckets: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Find the bucket containing each 0-based ``position``, with its ``quantile`` or null if still unresolved."""
    interpolated = interpolation_sql(
        "high", "coalesce(next_value, high)", "(position - (cells - 1))"
    )
    quantile = f"CASE WHEN position >= cells - 1 THEN {interpolated} WHEN position = 0 OR low = high THEN low END"
    return (
        buckets.withColumn("position", expr("position - before"))
        .filter("position >= 0 AND position < cells")
        .select(
            *keys, "share", "position", "low", "high", expr(f"{quantile} AS quantile")
        )
    )


def _materialize_buckets(
    buckets: DataFrame, few_groups: bool
) -> tuple[DataFrame, int | None]:
    """Materialize the buckets and return them with their size in bytes, or None if the size is unknown."""
    if not few_groups:
        return materialize(buckets), None
    arrow_table = buckets.toArrow()
    return (
        buckets.sparkSession.createDataFrame(arrow_table, buckets.schema),
        arrow_table.nbytes,
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each column, or None for all-null columns. Scans are shared across columns."""
    rows = exact_quantiles(
        unpivot_numeric_columns(df, columns), ["column_name"], shares, few_groups=True
    ).collect()
    quantile_lookup = {
        (name, probability): quantile for name, probability, quantile in rows
    }
    return {
        name: [quantile_lookup.get((name, probability)) for probability in shares]
        for name in columns
    }


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for all-null columns."""
    return (
        {
            name: median
            for name, (median,) in column_quantiles(df, columns, [0.5]).items()
        }
        if columns
        else {}
    )


def explode_training_folds(fold_column: str, folds: int) -> Column:
    """Explode each row into one row per fold other than its own, i.e. per model that trains on it."""
    return explode(
        array_remove(constant(list(range(folds)), "array<int>"), col(fold_column))
    )


def out_of_fold_medians(
    df: DataFrame, columns: Sequence[str], folds: int
) -> list[dict[str, float | None]]:
    """For each ``fold``, compute exact column medians over the other folds. Scans are shared across folds."""
    long_df = unpivot_numeric_columns(
        df.withColumn("left_out", explode_training_folds("fold", folds)),
        columns,
        ["left_out"],
    )
    rows = exact_quantiles(
        long_df, ["left_out", "column_name"], [0.5], few_groups=True
    ).collect()
    median_lookup = {
        (holdout_fold, name): median for holdout_fold, name, _, median in rows
    }
    return [
        {name: median_lookup.get((fold, name)) for name in columns}
        for fold in range(folds)
    ]
