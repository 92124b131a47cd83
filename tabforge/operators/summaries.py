"""Summary statistics per column and per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, get, posexplode_outer, try_divide

from tabforge.functions.columns import col, constant, number_sql
from tabforge.limits import GROUP_ROWS
from tabforge.operators.frames import unpivot_numeric_columns
from tabforge.operators.joins import lookup_join, semi_join
from tabforge.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    exact_quantiles,
    interpolation_sql,
)
from tabforge.operators.ranking import top_n_rows
from tabforge.runtime import run_concurrently, materialize, create_small_df

STATISTICS = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")

# SQL templates over {x}. Detect constants with min = max, since their computed variance may not be exactly 0.
_MERGEABLE_AGGREGATES = (
    "count({x}) AS n",
    "count(*) - count({x}) AS null_cells",
    "avg({x}) AS mean",
    "IF(count({x}) > 1 AND min({x}) = max({x}), 0D, std({x})) AS std",
    "min({x}) AS min_value",
    "max({x}) AS max_value",
)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` with ``null_cells`` and exact summary statistics.

    ``std`` is the sample standard deviation. Undefined statistics are null.
    """
    agg_exprs = (expr(template.format(x="value")) for template in _MERGEABLE_AGGREGATES)
    moments, quartiles = run_concurrently(
        df.sparkSession,
        unpivot_numeric_columns(df, columns)
        .groupBy("column_name")
        .agg(*agg_exprs)
        .collect,
        lambda: column_quantiles(df, columns, list(QUARTILES.values())),
    )
    stats_by_column = {
        name: {"n": 0, "null_cells": 0, **dict(zip(QUARTILES, quartiles[name]))}
        for name in columns
    }
    for row in moments:
        stats_by_column[row.column_name] |= row.asDict()
    return create_small_df(
        df.sparkSession,
        [
            (name, stats["n"], stats["null_cells"], *map(stats.get, STATISTICS[1:]))
            for name, stats in stats_by_column.items()
        ],
        "column_name string, n bigint, null_cells bigint, "
        + ", ".join(f"{name} double" for name in STATISTICS[1:]),
    )


def describe_with_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend :func:`describe` with ``skewness`` and excess ``kurtosis``, using one extra scan.

    Both are corrected for sample size, and are 0 for a constant column. Standardising the values
    first keeps their fourth powers from overflowing.
    """
    stats_df = describe(df, columns)
    scales = {
        row.column_name: {"mean": row.mean, "std": row.std}
        for row in stats_df.collect()
    }
    scale = constant(scales, "map<string,struct<mean:double,std:double>>")[
        F.col("column_name")
    ]
    power_sums_df = (
        unpivot_numeric_columns(df, columns)
        .withColumn("z", try_divide(F.col("value") - scale["mean"], scale["std"]))
        .groupBy("column_name")
        .agg(expr("sum(z * z * z) AS cubes"), expr("sum(z * z * z * z) AS fourths"))
    )
    skewness = "cubes * n / (n - 1) / (n - 2)"
    kurtosis = (
        "(fourths * n * (n + 1) / (n - 1) - 3D * (n - 1) * (n - 1)) / (n - 2) / (n - 3)"
    )
    return stats_df.join(power_sums_df, "column_name", "left").selectExpr(
        *stats_df.columns,
        f"CASE WHEN n < 3 THEN NULL WHEN std = 0 THEN 0D ELSE {skewness} END AS skewness",
        f"CASE WHEN n < 4 THEN NULL WHEN std = 0 THEN 0D ELSE {kurtosis} END AS kurtosis",
    )


def describe_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the :func:`describe` statistics per group, for many groups with skewed sizes.

    Groups are counted first. Small groups are shuffled once and sorted locally. Groups above the row
    limit are never collected into one task: only their partial counts and sums are shuffled.
    """
    group_cols = [col(name) for name in by]
    group_sizes_df = df.groupBy(*group_cols).agg(expr("count(*) AS _rows"))
    large_groups_df = materialize(
        group_sizes_df.filter(F.col("_rows") > GROUP_ROWS.of(df))
    )
    if large_groups_df.isEmpty():
        stats_df = _describe_small_groups(df, columns, by)
    else:
        joined_df = lookup_join(
            df.select(*group_cols, *map(col, columns)), large_groups_df, by
        )
        stats_df = _describe_small_groups(
            joined_df.filter("_rows IS NULL"), columns, by
        ).unionByName(
            _describe_large_groups(joined_df.filter("_rows IS NOT NULL"), columns, by)
        )
    return stats_df.select(
        *group_cols, "column_name", "n", "null_cells", *STATISTICS[1:]
    )


def _describe_small_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    def interpolate_quantile(probability: float) -> Column:
        position = f"({probability}D * (n - 1))"
        lower, upper = (
            f"get(sorted, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            interpolation_sql(lower, upper, f"({position} - floor({position}))")
        )

    # Partial aggregation does not shrink collect_list output, so shuffle the raw rows instead.
    partitioned_df = df.repartition(*map(col, by))
    aggregated_df = _aggregate_per_column(
        partitioned_df,
        columns,
        by,
        [*_MERGEABLE_AGGREGATES, "sort_array(collect_list({x})) AS sorted"],
    )
    return aggregated_df.withColumns(
        {
            name: interpolate_quantile(probability)
            for name, probability in QUARTILES.items()
        }
    ).drop("sorted")


def _describe_large_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    keys = [*by, "column_name"]
    quartiles_df = (
        exact_quantiles(
            unpivot_numeric_columns(df, columns, by), keys, list(QUARTILES.values())
        )
        .groupBy(*map(col, keys))
        .agg(
            *(
                expr(f"max(IF(share = {probability}D, quantile, NULL)) AS {name}")
                for name, probability in QUARTILES.items()
            )
        )
    )
    return lookup_join(mergeable_statistics(df, columns, by), quartiles_df, keys)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    agg_templates: Sequence[str],
) -> DataFrame:
    """Apply ``agg_templates`` (SQL over ``{x}``) to all columns at once, returning one row per group and column."""
    structs = ", ".join(
        f"struct({', '.join(agg_templates).format(x=number_sql(name))})"
        for name in columns
    )
    group_cols = [col(name) for name in by]
    name = constant(list(columns), "array<string>")[F.col("_position")]
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"array({structs}) AS _columns"))
        .select(
            *group_cols, posexplode_outer("_columns").alias("_position", "_figures")
        )
        .select(*group_cols, name.alias("column_name"), "_figures.*")
    )


def mergeable_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max per group and column.

    These need a fixed amount of state per group, so ``df`` may be a streaming DataFrame.
    """
    return _aggregate_per_column(df, columns, by, _MERGEABLE_AGGREGATES)


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles per group and column from mergeable sketches, with the exact count ``n``.

    Each estimate is an observed value whose rank is off by at most ``rank_error * n + 1``.
    Sketches are combined before the shuffle, so a skewed group costs no more than any other.
    """
    # Merging sketches can double their error, so use a higher accuracy than requested.
    accuracy = round(4 / rank_error)
    sketch_template = (
        f"percentile_approx({{x}}, array(0.25, 0.5, 0.75), {accuracy}) AS estimates"
    )
    estimates_df = _aggregate_per_column(
        df, columns, by, ["count({x}) AS n", sketch_template]
    )
    return estimates_df.withColumns(
        {name: get("estimates", i) for i, name in enumerate(QUARTILES)}
    ).drop("estimates")


def group_summary(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Return the row count and statistics of one measure per group. Null keys form their own group."""
    return describe_groups(df, [measure], [group]).select(
        col(group),
        expr("n + null_cells AS row_count"),
        "n",
        "mean",
        "std",
        "min_value",
        "median",
        "max_value",
    )


def top_categories(df: DataFrame, column: str, count: int = 20) -> DataFrame:
    """Return the most frequent non-null values with ``row_count`` and rank (``place``), breaking ties by value."""
    counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(col(column))
        .agg(expr("count(*) AS row_count"))
    )
    return top_n_rows(counts_df, [desc("row_count"), col(column)], count)


def top_group_summary(
    df: DataFrame, group: str, measure: str, count: int = 20
) -> DataFrame:
    """Return :func:`group_summary` for the most frequent groups, ranked by non-missing value count."""
    top_groups_df = top_categories(df, group, count).select(col(group))
    summary_df = group_summary(semi_join(df, top_groups_df), group, measure)
    ranked_df = top_n_rows(summary_df, [desc("n"), col(group)], count)
    return ranked_df.select(col(group), "place", *summary_df.columns[1:])
