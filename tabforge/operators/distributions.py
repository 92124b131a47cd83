"""Compute the data for distribution plots from the full dataset, without sampling."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    count,
    explode,
    expm1,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    when,
)

from tabforge.functions.columns import col, constant, number
from tabforge.functions.derived import equal_width_bin
from tabforge.functions.normal import normal_density, normal_quantile
from tabforge.operators.frames import unpivot_numeric_columns
from tabforge.operators.joins import lookup_join
from tabforge.operators.quantiles import QUARTILES, column_quantiles
from tabforge.operators.ranking import running_totals
from tabforge.operators.summaries import describe, describe_groups
from tabforge.runtime import materialize

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# Binning values at 1/64 of a bandwidth and truncating the kernel at 9 bandwidths keeps the
# density error within 0.2% of the exact curve's peak, for up to 10^12 values.
_BINS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF_BANDWIDTHS = 9


def _with_column_stats(
    df: DataFrame, stats_by_column: Mapping[str, dict], schema: str
) -> DataFrame:
    """Add statistics per ``column_name`` from a literal map, dropping rows that have no entry."""
    stats = constant(dict(stats_by_column), f"map<string,struct<{schema}>>")[
        F.col("column_name")
    ]
    matched = df.filter(F.col("column_name").isin(list(stats_by_column)))
    return matched.withColumn("_figures", stats).select(
        *map(col, df.columns), "_figures.*"
    )


def _values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    return unpivot_numeric_columns(df, columns, id_cols).filter(
        F.col("value").isNotNull()
    )


def _collect_column_stats(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the count, min, max and standard deviation of each column with non-null values."""
    agg_exprs = (
        "count(*) AS n",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "std(value) AS std",
    )
    return (
        _values(df, columns).groupBy("column_name").agg(*map(expr, agg_exprs)).collect()
    )


def _numbered(df: DataFrame, counts: Mapping[str, int], index_col: str) -> DataFrame:
    """Generate the indices ``[0, count)`` for each ``column_name``."""
    count_map = constant(dict(counts), "map<string,bigint>")
    return (
        df.sparkSession.range(max(counts.values(), default=0))
        .select("id", explode(count_map).alias("column_name", "count"))
        .filter(F.col("id") < F.col("count"))
        .select("column_name", F.col("id").cast("int").alias(index_col))
    )


def automatic_bin_count(
    n: int, low: float, high: float, interquartile_range: float
) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    if low == high:
        return 1
    width = (high - low) / (math.log2(n) + 1)
    if interquartile_range > 0:
        width = min(width, 2 * interquartile_range / n ** (1 / 3))
    return math.ceil(round((high - low) / width, 9))


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    ``bins`` defaults to :func:`automatic_bin_count` for each column. Constant columns use a
    range of width 1, and all-null columns produce no rows.
    """
    bin_specs = {}
    for row in (
        _collect_column_stats(df, columns)
        if bins
        else describe(df, columns).filter("n > 0").collect()
    ):
        low, high = row.min_value, row.max_value
        num_bins = bins or automatic_bin_count(row.n, low, high, row.q75 - row.q25)
        margin = 0.5 if low == high else 0.0
        bin_specs[row.column_name] = {
            "low": low - margin,
            "high": high + margin,
            "bins": num_bins,
        }
    schema = "low:double, high:double, bins:bigint"
    low, high, num_bins, bin_no = map(F.col, ("low", "high", "bins", "bin_no"))
    counts = (
        _with_column_stats(_values(df, columns), bin_specs, schema)
        .groupBy(
            "column_name",
            equal_width_bin(F.col("value"), low, high, num_bins).alias("bin_no"),
        )
        .agg(count("*").alias("n"))
    )
    all_bins = _numbered(
        df, {name: spec["bins"] for name, spec in bin_specs.items()}, "bin_no"
    )
    return (
        _with_column_stats(all_bins, bin_specs, schema)
        .join(counts, ["column_name", "bin_no"], "left")
        .select(
            "column_name",
            "bin_no",
            (low + bin_no * (high - low) / num_bins).alias("lower_edge"),
            (low + (bin_no + 1) * (high - low) / num_bins).alias("upper_edge"),
            coalesce("n", lit(0)).alias("n"),
        )
    )


def compute_density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth on a grid over each column's range.

    Values are pre-aggregated to the centroids of narrow bins, and each centroid contributes only to
    nearby grid points, so the cost after the scan does not scale with the row count. Columns with
    fewer than two distinct values are skipped.
    """
    kde_params = {
        row.column_name: {
            "n": row.n,
            "low": row.min_value,
            "high": row.max_value,
            "bandwidth": row.std * row.n**-0.2,
        }
        for row in _collect_column_stats(df, columns)
        if row.min_value < row.max_value
    }
    schema = "n:bigint, low:double, high:double, bandwidth:double"
    low, high, bandwidth, value, grid_no = map(
        F.col, ("low", "high", "bandwidth", "value", "grid_no")
    )
    step = (high - low) / (num_points - 1)
    grid_value = when(grid_no == num_points - 1, high).otherwise(low + grid_no * step)
    centroids = (
        _with_column_stats(_values(df, columns), kde_params, schema)
        .groupBy(
            "column_name",
            floor((value - low) / bandwidth * _BINS_PER_BANDWIDTH).alias("pool"),
        )
        .agg(avg(value).alias("value"), count("*").alias("cells"))
    )
    first_index = greatest(
        floor((value - _KERNEL_CUTOFF_BANDWIDTHS * bandwidth - low) / step), lit(0)
    )
    last_index = least(
        ceil((value + _KERNEL_CUTOFF_BANDWIDTHS * bandwidth - low) / step),
        lit(num_points - 1),
    )
    contribution = (
        F.col("cells")
        * normal_density((grid_value - value) / bandwidth)
        / bandwidth
        / F.col("n")
    )
    densities = (
        _with_column_stats(centroids, kde_params, schema)
        .withColumn(
            "grid_no",
            explode(sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy("column_name", "grid_no")
        .agg(F.sum(contribution).alias("density"))
    )
    grid = _with_column_stats(
        _numbered(df, dict.fromkeys(kde_params, num_points), "grid_no"),
        kde_params,
        schema,
    )
    return grid.join(densities, ["column_name", "grid_no"], "left").select(
        "column_name",
        "grid_no",
        grid_value.alias("grid_value"),
        "bandwidth",
        coalesce("density", lit(0.0)).alias("density"),
    )


def _outlier_side() -> Column:
    """Return 'low' or 'high' if ``value`` is outside the Tukey fences from ``q25`` and ``q75``, otherwise null."""
    value, q25, q75 = map(F.col, ("value", "q25", "q75"))
    fence_offset = WHISKER_IQR_MULTIPLIER * (q75 - q25)
    return when(value < q25 - fence_offset - FENCE_TOLERANCE, "low").when(
        value > q75 + fence_offset + FENCE_TOLERANCE, "high"
    )


def compute_box_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each group and column with non-null values."""
    keys = [*by, "column_name"]
    summary = describe_groups(df, columns, by) if by else describe(df, columns)
    return (
        lookup_join(
            _values(df, columns, by), summary.select(*map(col, keys), *QUARTILES), keys
        )
        .withColumn("side", _outlier_side())
        .groupBy(*map(col, keys))
        .agg(
            expr("count(*) AS n"),
            expr("min(least(IF(side IS NULL, value, NULL), q25)) AS whisker_low"),
            *(F.max(name).alias(name) for name in QUARTILES),
            expr("max(greatest(IF(side IS NULL, value, NULL), q75)) AS whisker_high"),
            expr("count_if(side = 'low') AS outliers_low"),
            expr("count_if(side = 'high') AS outliers_high"),
        )
    )


def find_outliers(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return one row per value outside its column's Tukey fences (box plot outliers)."""
    quartiles = column_quantiles(df, columns, [0.25, 0.75])
    stats_by_column = {
        name: {"q25": q25, "q75": q75} for name, (q25, q75) in quartiles.items()
    }
    return (
        _with_column_stats(
            _values(df, columns, [key]), stats_by_column, "q25:double, q75:double"
        )
        .withColumn("side", _outlier_side())
        .filter(F.col("side").isNotNull())
        .select(
            col(key),
            "column_name",
            F.col("value").alias("cell_value"),
            "side",
            "q25",
            "q75",
        )
    )


def compute_normal_qq(df: DataFrame, column: str, key: str) -> DataFrame:
    """Compute normal Q-Q plot points using Filliben's plotting positions, along with the least-squares fit."""
    non_null_df = df.select(col(key), number(column).alias(column)).filter(
        col(column).isNotNull()
    )
    ranked = running_totals(non_null_df, [column, key], {"rows": lit(1)})
    rank = F.col("rows_before") + 1
    n = F.col("rows_total")
    # Plotting positions are symmetric, so use the lower tail, where doubles are more precise.
    tail_rank = least(rank, n + 1 - rank)
    tail_prob = when(tail_rank == 1, -expm1(math.log(0.5) / n)).otherwise(
        (tail_rank - 0.3175) / (n + 0.365)
    )
    sign = signum(2 * rank - n - 1)
    points = materialize(
        ranked.withColumn("share", tail_prob).select(
            rank.alias("place"),
            col(key),
            col(column),
            (sign * F.abs(normal_quantile(F.col("share")))).alias("normal_quantile"),
        )
    )
    fit = points.agg(
        regr_slope(col(column), "normal_quantile").alias("slope"),
        regr_intercept(col(column), "normal_quantile").alias("intercept"),
    ).first()
    return points.withColumns(
        {name: lit(v).cast("double") for name, v in fit.asDict().items()}
    )


def compute_pairwise_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute an equal-width 2D histogram for each column pair, returning non-empty bins and their centres."""
    ranges = {
        row.column_name: (row.min_value, row.max_value)
        for row in _collect_column_stats(df, columns)
    }
    bin_indices = array(
        *(
            equal_width_bin(number(name), *ranges.get(name, (0.0, 0.0)), bins)
            for name in columns
        )
    )
    pairs = [{"i": i, "j": j} for i, j in combinations(range(len(columns)), 2)]
    names = constant(list(columns), "array<string>")
    bounds = constant(
        [ranges.get(name, (0.0, 0.0)) for name in columns], "array<array<double>>"
    )

    def bin_centre(index_col: str, bin_col: str) -> Column:
        low = bounds[F.col(index_col)][0]
        high = bounds[F.col(index_col)][1]
        return low + (F.col(bin_col) + 0.5) * (high - low) / bins

    return (
        df.select(bin_indices.alias("bins"))
        .select("bins", inline(constant(pairs, "array<struct<i:int,j:int>>")))
        .selectExpr("i", "j", "bins[i] AS bin_a", "bins[j] AS bin_b")
        .filter("bin_a IS NOT NULL AND bin_b IS NOT NULL")
        .groupBy("i", "j", "bin_a", "bin_b")
        .agg(count("*").alias("n"))
        .withColumns({"column_a": names[F.col("i")], "column_b": names[F.col("j")]})
        .withColumns(
            {"centre_a": bin_centre("i", "bin_a"), "centre_b": bin_centre("j", "bin_b")}
        )
        .select("column_a", "column_b", "bin_a", "bin_b", "n", "centre_a", "centre_b")
    )
