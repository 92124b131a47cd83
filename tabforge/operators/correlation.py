"""Pearson correlations using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, signum, when

from tabforge.functions.columns import number_sql, zero_if_tiny
from tabforge.operators import comoments
from tabforge.operators.ranking import top_n_rows
from tabforge.runtime import register_pickle_by_value, create_small_df

register_pickle_by_value(comoments)


def _compute_partition_comoments(
    df: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str]
) -> DataFrame:
    """Return one row of co-moments per partition and column index pair ``(i, j)`` with a complete observation."""
    names = list(dict.fromkeys([*left_cols, *right_cols]))
    x_indices, y_indices = (
        [names.index(name) for name in side] for side in (left_cols, right_cols)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            ).T
            for batch in batches
        )
        initial = comoments.Comoments(*np.zeros((6, len(x_indices), len(y_indices))))
        total = reduce(
            comoments.merge,
            (
                comoments.measure(matrix[:, x_indices], matrix[:, y_indices])
                for matrix in matrices
            ),
            initial,
        )
        observed_pairs = np.nonzero(total.n)
        yield pa.record_batch(
            [*observed_pairs, *(stat[observed_pairs] for stat in total)],
            ["i", "j", *total._fields],
        )

    stats_schema = ", ".join(f"{name} double" for name in comoments.Comoments._fields)
    numeric_df = df.selectExpr(
        *(f"{number_sql(name)} AS column_{i}" for i, name in enumerate(names))
    )
    return numeric_df.mapInArrow(
        aggregate_partition, f"i bigint, j bigint, {stats_schema}"
    )


def _merge_pair_statistics(partition_stats: DataFrame) -> DataFrame:
    """Merge partition co-moments into ``n`` and ``pearson_r`` per pair. Shuffle size is independent of row count."""
    pair_window = Window.partitionBy("i", "j")
    n = col("n")
    means = {"dx": col("mean_x"), "dy": col("mean_y")}
    offsets = {
        name: mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        for name, mean in means.items()
    }
    has_variance = expr(
        "(sum(xx) > 0 OR min(mean_x) < max(mean_x)) AND (sum(yy) > 0 OR min(mean_y) < max(mean_y))"
    )
    r = expr(
        "try_divide(sum(xy + n * dx * dy), sqrt(sum(xx + n * dx * dx)) * sqrt(sum(yy + n * dy * dy)))"
    )
    rounded_r = when(F.abs(r) > 1 - 1e-14, signum(r)).otherwise(zero_if_tiny(r))
    agg_exprs = F.sum(n).cast("bigint").alias("n"), when(has_variance, rounded_r).alias(
        "pearson_r"
    )
    return partition_stats.withColumns(offsets).groupBy("i", "j").agg(*agg_exprs)


def _join_column_names(
    pairs: list[tuple], schema: str, statistics: DataFrame
) -> DataFrame:
    names = create_small_df(statistics.sparkSession, pairs, f"i int, j int, {schema}")
    return names.join(statistics, ["i", "j"], "left").na.fill(0, ["n"]).drop("i", "j")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair. ``pearson_r`` is null if either column is constant."""
    pairs = [
        (min(i, j), max(i, j), a, b)
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    statistics = _merge_pair_statistics(
        _compute_partition_comoments(df, columns, columns).filter("i <= j")
    )
    return _join_column_names(pairs, "column_a string, column_b string", statistics)


def target_correlation(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Rank columns from 1 by descending signed correlation with ``target``, nulls last."""
    statistics = _merge_pair_statistics(
        _compute_partition_comoments(df, columns, [target])
    )
    correlations = _join_column_names(
        [(i, 0, name) for i, name in enumerate(columns)],
        "column_name string",
        statistics,
    )
    return top_n_rows(
        correlations, [desc_nulls_last("pearson_r"), col("column_name")], len(columns)
    )
