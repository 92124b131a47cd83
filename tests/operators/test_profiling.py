"""Test profiling, correlations and chart data on inputs with missing values, ties and outliers."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tabforge.operators import distributions, profile
from tabforge.operators.correlation import correlation_matrix, target_correlation
from tabforge.runtime import create_small_df
from tests.support import to_pandas

RNG = np.random.default_rng(7)
NUMERIC_DF = pd.DataFrame(
    {
        "bell": RNG.normal(50, 5, 2_000),
        "steps": RNG.integers(0, 4, 2_000).astype(float),
        "outlier": np.append(RNG.random(1_999), 500),
        "gappy": np.where(RNG.random(2_000) < 0.5, np.nan, RNG.exponential(size=2_000)),
        "constant": 0.1,
        "empty": np.nan,
    }
)


def test_correlations_use_pairwise_complete_rows(spark):
    result = to_pandas(
        correlation_matrix(spark.createDataFrame(NUMERIC_DF), list(NUMERIC_DF))
    )
    matrix = result.pivot(index="column_a", columns="column_b", values="pearson_r").loc[
        list(NUMERIC_DF), list(NUMERIC_DF)
    ]
    np.testing.assert_allclose(matrix, NUMERIC_DF.corr(), atol=1e-12)


def test_correlations_are_numerically_stable_with_unpaired_outlier(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 3.0, 7.0), (1e12, None, 0.0)]
    df = create_small_df(spark, rows, "x double, y double, z double").coalesce(1)
    assert [
        tuple(row) for row in target_correlation(df, ["z", "x", "y"], "y").collect()
    ] == [
        ("y", 3, 1.0, 1),
        ("x", 3, pytest.approx(0.5), 2),
        ("z", 3, None, 3),
    ]


def test_histograms_match_numpy(spark):
    result = to_pandas(
        distributions.compute_histograms(
            spark.createDataFrame(NUMERIC_DF), list(NUMERIC_DF), 7
        ),
        "bin_no",
    )
    assert set(result.column_name) == set(NUMERIC_DF) - {"empty"}
    for name, bins in result.groupby("column_name"):
        counts, edges = np.histogram(NUMERIC_DF[name].dropna(), 7)
        np.testing.assert_array_equal(bins.n, counts)
        np.testing.assert_allclose(bins.lower_edge, edges[:-1])


def test_density_curves_approximate_exact_kde(spark):
    result = to_pandas(
        distributions.compute_density_curves(
            spark.createDataFrame(NUMERIC_DF), list(NUMERIC_DF)
        ),
        "grid_no",
    )
    assert set(result.column_name) == set(NUMERIC_DF) - {"constant", "empty"}
    for name, curve in result.groupby("column_name"):
        values = NUMERIC_DF[name].dropna().to_numpy()
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * (np.subtract.outer(grid, values) / bandwidth) ** 2)
        exact = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        np.testing.assert_allclose(curve.grid_value, grid)
        np.testing.assert_allclose(curve.density, exact, atol=0.002 * exact.max())


def test_box_plot_whiskers_end_at_extreme_values_within_iqr_fences(any_spark):
    df = create_small_df(
        any_spark,
        zip([-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.1, None]),
        "x double",
    )
    assert tuple(distributions.compute_box_stats(df, ["x"]).first()) == (
        "x",
        9,
        1.0,
        2.0,
        4.0,
        6.0,
        12.0,
        1,
        1,
    )


@pytest.mark.parametrize("count", [1, 2, 301])
def test_normal_qq_uses_filliben_positions(any_spark, count):
    values = NUMERIC_DF.bell.round()[:count]
    df = any_spark.createDataFrame(values.reset_index())
    result = to_pandas(distributions.compute_normal_qq(df, "bell", "index"), "place")
    probabilities = (np.arange(1, count + 1) - 0.3175) / (count + 0.365)
    probabilities[[0, -1]] = 1 - 0.5 ** (1 / count), 0.5 ** (1 / count)
    quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
    coefficients = (
        np.polyfit(quantiles, result.bell, 1) if count > 1 else [np.nan, np.nan]
    )
    assert result["index"].tolist() == values.sort_values(kind="stable").index.tolist()
    np.testing.assert_allclose(result.normal_quantile, quantiles, atol=1e-12)
    np.testing.assert_allclose(result.loc[0, ["slope", "intercept"]], coefficients)


def test_distinct_estimates_are_within_five_percent(spark):
    df = spark.range(300_000).selectExpr(
        "id", "repeat(' ', id % 3) AS blanks", "double(NULL) AS empty"
    )
    estimates = {
        row.column_name: row.distinct_estimate
        for row in profile.approximate_distinct_counts(df).collect()
    }
    assert estimates == {
        "id": pytest.approx(300_000, rel=0.05),
        "blanks": 3,
        "empty": 0,
    }


def test_category_counts_include_nulls_only_when_requested(spark):
    df = create_small_df(spark, [("a",), (None,), (None,)], "x string")
    assert profile.category_counts(df, ["x"]).collect() == [("x", "a", 1)]
    assert ("x", None, 2) in profile.category_counts(
        df, ["x"], keep_nulls=True
    ).collect()


def test_crosstab_returns_null_for_missing_pairs(spark):
    df = create_small_df(
        spark,
        [("a", "no"), ("a", "no"), ("b", "yes"), (None, "no")],
        "x string, y string",
    )
    crosstab_df = profile.crosstab(df, "x", "y")
    assert (crosstab_df.columns, sorted(crosstab_df.collect())) == (
        ["x", "y_no", "y_yes"],
        [("a", 2, None), ("b", None, 1)],
    )


def test_strict_domain_validation_reports_invalid_value(spark):
    df = create_small_df(
        spark, [(1, "Fall"), (2, None), (3, "fall")], "id int, season string"
    )
    with pytest.raises(ValueError, match="season holds 'fall'"):
        profile.validate_domain(df, ["season"], ["Fall"], "id", strict=True)
    with pytest.raises(
        PySparkException, match="season holds a value outside its domain: fall"
    ):
        profile.enforce_domain(df, ["season"], ["Fall"]).collect()
    assert profile.enforce_domain(
        df.where("id < 3"), ["season"], ["Fall"]
    ).collect() == [(1, "Fall"), (2, None)]
