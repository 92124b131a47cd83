"""Test quantiles and summary statistics against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tabforge.operators.quantiles import column_quantiles, out_of_fold_medians
from tabforge.operators.series import (
    PCAReducer,
    series_feature_names,
    extract_series_features,
)
from tabforge.operators.summaries import (
    STATISTICS,
    approximate_quartiles,
    describe,
    describe_groups,
    describe_with_moments,
)
from tabforge.runtime import create_small_df
from tests.support import to_pandas

RNG = np.random.default_rng(2)
NUM_ROWS = 1_001
NUMERIC_DF = pd.DataFrame(
    {
        "continuous": RNG.normal(size=NUM_ROWS),
        "few values": RNG.integers(1, 4, NUM_ROWS).astype(float),
        "far.from.zero": 1.7e9 + RNG.random(NUM_ROWS) * 1e3,
        "nested clusters": 1
        + RNG.integers(0, 999, NUM_ROWS) * 2.0**-52
        + (RNG.random(NUM_ROWS) < 0.1) * 1e-4,
        "all magnitudes": RNG.choice([-1, 1], NUM_ROWS)
        * 10.0 ** RNG.uniform(-60, 60, NUM_ROWS),
        "mostly zero": RNG.normal(size=NUM_ROWS) * (RNG.random(NUM_ROWS) < 0.4),
        "gappy": np.where(
            RNG.random(NUM_ROWS) < 0.7, np.nan, RNG.exponential(size=NUM_ROWS)
        ),
        "constant": 0.1,
        "one value": [5.0] + [np.nan] * (NUM_ROWS - 1),
        "three values": [1.0, 2.0, 7.0] + [np.nan] * (NUM_ROWS - 3),
        "empty": np.nan,
    }
)
GROUPED_DF = NUMERIC_DF.assign(
    group=RNG.choice(
        np.array(["hot"] * 20 + [None] * 6 + [*map(str, range(40))]), NUM_ROWS
    )
)


def test_quantiles_are_exact_for_any_distribution(any_spark):
    probabilities = [0.0, 0.0137, 0.25, 0.5, 0.9995, 1.0]
    result = column_quantiles(
        any_spark.createDataFrame(NUMERIC_DF), list(NUMERIC_DF), probabilities
    )
    np.testing.assert_allclose(
        pd.DataFrame(result, dtype=float),
        NUMERIC_DF.quantile(probabilities),
        rtol=1e-15,
        atol=0,
    )


def test_quantiles_handle_extreme_doubles(spark):
    df = create_small_df(
        spark, zip([1.5e308, 1.6e308, 1.7e308, 5e-324, 0.0]), "x double"
    )
    assert column_quantiles(df, ["x"], [0.25, 0.75]) == {"x": [5e-324, 1.6e308]}


def test_median_stays_finite_with_infinite_value(spark):
    df = create_small_df(
        spark, [("g", value) for value in (1.0, 2.0, np.inf)], "key string, x double"
    )
    assert column_quantiles(df, ["x"], [0.5, 0.75, 1.0]) == {"x": [2, np.inf, np.inf]}
    assert column_quantiles(df.selectExpr("-x AS x"), ["x"], [0.25, 0.5]) == {
        "x": [-np.inf, -2]
    }
    assert describe_groups(df, ["x"], ["key"]).first()["median"] == 2


def test_out_of_fold_medians_exclude_own_fold(spark):
    pdf = NUMERIC_DF[["continuous", "gappy"]].assign(
        fold=np.arange(NUM_ROWS, dtype="int32") % 3
    )
    result = out_of_fold_medians(spark.createDataFrame(pdf), ["continuous", "gappy"], 3)
    assert result == [
        pytest.approx(pdf[pdf.fold != k].drop(columns="fold").median().to_dict())
        for k in range(3)
    ]


def test_describe_matches_pandas(spark):
    result = to_pandas(
        describe_with_moments(spark.createDataFrame(NUMERIC_DF), list(NUMERIC_DF))
    ).set_index("column_name")
    np.testing.assert_allclose(
        result[list(STATISTICS)], NUMERIC_DF.describe().T, rtol=1e-7, atol=1e-12
    )
    np.testing.assert_allclose(result.skewness, NUMERIC_DF.skew(), rtol=1e-5, atol=1e-9)
    np.testing.assert_allclose(
        result["kurtosis"], NUMERIC_DF.kurt(), rtol=1e-5, atol=1e-9
    )
    assert (result.n + result.null_cells == NUM_ROWS).all()


def test_describe_returns_one_row_per_column_for_empty_input(spark):
    row = describe(create_small_df(spark, [], "x double"), ["x"]).first()
    assert (row.column_name, row.n, row.null_cells, row.median) == ("x", 0, 0, None)


def test_describe_groups_matches_pandas_for_small_and_large_groups(any_spark):
    columns = ["continuous", "gappy", "constant", "empty"]
    result = to_pandas(
        describe_groups(any_spark.createDataFrame(GROUPED_DF), columns, ["group"]),
        "group",
    )
    for name in columns:
        expected = GROUPED_DF.groupby("group", dropna=False)[name].describe()
        np.testing.assert_allclose(
            result[result.column_name == name][list(STATISTICS)], expected, atol=1e-12
        )


def test_approximate_quartiles_are_within_rank_error(spark):
    num_rows = 400_000
    df = spark.range(0, num_rows, 1, 7).selectExpr(
        "'a' AS key", f"id * 7919 % {num_rows} + 1 AS x", "double(NULL) AS y"
    )
    non_null_stats, all_null_stats = sorted(
        approximate_quartiles(df, ["x", "y"], ["key"]).collect()
    )
    assert non_null_stats.n == num_rows
    assert non_null_stats[3:] == pytest.approx(
        [num_rows / 4, num_rows / 2, num_rows * 3 / 4], abs=0.001 * num_rows + 1
    )
    assert all_null_stats[2:] == (0, None, None, None)


def test_series_features_are_ordered_by_statistic_then_channel(spark):
    channels = ["gappy", "continuous"]
    series_pdf = GROUPED_DF.dropna(subset="group")
    result = to_pandas(
        extract_series_features(spark.createDataFrame(series_pdf), "group", channels),
        "group",
    ).set_index("group")
    assert list(result) == series_feature_names(channels)
    for key, readings in series_pdf.groupby("group"):
        np.testing.assert_allclose(
            result.loc[key],
            readings[channels].describe().to_numpy().ravel(),
            atol=1e-12,
        )


def test_pca_components_are_uncorrelated_and_variances_match_eigenvalues(spark):
    correlated_pdf = pd.DataFrame(
        RNG.normal(size=(300, 5)) @ RNG.normal(size=(5, 5)), columns=list("abcde")
    )
    correlated_pdf.loc[::9, "a"] = np.nan
    df = spark.createDataFrame(correlated_pdf.assign(constant=1.0))
    components = to_pandas(PCAReducer(df.columns, 3).fit(df).transform(df))
    eigenvalues = np.linalg.eigvalsh(
        correlated_pdf.fillna(correlated_pdf.median()).corr()
    )[::-1]
    np.testing.assert_allclose(
        components.cov(ddof=0), np.diag(eigenvalues[:3]), atol=1e-9
    )


def test_pca_returns_zeros_for_single_row(spark):
    df = create_small_df(spark, [(1.0, None)], "a double, b double")
    assert tuple(PCAReducer(["a", "b"], 2).fit(df).transform(df).first()) == (0.0, 0.0)
