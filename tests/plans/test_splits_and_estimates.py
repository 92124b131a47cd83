"""Tests for the invariants and error bounds of randomized and approximate queries."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tabforge.plans.episodes import explore as episodes
from tabforge.plans.loans import explore as loans
from tabforge.plans.sensors.readings import approx_series_quartiles
from tabforge.plans.workouts import explore as workouts
from tabforge.plans.workouts.prepare import kfold_assign
from tests.support import read_pandas, to_pandas


@pytest.mark.parametrize(("query", "label"), [(kfold_assign, None)])
def test_folds_are_balanced_and_independent_of_id_order(
    spark, small_data, query, label
):
    pdf = to_pandas(query(spark, small_data), "id")
    classes = pdf[label] if label else pd.Series(0, pdf.index)
    fold_sizes = pd.crosstab(classes, pdf.fold)
    assert (
        list(fold_sizes) == list(range(5))
        and np.ptp(fold_sizes.sum()) <= 1
        and np.ptp(fold_sizes, axis=1).max() <= 1
    )
    assert 0.1 < (pdf.fold == pdf.fold.groupby(classes).shift(-1)).mean() < 0.3


def test_episode_densities_approximate_exact_kde(spark, tiny_data):
    pdf = read_pandas(tiny_data, "episodes_train")
    for column, curve in to_pandas(
        episodes.density_curves(spark, tiny_data), "grid_no"
    ).groupby("column_name"):
        values = pdf[column].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(
            -0.5
            * (np.subtract.outer(curve.grid_value.to_numpy(), values) / bandwidth) ** 2
        )
        exact_density = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        np.testing.assert_allclose(
            curve.density, exact_density, atol=0.01 * exact_density.max()
        )


def test_chart_report_writes_qq_pair_and_density_charts(spark, odd_data, folder):
    workouts.workout_chart_report_job(spark, odd_data, folder.root)
    charts = dict(
        iter(
            to_pandas(spark.read.parquet(folder.path("charts")), "point_no").groupby(
                "chart"
            )
        )
    )
    pdf = read_pandas(odd_data, "workouts_train")
    qq_points = to_pandas(workouts.normal_qq(spark, odd_data), "place")
    interior_quantiles = [
        NormalDist().inv_cdf((rank - 0.3175) / (len(pdf) + 0.365))
        for rank in range(2, len(pdf))
    ]
    np.testing.assert_allclose(
        qq_points.normal_quantile[1:-1], interior_quantiles, atol=1e-9
    )
    np.testing.assert_allclose(
        charts["qq"][["x", "y"]].T, [qq_points.normal_quantile, sorted(pdf.calories)]
    )
    coefficients = np.polyfit(qq_points.normal_quantile, qq_points.calories, 1)
    assert list(folder.read_figures("normal_line").values()) == pytest.approx(
        coefficients
    )

    pairs = charts["pair"].groupby(["column_a", "column_b"])
    non_constant_columns = set(pdf.columns[pdf.nunique() > 1]) - {"id"}
    assert pairs.ngroups == 28 and set(
        charts["density"].column_a
    ) == non_constant_columns | {"log_calories"}
    for (column_a, column_b), bins in pairs:
        assert bins.n.sum() == len(pdf[[column_a, column_b]].dropna())
        bin_width = (pdf[column_b].max() - pdf[column_b].min()) / 30
        np.testing.assert_allclose(
            bins.y, pdf[column_b].min() + (bins.point_no % 30 + 0.5) * bin_width
        )


def test_approx_roc_auc_is_within_tolerance(spark, small_data):
    merged_pdf = to_pandas(loans.approx_roc_auc(spark, small_data)).merge(
        to_pandas(loans.roc_auc(spark, small_data))
    )
    assert len(merged_pdf) > 0
    np.testing.assert_allclose(merged_pdf.auc_estimate, merged_pdf.auc, atol=0.002)


def test_approx_distinct_counts_are_within_tolerance(spark, small_data):
    estimates = to_pandas(episodes.approx_distinct_counts(spark, small_data))
    exact_counts = read_pandas(small_data, "episodes_train").nunique()
    np.testing.assert_allclose(
        estimates.distinct_estimate, exact_counts[estimates.column_name], rtol=0.03
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, tiny_data):
    series_by_id = read_pandas(tiny_data, "sensor_series").groupby("id")
    for row in (
        to_pandas(approx_series_quartiles(spark, tiny_data)).dropna().itertuples()
    ):
        values = series_by_id.get_group(row.id)[row.channel].dropna().astype(float)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[-3:]):
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )
