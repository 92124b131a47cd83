"""Test evaluation metrics against their definitions and MLlib's evaluator."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tabforge.operators import metrics
from tabforge.runtime import create_small_df
from tests.support import quadratic_weighted_kappa, roc_auc, to_pandas


def make_scores_df(num_rows):
    rng = np.random.default_rng(6)
    label = (rng.random(num_rows) < 0.2).astype(int)
    signal = label + rng.normal(size=num_rows)
    return pd.DataFrame(
        {
            "label": label,
            "smooth": signal,
            "tied": signal.round(),
            "inverted": -signal,
            "outliers": np.sinh(40 * signal),
            "one heap": np.where(rng.random(num_rows) < 0.4, 0.5, signal),
        }
    )


def test_roc_auc_and_pr_auc_are_exact(any_spark):
    pdf = make_scores_df(600)
    df = any_spark.createDataFrame(pdf)
    score_columns = list(pdf)[1:]
    auc_pdf = to_pandas(metrics.compare_scores(df, "label", score_columns)).set_index(
        "score_name"
    )
    assert auc_pdf.roc_auc.to_dict() == pytest.approx(
        {name: roc_auc(pdf.label, pdf[name]) for name in score_columns}
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="tied", metricName="areaUnderPR", numBins=0
    )
    # The evaluator treats -0.0 and 0.0 as distinct scores; adding zero normalizes both to 0.0.
    assert auc_pdf.pr_auc["tied"] == pytest.approx(
        evaluator.evaluate(df.withColumn("tied", df.tied + 0.0))
    )
    np.testing.assert_allclose(
        auc_pdf.blend, 0.4 * auc_pdf.roc_auc + 0.6 * auc_pdf.pr_auc
    )


def test_auc_is_null_unless_both_classes_have_scores(spark):
    df = create_small_df(
        spark,
        [(1, 0.3, None), (0, None, None)],
        "label int, lopsided double, empty double",
    )
    expected = [("empty", 0, 0, None), ("lopsided", 1, 0, None)]
    assert [
        row[:4]
        for row in sorted(metrics.compare_scores(df, "label", df.columns[1:]).collect())
    ] == expected
    assert (
        sorted(metrics.approximate_roc_auc(df, "label", df.columns[1:]).collect())
        == expected
    )


@pytest.mark.parametrize("max_error", [0.05, 0.002])
def test_approximate_roc_auc_is_within_error_bound(spark, max_error):
    pdf = make_scores_df(20_000)
    estimates_df = metrics.approximate_roc_auc(
        spark.createDataFrame(pdf), "label", list(pdf)[1:], max_error
    )
    for name, positives, _, estimate in estimates_df.collect():
        assert positives == pdf.label.sum()
        assert estimate == pytest.approx(roc_auc(pdf.label, pdf[name]), abs=max_error)


def test_kappa_weights_ignore_absent_classes(spark):
    labels = [0, 0, 1, 9, 9, 1]
    predictions = [0, 1, 1, 9, -4, 9]
    rows = [
        *zip("a" * 6, labels, predictions),
        ("a", None, 3),
        ("same", 2, 2),
        ("same", 2, 2),
    ]
    kappa_df = metrics.quadratic_kappa(
        create_small_df(spark, rows, "g string, y int, p int"), "y", "p", ["g"]
    )
    expected = pytest.approx(quadratic_weighted_kappa(labels, predictions))
    assert sorted(kappa_df.collect()) == [("a", 6, expected), ("same", 2, None)]


def test_rmsle_clips_negative_predictions_and_pools_folds_by_row_count(spark):
    df = create_small_df(
        spark,
        [(0, np.e - 1, -5.0), (1, 3.0, 3.0), (1, 0.0, 0.0)],
        "fold int, y double, p double",
    )
    first_fold, second_fold = metrics.compute_fold_rmsle(df, "y", "p").collect()
    assert first_fold == pytest.approx((0, 1, 1.0, (1 / 3) ** 0.5, 0.5, 0.5))
    assert second_fold[:3] == (1, 2, 0.0)


@pytest.mark.parametrize(("width", "widest"), [(100, 1), (0.5, 0.5), (1e-9, 1e-12)])
def test_histogram_bounds_contain_exact_auc_and_tighten_with_smaller_bins(
    spark, width, widest
):
    df = spark.createDataFrame(make_scores_df(500)).selectExpr(
        "label", "round(smooth, 2) AS score"
    )
    exact = metrics.compute_auc_metrics(df, "label", "score").first()
    for metric, (low, high) in (
        metrics.compute_auc_bounds(df, "label", "score", width).first().asDict().items()
    ):
        assert low - 1e-12 <= exact[metric] <= high + 1e-12 and high - low <= widest
