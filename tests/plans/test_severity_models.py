"""Tests for the severity models, evaluated out of fold, and the upstream approximate imputation."""

import numpy as np
import pytest

from tabforge.plans.budget import TrainingBudget
from tabforge.plans.participants import baselines
from tabforge.plans.participants.tables import LABEL
from tests.support import (
    quadratic_weighted_kappa,
    read_pandas,
    to_pandas,
)

SMALL_BUDGET = TrainingBudget(rounds=3)


def baseline_kappa(labels, scores):
    return quadratic_weighted_kappa(
        labels, np.searchsorted([0.5, 1.5, 2.5], scores, "right")
    )


def test_random_forest_outperforms_mean_baseline(spark, small_data):
    predictions = to_pandas(baselines.forest_regression(spark, small_data, trees=20))
    assert predictions.score.between(0, 3).all()
    assert (
        np.sqrt(np.mean((predictions.score - predictions.sii) ** 2))
        < 0.9 * predictions.sii.std()
    )


def test_reported_kappas_match_numpy_linear_fit(spark, odd_data):
    result = baselines.optimize_thresholds(spark, odd_data).first()
    train_pdf = read_pandas(odd_data, "participants_train").dropna(subset=LABEL)
    features = train_pdf[baselines.TOP_FEATURES]
    design_matrix = features.fillna(features.median()).assign(intercept=1)
    scores = design_matrix @ np.linalg.lstsq(design_matrix, train_pdf.sii)[0]
    expected_kappa = quadratic_weighted_kappa(
        train_pdf.sii, np.searchsorted(result[2:5], scores, "right")
    )
    assert (result.n, result.start_kappa) == (
        len(train_pdf),
        pytest.approx(baseline_kappa(train_pdf.sii, scores)),
    )
    assert result.tuned_kappa == pytest.approx(expected_kappa)
