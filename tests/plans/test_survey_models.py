"""Tests for the depression classifiers, evaluated out of fold, and their Shapley explanations."""

import numpy as np
import pandas as pd
import pytest
from tabforge.learning.settings import Boosting
from tabforge.plans.budget import QUICK, TrainingBudget
from tabforge.plans.scoring import score_with_saved_model
from tabforge.plans.survey import explain
from tabforge.plans.survey.tables import LABEL
from tests.support import validate_and_join_input, roc_auc, to_pandas


def validate_and_split_result(result_pdf, data_dir):
    """Check the invariants shared by all jobs and return the result's train and test rows."""
    train_pdf = validate_and_join_input(
        result_pdf[result_pdf.origin == "train"], data_dir, "survey_train"
    )
    test_pdf = validate_and_join_input(
        result_pdf[result_pdf.origin == "test"], data_dir, "survey_test"
    )
    fold_sizes = pd.crosstab(train_pdf.depression, train_pdf.fold)
    assert (
        fold_sizes.shape == (2, 5)
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    )
    assert (
        result_pdf.probability.between(0, 1).all()
        and (result_pdf.predicted == (result_pdf.probability > 0.5)).all()
    )
    assert roc_auc(train_pdf.depression_given, train_pdf.probability) > 0.8
    assert train_pdf.probability.mean() == pytest.approx(
        test_pdf.probability.mean(), abs=0.05
    )
    return train_pdf, test_pdf


def test_shapley_values_sum_to_predictive_margin(spark, small_data):
    shap_pdf = to_pandas(explain.shapley_values(spark, small_data, budget=QUICK))
    totals = shap_pdf.groupby("id", as_index=False).agg(
        {"contribution": "sum", "base_value": "first", "margin": "first"}
    )
    totals = validate_and_join_input(totals, small_data, "survey_train")
    assert len(shap_pdf) == 17 * len(totals)
    assert roc_auc(totals.depression, totals.margin) > 0.8
    np.testing.assert_allclose(
        totals.base_value + totals.contribution, totals.margin, atol=1e-9
    )


def test_shapley_reports_are_consistent(spark, odd_data):
    params = Boosting(rounds=2, depth=3)
    shap_pdf = to_pandas(explain.shapley_values(spark, odd_data, params))
    wide_pdf = shap_pdf.pivot(index="id", columns="feature", values="contribution")
    importance = to_pandas(explain.shapley_importance(spark, odd_data, params), "place")
    np.testing.assert_allclose(
        importance.mean_abs_contribution, wide_pdf.abs().mean()[importance.feature]
    )
    assert importance.mean_abs_contribution.is_monotonic_decreasing

    dependence = to_pandas(explain.shapley_dependence(spark, odd_data, params), "id")
    np.testing.assert_allclose(
        dependence[["contribution_1", "contribution_2"]],
        wide_pdf[importance.feature[:2]],
    )

    explanation = to_pandas(
        explain.explain_prediction(spark, odd_data, params), "place"
    )
    np.testing.assert_allclose(
        explanation.contribution, wide_pdf.iloc[0][explanation.feature]
    )
    assert explanation.contribution.abs().is_monotonic_decreasing
    assert explanation.probability[0] == pytest.approx(
        1 / (1 + np.exp(-explanation.base_value[0] - explanation.contribution.sum()))
    )


def test_reloaded_model_contributions_reproduce_original_predictions(
    spark, small_data, folder
):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        explain.explain_saved_model(spark, small_data, folder.root)
    pdf = to_pandas(
        explain.survey_explain_saved_job(
            spark, small_data, folder.root, TrainingBudget(2, 1, 2)
        )
    )
    contributions = pd.DataFrame(
        pdf.contributions.tolist(), columns=explain.QUESTION_COLUMNS
    )
    margins = pdf.base_value + contributions.sum(axis=1)
    np.testing.assert_allclose(1 / (1 + np.exp(-margins)), pdf.probability, atol=1e-9)
    train_pdf = validate_and_join_input(
        pdf.assign(by_age=contributions.age)[pdf.origin == "train"],
        small_data,
        "survey_train",
    )
    assert (
        roc_auc(train_pdf.depression, train_pdf.probability) > 0.8
        and train_pdf.by_age.corr(train_pdf.age) < 0
    )
    importance = to_pandas(folder.read_table("reports/importance"), "place")
    assert len(importance) == 17 and folder.read_table(
        "reports/dependence"
    ).count() == importance.n[0] > len(train_pdf)
    assert set(to_pandas(folder.read_table("reports/explanations")).id) == {
        train_pdf.id.min()
    }
