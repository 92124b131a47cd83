"""Check linear calorie models against NumPy and evaluate boosted models by out-of-fold error."""

import json
from itertools import combinations

import numpy as np
import pytest
from tabforge.plans.budget import TrainingBudget
from tabforge.plans.workouts import baselines
from tabforge.plans.workouts.baselines import LINEAR_FEATURES
from tabforge.plans.workouts.tables import LABEL, NUMERIC_FEATURES
from tests.support import (
    validate_and_join_input,
    read_pandas,
    rmsle,
    to_pandas,
)

SMALL_BUDGET = TrainingBudget(rounds=2, patience=1, trials=2)


def predict_least_squares(train_features, calories, test_features):
    design_matrix = np.column_stack([np.ones(len(train_features)), train_features])
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, np.log1p(calories))
    if rank < design_matrix.shape[1]:
        return np.full(len(test_features), np.log1p(calories).mean())
    return coefficients[0] + test_features.to_numpy() @ coefficients[1:]


def predict_per_fold(workouts_pdf, test_pdf):
    """Return log-scale predictions with one column per fold model."""
    fold_predictions = []
    for fold in range(5):
        train_pdf = workouts_pdf[workouts_pdf.id % 5 != fold]
        medians = train_pdf[LINEAR_FEATURES].median()
        imputed = (
            pdf[LINEAR_FEATURES].fillna(medians) for pdf in (train_pdf, test_pdf)
        )
        fold_predictions.append(
            predict_least_squares(next(imputed), train_pdf.calories, next(imputed))
        )
    return np.column_stack(fold_predictions)


def test_out_of_fold_predictions_match_numpy(spark, odd_data, folder):
    pdf = to_pandas(baselines.out_of_fold_baseline(spark, odd_data, folder.root))
    pdf = validate_and_join_input(pdf, odd_data, "workouts_train")
    np.testing.assert_allclose(
        pdf.log_prediction, predict_per_fold(pdf, pdf)[pdf.index, pdf.id % 5]
    )
    reported_rmsle = to_pandas(
        folder.read_table("reports/fold_rmsle").where("held_out"), "fold"
    ).rmsle
    np.testing.assert_allclose(
        reported_rmsle,
        [rmsle(fold.calories, fold.prediction) for _, fold in pdf.groupby("fold")],
    )
    assert len(folder.read_model("fold_models").models) == 5


def test_fold_predictions_are_averaged_on_log_scale(spark, odd_data):
    pdf = validate_and_join_input(
        to_pandas(baselines.fold_average_baseline(spark, odd_data)),
        odd_data,
        "workouts_test",
    )
    fold_predictions = predict_per_fold(read_pandas(odd_data, "workouts_train"), pdf)
    np.testing.assert_allclose(
        pdf.calories, np.expm1(fold_predictions.mean(axis=1)).clip(0)
    )


def test_median_pruning_matches_reference_implementation(spark, odd_data):
    trials = to_pandas(baselines.median_pruning(spark, odd_data), "trial_no")
    workouts_pdf = read_pandas(odd_data, "workouts_train")
    completed_scores = []
    for trial, pair in zip(
        trials.itertuples(), map(list, combinations(NUMERIC_FEATURES, 2)), strict=True
    ):
        pdf = workouts_pdf.dropna(subset=pair)
        fold_scores = []
        state = "complete"
        for fold in range(5):
            train_pdf = pdf[pdf.id % 5 != fold]
            val_pdf = pdf[pdf.id % 5 == fold]
            fold_scores.append(
                rmsle(
                    val_pdf.calories,
                    np.expm1(
                        predict_least_squares(
                            train_pdf[pair], train_pdf.calories, val_pdf[pair]
                        )
                    ),
                )
            )
            if trial.trial_no >= 5 and min(fold_scores) > np.median(
                [scores[fold] for scores in completed_scores]
            ):
                state = "pruned"
                break
        else:
            completed_scores.append(fold_scores)
        assert (trial.state, trial.folds_run, trial.mean_score) == (
            state,
            len(fold_scores),
            pytest.approx(np.mean(fold_scores)),
        )
    assert trials.index[trials.is_best].tolist() == [
        trials[trials.state == "complete"].mean_score.idxmin()
    ]
