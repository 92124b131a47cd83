"""Tests for gradient-boosted trees: boosting rounds, early stopping, cross-validation and ensembles."""

from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tabforge.learning import stopping as stopping_module
from tabforge.learning import validation
from tabforge.learning.boosting import BoostedClassifier, BoostedRegressor
from tabforge.learning.ensemble import Ensemble, random_forest
from tabforge.learning.features import FeatureEncoder, materialize_training_table
from tabforge.learning.linear import LinearBaseline
from tabforge.learning.settings import Boosting
from tabforge.learning.stopping import (
    IncrementalBooster,
    Stopping,
    fit_with_early_stopping,
)
from tabforge.operators.frames import MissingColumnsError
from tabforge.operators.metrics import compute_auc_metrics, rmse
from tabforge.runtime import session_setting, create_small_df
from tabforge.stages import Chain
from tests.support import roc_auc, to_pandas

SMALL_SETTINGS = Boosting(rounds=5, learning_rate=0.3, depth=2, folds=3)


def predictions(model, df):
    return to_pandas(model.transform(df).select("id", "prediction"), "id").prediction


@pytest.mark.parametrize("count", [3, 61, 62, 5_000])
def test_known_null_and_unseen_categories_encode_to_distinct_vectors(any_spark, count):
    schema = "text string, x double, label double"
    values = [f"value {i}" for i in range(count)]
    train_df = create_small_df(
        any_spark,
        [(value, 1.0, 0.0) for value in values + values[:1] * 2 * count],
        schema,
    )
    encoder = FeatureEncoder(["text", "x"]).fit(train_df)
    df = create_small_df(
        any_spark, [(value, None, 0.0) for value in (*values, "unseen", None)], schema
    )
    vectors = {tuple(row.features) for row in encoder.transform(df).collect()}
    assert len(vectors) == count + 2
    assert {(len(vector), vector[-1]) for vector in vectors} == {
        (len(encoder.inputs), 1.0)
    }
    assert (
        BoostedRegressor(Boosting(rounds=1))
        .fit(encoder.transform(train_df))
        .transform(encoder.transform(df))
        .first()
    )
    with pytest.raises(
        MissingColumnsError, match="the data to score lacks the columns: x"
    ):
        encoder.transform(df.drop("x"))


def test_model_is_independent_of_shuffle_partition_count(spark):
    df = spark.range(90_000).selectExpr(
        "id", "double(id % 50) AS x", "sin(id) + id % 50 AS label"
    )
    df = FeatureEncoder(["x"]).fit(df).transform(df)
    trees = []
    for num_partitions in (1, 7):
        with session_setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            model = BoostedRegressor(Boosting(rounds=2, depth=2, subsample=0.5)).fit(
                materialize_training_table(df, "id")
            )
        trees.append(
            [(forest.value.value, forest.value.weight) for _, forest in model.parts]
        )
    np.testing.assert_allclose(*trees)


@pytest.mark.parametrize("learner", [BoostedRegressor, BoostedClassifier])
def test_truncated_model_matches_fit_with_fewer_rounds(classification_rows, learner):
    long_model, short_model = (
        learner(replace(SMALL_SETTINGS, rounds=rounds)).fit(classification_rows)
        for rounds in (5, 2)
    )
    np.testing.assert_allclose(
        predictions(long_model.as_of(2), classification_rows),
        predictions(short_model, classification_rows),
    )


def test_model_is_independent_of_input_row_order(regression_rows):
    learner = BoostedRegressor(replace(SMALL_SETTINGS, subsample=0.5))
    shuffled_df = materialize_training_table(
        regression_rows.orderBy("noise").repartition(5), "id"
    )
    assert predictions(learner.fit(shuffled_df), shuffled_df).equals(
        predictions(learner.fit(regression_rows), shuffled_df)
    )


@pytest.mark.parametrize(
    ("scores", "patience", "expected"),
    [
        ([5, 3, 3, 4, 1], 2, Stopping([5, 3, 3, 4], 2, True)),
        ([5, 3, 4, 2, 6], 2, Stopping([5, 3, 4, 2, 6], 4, False)),
        ([1, 3, 4, 5, 6], None, Stopping([1, 3, 4, 5, 6], 1, False)),
        ([None, None, None], 1, Stopping([None, None], 1, True)),
    ],
)
def test_early_stopping_selects_earliest_best_round(scores, patience, expected):
    assert Stopping.of(scores, patience, maximize=False) == expected


def test_early_stopping_trains_only_required_rounds():
    requested_rounds = []

    def grow_to(rounds):
        requested_rounds.append(rounds)
        return range(1, rounds + 1)

    settings = Boosting(rounds=20_000, patience=5)
    _, stopping = fit_with_early_stopping(
        settings, grow_to, lambda rounds: [abs(n - 30) for n in rounds], maximize=False
    )
    assert (requested_rounds, stopping.best_round, len(stopping.scores)) == (
        [12, 17, 22, 27, 32, 35],
        30,
        35,
    )


@pytest.mark.parametrize("learner", [BoostedRegressor, BoostedClassifier])
def test_incremental_fit_reuses_trees_and_matches_single_fit(
    classification_rows, learner, monkeypatch, tmp_path
):
    monkeypatch.setattr(stopping_module, "STORE_EVERY", 2)
    settings = replace(
        SMALL_SETTINGS, rounds=6, subsample=0.7, class_weighting="balanced"
    )
    booster = IncrementalBooster(learner(settings), classification_rows)
    short_model = booster.grow_to(2)
    long_model = booster.grow_to(6)
    assert [tree.uid for tree in long_model.model.trees[:2]] == [
        tree.uid for tree in short_model.model.trees
    ]
    assert long_model.model.treeWeights == [1, *[settings.learning_rate] * 5]
    long_model.save(str(tmp_path / "model"))
    actual = predictions(Chain.load(str(tmp_path / "model")), classification_rows)
    np.testing.assert_allclose(
        actual,
        predictions(learner(settings).fit(classification_rows), classification_rows),
    )


def test_early_stopping_finds_best_round_of_overfitting_regressor(regression_rows):
    train_df = regression_rows.where("fold > 0")
    validation_df = regression_rows.where("fold = 0")
    overfit_settings = Boosting(
        rounds=500, learning_rate=0.5, depth=5, min_leaf_rows=1, patience=2
    )
    model, stopping = validation.fit_regressor_with_early_stopping(
        train_df, validation_df, overfit_settings
    )
    best_rmse = (
        model.as_of(stopping.best_round)
        .transform(validation_df)
        .agg(rmse("label", "prediction"))
        .first()[0]
    )
    assert stopping.ran_out_of_patience
    assert best_rmse == pytest.approx(min(stopping.scores))


def test_upweighting_positives_increases_predicted_probabilities(classification_rows):
    unweighted_mean, weighted_mean = (
        predictions(
            BoostedClassifier(settings).fit(classification_rows), classification_rows
        ).mean()
        for settings in (
            SMALL_SETTINGS,
            replace(SMALL_SETTINGS, class_weighting="balanced"),
        )
    )
    assert weighted_mean > unweighted_mean + 0.02


def test_out_of_fold_predictions_have_no_label_leakage(regression_rows):
    def predict_out_of_fold(df):
        result = validation.cross_validate_regressor(
            df, SMALL_SETTINGS, rmse("label", "prediction")
        )
        return to_pandas(
            result.models.out_of_fold(df).select("id", "fold", "prediction"), "id"
        )

    before = predict_out_of_fold(regression_rows)
    after = predict_out_of_fold(
        regression_rows.withColumn("label", expr("IF(fold = 1, label + 50, label)"))
    )
    assert len(before) == 600
    assert ((before.prediction == after.prediction) == (before.fold == 1)).all()


@pytest.mark.parametrize("learner", [BoostedRegressor, BoostedClassifier])
def test_folds_train_concurrently_regardless_of_table_size(
    classification_rows, learner, monkeypatch
):
    settings = replace(SMALL_SETTINGS, rounds=1)
    original_start = learner.start
    barrier = Barrier(SMALL_SETTINGS.folds, timeout=30)

    def start_after_barrier(*args):
        barrier.wait()
        return original_start(*args)

    monkeypatch.setattr(validation, "jobs_at_once", lambda _: 1)
    monkeypatch.setattr(learner, "start", start_after_barrier)
    if learner is BoostedRegressor:
        result = validation.cross_validate_regressor(
            classification_rows, settings, rmse("label", "prediction")
        )
    else:
        result = validation.cross_validate_classifier(classification_rows, settings)
    assert (
        len(result.models.models) == settings.folds and None not in result.fold_scores
    )


def test_empty_fold_has_no_score(regression_rows):
    df = regression_rows.where("fold < 2")
    settings = replace(SMALL_SETTINGS, rounds=2, patience=1)
    scores = validation.cross_validate_regressor(
        df, settings, rmse("label", "prediction")
    ).fold_scores
    assert [score is None for score in scores] == [False, False, True]
    with pytest.raises(ValueError, match="no rows to learn from"):
        materialize_training_table(df.where("fold = 2"), "id")


def test_pruned_cross_validation_skips_remaining_folds(regression_rows):
    result = validation.cross_validate_regressor(
        regression_rows, SMALL_SETTINGS, rmse("label", "prediction"), lambda _: True
    )
    assert len(result.fold_scores) == len(result.models.models) == 1


@pytest.mark.parametrize(("patience", "rounds"), [(None, 5), (2, 5), (7, 1_000)])
def test_fold_scores_match_returned_models(classification_rows, patience, rounds):
    result = validation.cross_validate_classifier(
        classification_rows, replace(SMALL_SETTINGS, patience=patience, rounds=rounds)
    )
    scored_pdf = to_pandas(
        result.models.out_of_fold(classification_rows).select(
            "fold", "label", "prediction"
        )
    )
    fold_aucs = [
        roc_auc(fold.label, fold.prediction) for _, fold in scored_pdf.groupby("fold")
    ]
    assert result.fold_scores == pytest.approx(fold_aucs)
    assert min(fold_aucs) > 0.85


def test_reloaded_ensemble_predicts_weighted_average_of_members(
    regression_rows, tmp_path
):
    members = [
        BoostedRegressor(SMALL_SETTINGS),
        random_forest(trees=3, depth=3),
        LinearBaseline(["x"]),
    ]
    ensemble = Ensemble(members, [4, 1, 5]).fit(regression_rows)
    ensemble.save(str(tmp_path / "ensemble"))
    expected = np.average(
        [predictions(model, regression_rows) for model in ensemble.models], 0, [4, 1, 5]
    )
    np.testing.assert_allclose(
        predictions(Chain.load(str(tmp_path / "ensemble")), regression_rows), expected
    )
    assert len(ensemble.models[1].trees) == 3


def test_ensemble_requires_one_weight_per_member(regression_rows):
    with pytest.raises(ValueError, match="one weight per member"):
        Ensemble([LinearBaseline(["x"])], [1, 2]).fit(regression_rows)
