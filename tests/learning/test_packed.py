"""Tests for fitting multiple models on one shared, packed copy of the training table."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.functions import udf

from tabforge.learning import binned
from tabforge.learning.boosting import (
    BoostedClassifier,
    BoostedRegressor,
    to_mllib_params,
)
from tabforge.learning.ensemble import Ensemble, random_forest
from tabforge.learning.features import FeatureEncoder
from tabforge.learning.settings import Boosting
from tabforge.learning.validation import fit_fold_classifiers
from tabforge.runtime import materialize
from tests.learning.test_growth import assert_same_trees, fit_mllib_regressor

SMALL_SETTINGS = Boosting(rounds=2, learning_rate=0.3, depth=2, folds=3)


def test_features_are_read_once_for_all_folds(spark, classification_rows):
    read_count = spark.sparkContext.accumulator(0)
    tracked_features = udf(
        lambda vector: read_count.add(1) or vector, VectorUDT(), useArrow=False
    )("features")
    metadata = classification_rows.schema["features"].metadata
    df = classification_rows.select(
        "label", "fold", tracked_features.alias("features", metadata=metadata)
    )
    fit_fold_classifiers(
        df, replace(SMALL_SETTINGS, subsample=0.8, class_weighting="balanced")
    )
    assert read_count.value == classification_rows.count()


def test_fold_trees_match_mllib_with_skewed_blocks(spark, monkeypatch):
    monkeypatch.setattr(binned, "_MIN_TASK_CODES", 160_000)
    # The second partition is empty, one block of the third is entirely in fold 0, and some rows have a null fold.
    df = spark.range(0, 200_000, 1, 4).filter("id DIV 50000 != 1")
    fold_expr = "CASE WHEN id BETWEEN 100000 AND 141000 THEN 0 WHEN id % 97 > 0 THEN int(id % 3) END AS fold"
    df = df.selectExpr("id", "sin(id) AS x", "double(id % 11) AS y", fold_expr)
    df = df.selectExpr("*", "int(x + y / 9 + sin(7 * id) > 1) AS label")
    df = materialize(FeatureEncoder(["x", "y"]).fit(df).transform(df))
    settings = replace(SMALL_SETTINGS, subsample=0.7, class_weighting="balanced")
    train_df = df.filter("fold != 0")
    with binned.packed_folds(df) as packed:
        train, holdout = packed.split_at(0)
        assert (train.count(), holdout.count()) == (
            train_df.count(),
            df.filter("fold = 0").count(),
        )
        assert_same_trees(
            BoostedRegressor(settings).fit(train),
            fit_mllib_regressor(settings, train_df),
        )
        learner = BoostedClassifier(settings)
        assert_same_trees(
            learner.fit(train),
            GBTClassifier(**to_mllib_params(settings)).fit(learner.weighted(train_df)),
        )


def test_fitting_folds_does_not_leak_cached_rdds(spark, classification_rows):
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit_fold_classifiers(classification_rows, SMALL_SETTINGS)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_ensemble_fit_on_packed_rows_matches_dataframe_fit(regression_rows):
    ensemble = Ensemble(
        [BoostedRegressor(SMALL_SETTINGS), random_forest(trees=2, depth=2)]
    )
    with binned.packed_folds(regression_rows) as packed:
        models = ensemble.fit(packed.split_at(1)[0]), ensemble.fit(
            regression_rows.filter("fold != 1")
        )
    actual, expected = (
        model.transform(regression_rows).select("id", "predictions").collect()
        for model in models
    )
    assert actual == expected
