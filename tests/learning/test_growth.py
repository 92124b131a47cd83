"""Tests that trees trained on binned blocks match those trained by MLlib."""

from contextlib import closing
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, lit, when

from tabforge.learning import binned, growth
from tabforge.learning.boosting import (
    BoostedClassifier,
    BoostedRegressor,
    BoostedTrees,
    to_mllib_params,
)
from tabforge.learning.features import FeatureEncoder, materialize_training_table
from tabforge.learning.settings import Boosting

BASE_SETTINGS = Boosting(rounds=4, learning_rate=0.3, depth=4)


def fit_mllib_regressor(settings, df):
    return GBTRegressor(**to_mllib_params(settings)).fit(
        df.withColumn("_weight", lit(1.0))
    )


def assert_same_trees(model, mllib_model):
    actual, expected = (
        trees.parts[0].forest.value
        for trees in (model, BoostedTrees(mllib_model, model.rounds))
    )
    for name in actual._fields:
        np.testing.assert_allclose(
            getattr(actual, name), getattr(expected, name), atol=1e-10, err_msg=name
        )


@pytest.mark.parametrize(
    "changes",
    [
        {"depth": 0},
        {"depth": 8, "min_leaf_rows": 1},
        {"max_bins": 300, "min_gain": 0.2},
        {"subsample": 0.6, "feature_share": 0.5, "seed": 7},
        {"rounds": 35, "depth": 1, "subsample": 0.5},
    ],
)
def test_regressor_trees_match_mllib(regression_rows, changes):
    settings = replace(BASE_SETTINGS, **changes)
    assert_same_trees(
        BoostedRegressor(settings).fit(regression_rows),
        fit_mllib_regressor(settings, regression_rows),
    )


@pytest.mark.parametrize(
    "changes",
    [{}, {"class_weighting": "balanced", "subsample": 0.8, "feature_share": 0.7}],
)
def test_classifier_trees_match_mllib(classification_rows, changes):
    learner = BoostedClassifier(replace(BASE_SETTINGS, **changes))
    expected = GBTClassifier(**to_mllib_params(learner.settings)).fit(
        learner.weighted(classification_rows)
    )
    assert_same_trees(learner.fit(classification_rows), expected)


@pytest.mark.parametrize("is_cramped", [False, True])
def test_trees_match_mllib_with_sampled_bin_edges_and_multiple_tasks(
    spark, monkeypatch, is_cramped
):
    monkeypatch.setattr(binned, "_MIN_TASK_CODES", 200_000)
    if is_cramped:
        monkeypatch.setattr(binned, "_FETCHED_BYTES", 0)
        monkeypatch.setattr(growth, "_JOB_BYTES", 14_000)
    df = spark.range(130_000).selectExpr(
        "id", "sin(id) AS x", "greatest(cos(3 * id), 0) AS y"
    )
    df = df.selectExpr(
        "*",
        "string(id % 7) AS kind",
        "x + x * y + sqrt(id % 7) + sin(11 * id) AS label",
    )
    df = materialize_training_table(
        FeatureEncoder(["x", "y", "kind"]).fit(df).transform(df), "id"
    ).filter("id % 5 > 0")
    settings = replace(BASE_SETTINGS, rounds=2, subsample=0.9)
    assert_same_trees(
        BoostedRegressor(settings).fit(df), fit_mllib_regressor(settings, df)
    )


def test_booster_keeps_one_cached_rdd_and_checkpoint_until_closed(
    spark, regression_rows
):
    sc = spark.sparkContext

    def get_cached_rdds_and_checkpoints():
        checkpoints = Path(urlparse(sc.getCheckpointDir()).path).iterdir()
        return {*map(int, sc._jsc.getPersistentRDDs()), *checkpoints}

    before = get_cached_rdds_and_checkpoints()
    with closing(
        BoostedRegressor(replace(BASE_SETTINGS, depth=1)).start(
            regression_rows, store_every=2
        )
    ) as booster:
        booster.grow_to(8)
        assert sorted(
            isinstance(entry, Path)
            for entry in get_cached_rdds_and_checkpoints() - before
        ) == [False, True]
    assert not get_cached_rdds_and_checkpoints() - before


@pytest.mark.parametrize(
    ("learner", "label", "message"),
    [(BoostedClassifier, 2, "must be 0 or 1"), (BoostedRegressor, None, "finite")],
)
def test_fit_rejects_invalid_label(classification_rows, learner, label, message):
    df = classification_rows.withColumn(
        "label", when(col("id") == 3, label).otherwise(col("label"))
    )
    with pytest.raises(Exception, match=message):
        learner(BASE_SETTINGS).fit(df)
