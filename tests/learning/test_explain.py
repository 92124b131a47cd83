"""Tests for Shapley values against a brute-force sum over all feature subsets."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tabforge.learning import tree_shapley
from tabforge.learning.boosting import BoostedClassifier, BoostedRegressor, BoostedTrees
from tabforge.learning.explain import Explainer, split_importance
from tabforge.learning.settings import Boosting
from tabforge.limits import BROADCAST_BYTES
from tabforge.runtime import session_setting
from tests.learning.conftest import FEATURES
from tests.support import to_pandas


@pytest.fixture(scope="module")
def model(classification_rows):
    return BoostedClassifier(Boosting(rounds=3, depth=4, min_leaf_rows=2)).fit(
        classification_rows
    )


@pytest.fixture(scope="module")
def saved_trees(spark, model, tmp_path_factory):
    """Return each tree's nodes in MLlib's saved format, keyed by node ID."""
    path = tmp_path_factory.mktemp("trees") / "model"
    model.model.save(str(path))
    trees = [{} for _ in range(model.rounds)]
    for tree_id, node in spark.read.parquet(str(path / "data")).collect():
        trees[tree_id][node.id] = node
    return trees


def expected_output(nodes, row, coalition, node_id=0):
    node = nodes[node_id]
    if node.leftChild < 0:
        return node.prediction
    left, right = (
        expected_output(nodes, row, coalition, child)
        for child in (node.leftChild, node.rightChild)
    )
    feature, split_values, num_categories = node.split
    if feature in coalition:
        return (
            left
            if (
                row[feature] in split_values
                if num_categories > 0
                else row[feature] <= split_values[0]
            )
            else right
        )
    return np.average(
        [left, right],
        weights=[nodes[node.leftChild].rawCount, nodes[node.rightChild].rawCount],
    )


def shapley_value(value_fn, feature, width):
    other_features = [other for other in range(width) if other != feature]
    return sum(
        (value_fn({*coalition, feature}) - value_fn(set(coalition)))
        / (width * math.comb(width - 1, size))
        for size in range(width)
        for coalition in combinations(other_features, size)
    )


def test_contributions_match_exact_shapley_values(
    model, saved_trees, classification_rows
):
    explainer = Explainer.of(model, FEATURES)
    df = classification_rows.where("id < 12")
    actual = (
        to_pandas(explainer.contributions(df, ["id"]))
        .set_index(["id", "feature"])
        .contribution
    )
    for row_id, vector in df.select("id", "features").collect():

        def expected_margin(coalition, vector=vector):
            return 2 * np.dot(
                model.model.treeWeights,
                [expected_output(tree, vector, coalition) for tree in saved_trees],
            )

        assert explainer.base_value == pytest.approx(expected_margin(set()))
        for index, name in enumerate(FEATURES):
            assert actual[row_id, name] == pytest.approx(
                shapley_value(expected_margin, index, len(FEATURES)), abs=1e-12
            )


def test_rows_with_identical_split_decisions_are_computed_once(
    model, classification_rows, monkeypatch
):
    features = np.array([row.features for row in classification_rows.collect()])
    forest = model.parts[0].forest.value
    einsum = np.einsum
    widths = []
    expected = np.vstack(
        [tree_shapley.contributions(forest, row[None]) for row in features]
    )
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, *operands: widths.append(operands[0].shape[1])
        or einsum(subscripts, *operands),
    )
    np.testing.assert_allclose(
        tree_shapley.contributions(forest, features), expected, atol=1e-12
    )
    assert max(widths) < len(np.unique(features, axis=0)) / 3


def test_coalesced_batches_are_explained_without_sorting(
    model, classification_rows, monkeypatch
):
    features = np.array([row.features for row in classification_rows.collect()])
    forest = model.parts[0].forest.value
    expected = tree_shapley.contributions(forest, features)
    monkeypatch.setattr(tree_shapley, "_BATCH_CELLS", 60 * features.size)
    monkeypatch.setattr(tree_shapley, "_KINDS_AT_ONCE", 7)
    full_batch, remainder = tree_shapley.coalesce_batches([features] * 61)
    unique, lengths = np.unique, []
    monkeypatch.setattr(
        np,
        "unique",
        lambda values, **kwargs: lengths.append(len(values))
        or unique(values, **kwargs),
    )
    np.testing.assert_allclose(
        tree_shapley.contributions(forest, full_batch),
        np.tile(expected, (60, 1)),
        atol=1e-12,
    )
    assert max(lengths) < len(features) == len(remainder)


def test_contributions_align_with_rows_across_arrow_batches(
    spark, model, classification_rows
):
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 70):
        rows = Explainer.of(model, FEATURES).explain(classification_rows).collect()
    assert len(rows) == 600
    assert [row.base_value + sum(row.contributions) for row in rows] == pytest.approx(
        [row.margin for row in rows]
    )


@pytest.mark.parametrize("depth", [0, 9])
def test_base_value_and_contributions_sum_to_margin(regression_rows, depth):
    model = (
        BoostedRegressor(Boosting(rounds=3, depth=depth, subsample=0.7))
        .fit(regression_rows)
        .as_of(2)
    )
    actual = to_pandas(
        Explainer.of(model, FEATURES).contributions(regression_rows, ["id"])
    )
    totals = actual.groupby("id").agg(
        {"contribution": "sum", "base_value": "first", "margin": "first"}
    )
    np.testing.assert_allclose(
        totals.base_value + totals.contribution, totals.margin, atol=1e-9
    )
    assert (actual[actual.feature == "constant"].contribution == 0).all()


def test_model_exceeding_broadcast_limit_is_explained_in_chunks(
    model, classification_rows
):
    chunked_model = BoostedTrees(model.model, model.rounds)
    with session_setting(SparkSession.active(), BROADCAST_BYTES.setting, 1):
        assert [list(part.rounds) for part in chunked_model.parts] == [[1], [2], [3]]
    expected_df, actual_df = (
        Explainer.of(m, FEATURES).contributions(classification_rows, ["id"])
        for m in (model, chunked_model)
    )
    pd.testing.assert_frame_equal(
        to_pandas(actual_df, "id", "feature"), to_pandas(expected_df, "id", "feature")
    )
    assert chunked_model.split_counts() == model.split_counts()


def test_large_model_broadcasts_as_compact_arrays_and_preserves_additivity(
    regression_rows,
):
    model = tree = BoostedRegressor(Boosting(rounds=1, depth=4)).fit(regression_rows)
    while model.rounds < 1_000:
        model = model.followed_by(tree.model, 1 / model.rounds)
    (part,) = model.parts
    assert (
        sum(array.nbytes for array in part.forest.value)
        < 48 * model.model.totalNumNodes
    )
    for row in (
        Explainer.of(model, FEATURES)
        .explain(regression_rows.where("id < 50"))
        .collect()
    ):
        assert row.base_value + sum(row.contributions) == pytest.approx(
            row.margin, abs=1e-9
        )


def test_multi_input_feature_sums_contributions_and_split_counts(
    spark, model, classification_rows
):
    inputs = ["both", "both", "noise", "constant"]
    df = classification_rows.where("id = 1")
    x, colour, noise, _ = (
        Explainer.of(model, FEATURES).explain(df).first().contributions
    )
    summed = (
        Explainer.of(model, inputs, ["noise", "unused", "both", "constant"])
        .explain(df)
        .first()
        .contributions
    )
    assert summed == pytest.approx([noise, 0, x + colour, 0])
    split_counts = model.split_counts()
    assert split_importance(spark, [model], inputs).first()[:2] == (
        "both",
        [split_counts[0] + split_counts[1]],
    )


def test_split_counts_match_saved_nodes(spark, model, saved_trees):
    splits = [
        node.split.featureIndex
        for tree in saved_trees
        for node in tree.values()
        if node.leftChild >= 0
    ]
    ranked = split_importance(spark, [model], FEATURES).collect()
    assert {row.feature: row.fold_splits for row in ranked} == {
        n: [splits.count(i)] for i, n in enumerate(FEATURES)
    }
    assert (ranked[-1].feature, ranked[-1].place, ranked[-1].model_splits) == (
        "constant",
        4,
        [len(splits)],
    )


def test_importance_is_averaged_without_exploding_contributions(
    model, classification_rows, monkeypatch
):
    explainer = Explainer.of(model, FEATURES)
    contributions = np.array(
        [row.contributions for row in explainer.explain(classification_rows).collect()]
    )
    monkeypatch.setattr(
        Explainer,
        "contributions",
        lambda *_: pytest.fail("the contributions were exploded"),
    )
    actual = (
        to_pandas(explainer.importance(classification_rows))
        .set_index("feature")
        .loc[FEATURES]
    )
    np.testing.assert_allclose(
        actual.mean_abs_contribution, abs(contributions).mean(axis=0), atol=1e-12
    )
    np.testing.assert_allclose(
        actual.mean_contribution, contributions.mean(axis=0), atol=1e-12
    )
    assert (
        set(actual.n) == {600}
        and actual.sort_values("place").mean_abs_contribution.is_monotonic_decreasing
    )
    assert explainer.importance(classification_rows.where("id < 0")).isEmpty()
