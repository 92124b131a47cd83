"""Tests for settings, random search, pruning, threshold tuning and the linear baseline."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tabforge.learning import search
from tabforge.learning.linear import LinearBaseline
from tabforge.learning.search import (
    Evaluation,
    MedianPruner,
    run_search,
    collect_scores_until_pruned,
)
from tabforge.learning.settings import Boosting
from tabforge.learning.thresholds import tune_thresholds
from tabforge.plans.budget import FULL, TrainingBudget
from tabforge.runtime import create_small_df
from tests.support import quadratic_weighted_kappa


def test_sampling_is_reproducible_and_respects_ranges_and_conditions():
    space = {
        "rate": search.log_uniform(0.0001, 1),
        "rounds": search.integers(500, 1_500, 500),
        "sampled": search.one_of(True, False),
        "share": search.conditional_range(
            "sampled", {True: search.uniform(0.1, 0.9), False: search.one_of(1.0)}
        ),
        "replace": search.only_if("sampled", True, search.one_of(True, False)),
    }
    candidates = search.sample_candidates(space, 400, seed=1)
    assert (
        candidates[:3]
        == search.sample_candidates(space, 3, seed=1)
        != search.sample_candidates(space, 3, seed=2)
    )
    assert {params["rounds"] for params in candidates} == {500, 1_000, 1_500}
    assert np.mean([params["rate"] < 0.01 for params in candidates]) == pytest.approx(
        0.5, abs=0.1
    )
    assert all(
        (params["share"] < 1) == params["sampled"] == ("replace" in params)
        for params in candidates
    )


@pytest.mark.parametrize(("maximize", "winner"), [(True, 2), (False, 0)])
def test_search_records_failures_and_selects_earliest_best_trial(
    spark, maximize, winner
):
    result = run_search(
        spark,
        [4, 0, 2, 2, 4],
        lambda x, _: Evaluation([1 / x]),
        maximize,
        trials_at_once=3,
    )
    assert [trial.state for trial in result.trials] == [
        "complete",
        "failed",
        "complete",
        "complete",
        "complete",
    ]
    assert (result.best.number, result.trials[1].score) == (winner, None)


def test_search_raises_with_cause_when_no_trial_completes(spark):
    with pytest.raises(RuntimeError, match="none of the 2 trials") as exc_info:
        run_search(spark, [0, 0], lambda x, _: Evaluation([1 / x]), maximize=True)
    assert isinstance(exc_info.value.__cause__, ZeroDivisionError)


@pytest.mark.parametrize(
    ("warmup_folds", "folds_run"), [(0, [3, 3, 1, 3, 3]), (1, [3, 3, 2, 3, 3])]
)
@pytest.mark.parametrize("trials_at_once", [1, 2, 3])
def test_trials_worse_than_median_are_pruned_regardless_of_parallelism(
    spark, warmup_folds, folds_run, trials_at_once
):
    fold_errors = [[2, 2, 1], [8, 8, 3], [6, 6, 0], [4, 9, 9], [1, 1, 1]]
    result = run_search(
        spark,
        fold_errors,
        lambda scores, should_prune: Evaluation(
            collect_scores_until_pruned(scores, should_prune)
        ),
        maximize=False,
        pruner=MedianPruner(startup_trials=2, warmup_folds=warmup_folds),
        trials_at_once=trials_at_once,
    )
    assert result.best.number == 4
    assert [trial.state for trial in result.trials] == [
        "complete",
        "complete",
        "pruned",
        "pruned",
        "complete",
    ]
    assert [len(trial.fold_scores) for trial in result.trials] == folds_run


def test_settings_round_trip_and_accept_manual_edits(spark, tmp_path, caplog):
    path = tmp_path / "new" / "settings.json"
    Boosting(depth=3, patience=7).save(spark, str(path))
    assert Boosting().load(spark, str(path)) == Boosting(depth=3, patience=7)
    path.write_text('{"subsample": 1, "colour": "green"}')
    assert Boosting(depth=9).load(spark, str(path)) == Boosting(depth=9)
    assert "ignoring unknown settings: colour" in caplog.text


# Synthetic settings files that are intentionally invalid.
@pytest.mark.parametrize(
    "content",
    [b'{"dep', b"[1]", b'{"depth": "four"}', b'{"subsample": 7}', b"\xff\xfe"],
)
def test_try_load_warns_on_invalid_settings(spark, tmp_path, caplog, content):
    (tmp_path / "settings.json").write_bytes(content)
    assert Boosting().try_load(spark, str(tmp_path / "settings.json")) is None
    assert "cannot read the settings" in caplog.text


def test_training_budget_caps_settings_without_increasing_them():
    settings = Boosting(rounds=100, patience=50)
    assert (
        FULL.apply(settings)
        == TrainingBudget(rounds=500, patience=70).apply(settings)
        == settings
    )
    assert TrainingBudget(rounds=10, patience=3).apply(settings) == Boosting(
        rounds=10, patience=3
    )
    assert TrainingBudget(patience=3).apply(Boosting()).patience is None


def test_tuned_thresholds_score_at_least_as_well_as_grid_search(spark):
    rng = np.random.default_rng(9)
    labels = rng.choice(4, 120, p=[0.6, 0.25, 0.13, 0.02])
    scores = (0.4 + 0.3 * labels + rng.normal(0, 0.3, 120)).round(2)
    df = create_small_df(
        spark,
        [*zip(labels, scores), (None, 1.0), (2, None)],
        "label bigint, score double",
    )
    tuned = tune_thresholds(df, "label", "score")

    def kappa(thresholds):
        return quadratic_weighted_kappa(
            labels, np.searchsorted(thresholds, scores, "right")
        )

    assert (tuned.n, tuned.start_kappa, tuned.kappa) == pytest.approx(
        (120, kappa([0.5, 1.5, 2.5]), kappa(tuned.cuts))
    )
    assert tuned.kappa >= max(map(kappa, combinations(np.arange(31) / 10, 3))) - 1e-12


def test_initial_thresholds_are_kept_when_kappa_is_undefined(spark):
    tuned = tune_thresholds(
        create_small_df(spark, [(0, 0.1), (0, 0.2)], "label int, score double"),
        "label",
        "score",
    )
    assert (tuned.cuts, tuned.start_kappa, tuned.kappa) == ((0.5, 1.5, 2.5), None, None)


def test_collinear_features_fall_back_to_mean_only_when_unique_solution_is_required(
    spark,
):
    df = spark.range(4).selectExpr("id AS a", "2 * id AS b", "1 + 3 * id AS label")
    strict, lenient = (
        LinearBaseline(["a", "b"], require_unique=unique).fit(df)
        for unique in (True, False)
    )
    assert [row.prediction for row in strict.transform(df).collect()] == pytest.approx(
        [5.5] * 4
    )
    assert [row.prediction for row in lenient.transform(df).collect()] == pytest.approx(
        [1, 4, 7, 10]
    )


def test_fold_without_training_rows_predicts_null(spark):
    df = spark.range(3).selectExpr("id AS a", "id AS label", "0 AS fold")
    assert {
        row.prediction
        for row in LinearBaseline(["a"]).fit_folds(df, 2).out_of_fold(df).collect()
    } == {None}
