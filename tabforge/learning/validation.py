"""Cross-validation and training with early stopping."""

import math
import statistics
from collections.abc import Callable
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from tabforge.learning.binned import packed_folds
from tabforge.learning.boosting import BoostedClassifier, BoostedRegressor, BoostedTrees
from tabforge.learning.curves import AreaCurve, Validated
from tabforge.learning.ensemble import AveragingModel
from tabforge.learning.packed import PackedRows, Rows, as_dataframe
from tabforge.learning.search import Abandon, Evaluation, collect_scores_until_pruned
from tabforge.learning.settings import Boosting
from tabforge.learning.stopping import (
    IncrementalBooster,
    Stopping,
    fit_with_early_stopping,
)
from tabforge.operators.frames import union_all
from tabforge.operators.metrics import summarize_fold_scores, compute_auc_metrics
from tabforge.runtime import jobs_at_once, map_concurrently

# Boosting caches little data per row, and concurrent fits use the idle time between each other's tree levels.
_MIN_CONCURRENT_FOLDS = 3


@dataclass(eq=False)
class FoldModels(AveragingModel):
    """One model per fold, each trained on the other folds. ``transform`` averages their predictions."""

    def out_of_fold(self, rows: DataFrame) -> DataFrame:
        """Add an out-of-fold ``prediction`` to each row, using the model that was not trained on it."""
        return union_all(
            model.transform(valid_df) for model, valid_df in self.with_own_folds(rows)
        )

    def with_own_folds(self, rows: DataFrame) -> Validated:
        """Pair each model with its held-out fold."""
        return [(model, _filter_fold(rows, k)) for k, model in enumerate(self.models)]


def explode_fold_predictions(scored_df: DataFrame) -> DataFrame:
    """Explode fold predictions into one row per ``model``, for computing training and validation scores.

    ``prediction`` holds that model's prediction, and ``held_out`` is true if it was not trained on the row.
    """
    exploded_df = scored_df.drop("prediction").select(
        "*", posexplode("predictions").alias("model", "prediction")
    )
    return exploded_df.withColumn("held_out", col("model") == col("fold")).drop(
        "predictions"
    )


def _filter_fold(rows: DataFrame, fold: int) -> DataFrame:
    return rows.filter(col("fold") == fold)


def _split_train_valid(rows: Rows, fold: int) -> tuple[Rows, Rows]:
    if isinstance(rows, PackedRows):
        return rows.split_at(fold)
    return rows.filter(col("fold") != fold), _filter_fold(rows, fold)


def _get_booster_parallelism(rows: DataFrame) -> int:
    return max(jobs_at_once(rows), _MIN_CONCURRENT_FOLDS)


def fit_folds(
    rows: Rows,
    folds: int,
    fit: Callable[[Rows, int], Transformer],
    parallelism: int | None = None,
) -> FoldModels:
    """Call ``fit(train, fold)`` for each fold. ``parallelism`` defaults to as many fits as free cores allow."""

    def fit_fold(fold: int) -> Transformer:
        train, _ = _split_train_valid(rows, fold)
        return fit(train, fold)

    df = as_dataframe(rows)
    return FoldModels(
        map_concurrently(
            df.sparkSession, fit_fold, range(folds), parallelism or jobs_at_once(df)
        )
    )


def trials_at_once(rows: DataFrame) -> int:
    """Return how many cross-validations to run concurrently on a materialized table; each runs several fits."""
    return math.ceil(jobs_at_once(rows) / 3)


@dataclass(frozen=True)
class CrossValidationResult(Evaluation):
    """Validation scores, fold models, and the number of rounds to use when refitting on the full dataset.

    If requested, ``curve`` holds the exact mean score of every round until training stopped.
    """

    models: FoldModels
    rounds: int
    curve: list[float | None] | None = None

    def notes(self) -> dict:
        return {"best_round": self.rounds, "curve": self.curve}

    def summary(self) -> dict:
        """Return the fold scores with their mean and standard deviation."""
        return {"folds": self.fold_scores, **summarize_fold_scores(self.fold_scores)}


def fit_regressor_with_early_stopping(
    train: Rows, valid: Rows, settings: Boosting
) -> tuple[BoostedTrees, Stopping]:
    """Train until the validation RMSE stops improving. Use ``as_of(best_round)`` to get the best model."""
    with closing(
        IncrementalBooster(BoostedRegressor(settings), train, valid)
    ) as booster:
        return fit_with_early_stopping(
            settings, booster.grow_to, lambda _: booster.watched_rmse, maximize=False
        )


def fit_classifier_with_early_stopping(
    train: DataFrame, valid: DataFrame, settings: Boosting, auc_metric: str = "roc_auc"
) -> tuple[BoostedTrees, Stopping]:
    """Train until the validation AUC stops improving. Use ``as_of(best_round)`` to get the best model.

    The best round matches the one chosen by exact AUC, but the scores are only as precise as :meth:`AreaCurve.means`.
    """
    curve = AreaCurve(auc_metric, settings.learning_rate)
    with closing(IncrementalBooster(BoostedClassifier(settings), train)) as booster:
        return fit_with_early_stopping(
            settings,
            booster.grow_to,
            lambda model: curve.means([(model, valid)]),
            maximize=True,
        )


def cross_validate_regressor(
    rows: Rows, settings: Boosting, metric: Column, pruner: Abandon | None = None
) -> CrossValidationResult:
    """Fit a boosted regressor per fold and score each fold with the aggregate expression ``metric``.

    Each fold model uses its own seed. If ``settings.patience`` is set, each model stops early on its held-out
    fold and is truncated to its best round; the refit round count is the mean of those rounds. If a ``pruner``
    is given, folds are fitted sequentially and the remaining folds are skipped once it triggers.
    """
    models: dict[int, BoostedTrees] = {}

    def fit_and_score(fold: int) -> float | None:
        fold_settings, (train, valid) = replace(
            settings, seed=settings.seed + fold
        ), packed.split_at(fold)
        if settings.patience is None:
            models[fold] = BoostedRegressor(fold_settings).fit(train)
        else:
            model, stopping = fit_regressor_with_early_stopping(
                train, valid, fold_settings
            )
            models[fold] = model.as_of(stopping.best_round)
        return models[fold].transform(valid.table).agg(metric).first()[0]

    with packed_folds(rows) as packed:
        if pruner is None:
            spark = packed.table.sparkSession
            parallelism = _get_booster_parallelism(packed.table)
            scores = map_concurrently(
                spark, fit_and_score, range(settings.folds), parallelism
            )
        else:
            scores = collect_scores_until_pruned(
                map(fit_and_score, range(settings.folds)), pruner
            )
    fitted_models = [models[fold] for fold in sorted(models)]
    return CrossValidationResult(
        scores,
        FoldModels(fitted_models),
        round(statistics.mean(model.rounds for model in fitted_models)),
    )


def fit_fold_classifiers(rows: Rows, settings: Boosting) -> FoldModels:
    """Fit a boosted classifier per fold for ``settings.rounds`` rounds, without early stopping."""
    with packed_folds(rows) as packed:
        parallelism = _get_booster_parallelism(packed.table)
        return fit_folds(
            packed,
            settings.folds,
            lambda train, _: BoostedClassifier(settings).fit(train),
            parallelism,
        )


def cross_validate_classifier(
    rows: Rows,
    settings: Boosting,
    auc_metric: str = "roc_auc",
    exact_curve: bool = False,
) -> CrossValidationResult:
    """Fit a boosted classifier per fold and score each fold by 'roc_auc', 'pr_auc' or 'blend'.

    If ``settings.patience`` is set, all folds stop at the round with the highest mean score. Exact AUC requires
    ranking the rows, so it is computed only for that round and close candidates, unless ``exact_curve`` is set.
    """
    df = as_dataframe(rows)
    if settings.patience is None:
        models = fit_fold_classifiers(rows, settings)
        scored_df = models.out_of_fold(df)
        scores = dict(
            compute_auc_metrics(scored_df, "label", "prediction", ["fold"])
            .select("fold", auc_metric)
            .collect()
        )
        return CrossValidationResult(
            [scores.get(k) for k in range(settings.folds)], models, settings.rounds
        )

    def train_to_round(rounds: int) -> Validated:
        fitted_models = map_concurrently(
            df.sparkSession,
            lambda booster: booster.grow_to(rounds),
            boosters,
            parallelism,
        )
        return FoldModels(fitted_models).with_own_folds(df)

    with packed_folds(rows) as packed, ExitStack() as stack:
        boosters = [
            IncrementalBooster(BoostedClassifier(settings), *packed.split_at(k))
            for k in range(settings.folds)
        ]
        curve = AreaCurve(auc_metric, settings.learning_rate, exact_curve, boosters)
        parallelism = _get_booster_parallelism(df)
        for booster in boosters:
            stack.callback(booster.close)
        model_fold_pairs, stopping = fit_with_early_stopping(
            settings, train_to_round, curve.means, maximize=True
        )
    best_round = stopping.best_round
    models = FoldModels([model.as_of(best_round) for model, _ in model_fold_pairs])
    return CrossValidationResult(
        *curve.areas(model_fold_pairs, [best_round]),
        models,
        best_round,
        stopping.scores if exact_curve else None
    )
