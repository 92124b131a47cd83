"""Early stopping with incremental training, so no tree is fitted twice."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabforge.learning.binned import STORE_EVERY, BinnedRows, pack_rows
from tabforge.learning.boosting import (
    BoostedClassifier,
    BoostedRegressor,
    BoostedTrees,
    Booster,
)
from tabforge.learning.packed import PackedRows, Rows
from tabforge.learning.settings import Boosting

_FIRST_FIT_IN_PATIENCES = 2
_SMALLEST_FIRST_FIT = 12


@dataclass(frozen=True)
class Stopping:
    """An early stopping result: the validation scores from round 1 until training stopped, and the best round."""

    scores: list[float | None]
    best_round: int
    ran_out_of_patience: bool

    @classmethod
    def of(
        cls, scores: Iterable[float | None], patience: int | None, maximize: bool
    ) -> "Stopping":
        """Consume scores until ``patience`` rounds pass without improvement. Ties go to the earliest round."""
        sign = 1 if maximize else -1
        history = []
        best_round = 1
        best_score = -float("inf")
        for round_no, score in enumerate(scores, 1):
            history.append(score)
            if score is not None and sign * score > best_score:
                best_round, best_score = round_no, sign * score
            if round_no - best_round == patience:
                return cls(history, best_round, True)
        return cls(history, best_round, False)


class IncrementalBooster:
    """A boosted model that can be trained for additional rounds until it is closed.

    Training bins and margins are cached between calls, so the trees match those of a single fit at no extra cost.
    The same applies to ``validation_rows``, which therefore only need to be scored by the new trees.
    """

    def __init__(
        self,
        learner: BoostedRegressor | BoostedClassifier,
        rows: Rows,
        validation_rows: Rows | None = None,
    ) -> None:
        self._learner = learner
        self._rows = rows
        self._watched = validation_rows
        self._booster: Booster | None = None
        self._watched_blocks: BinnedRows | None = None
        self._is_classifier = isinstance(learner, BoostedClassifier)
        self.watched_count = 0
        self.watched_rmse: list[float | None] = []

    def grow_to(self, rounds: int) -> BoostedTrees:
        """Train to at least ``rounds`` rounds and return the model.

        For a regressor, append each new round's validation RMSE to ``watched_rmse``, or None without validation rows.
        """
        if self._booster is None:
            self._booster = self._learner.start(self._rows, STORE_EVERY)
            if self._watched is not None:
                self._watch(self._watched)
        trees = self._booster.grow_to(rounds)
        if not self._is_classifier and (
            new_increments := self._booster.increments[len(self.watched_rmse) :]
        ):
            self.watched_rmse += (
                self._watched_blocks.add_and_score(new_increments)
                if self._watched_blocks
                else [None] * len(new_increments)
            )
        return trees

    def watched_bins(self, rounds: Sequence[int], width: float) -> DataFrame:
        """Count a classifier's validation rows per ``step`` and log-odds bin over the next consecutive ``rounds``."""
        # The cached margins are half the log-odds.
        return self._watched_blocks.margin_bins(
            self._booster.increments[: rounds[-1]], len(rounds), width / 2
        )

    def close(self) -> None:
        """Release the cached rows. Fitted models remain usable."""
        for resource in filter(None, (self._booster, self._watched_blocks)):
            resource.close()

    def _watch(self, rows: Rows) -> None:
        packed = rows if isinstance(rows, PackedRows) else pack_rows(rows)
        self.watched_count, class_weights = packed.count(), (
            (1, 1) if self._is_classifier else None
        )
        if self.watched_count:
            self._watched_blocks = BinnedRows(
                packed, self._booster.bins, packed is rows, class_weights
            )
        elif packed is not rows:
            packed.close()


def fit_with_early_stopping[M](
    settings: Boosting,
    grow_to: Callable[[int], M],
    get_scores: Callable[[M], Iterable[float | None]],
    maximize: bool,
) -> tuple[M, Stopping]:
    """Train a model with early stopping. ``get_scores(model)`` must return the validation score of every round.

    After the initial fit, training only continues to the earliest round at which patience could run
    out. The cost therefore scales with the number of useful rounds, however high ``settings.rounds`` is.
    """
    rounds = max(
        _FIRST_FIT_IN_PATIENCES * (settings.patience or settings.rounds),
        _SMALLEST_FIRST_FIT,
    )
    while True:
        model = grow_to(min(rounds, settings.rounds))
        stopping = Stopping.of(get_scores(model), settings.patience, maximize)
        if stopping.ran_out_of_patience or rounds >= settings.rounds:
            return model, stopping
        rounds = stopping.best_round + settings.patience
