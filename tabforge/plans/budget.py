"""Per-run limits on model training and hyperparameter search."""

from dataclasses import dataclass, replace

from tabforge.learning.search import Range, integers
from tabforge.learning.settings import Boosting


@dataclass(frozen=True)
class TrainingBudget:
    """Upper limits on model size and search length; None keeps the job's own setting.

    A budget never subsamples the data: every run reads, trains on and scores all rows.
    """

    rounds: int | None = None
    patience: int | None = None
    trials: int | None = None

    def apply(self, settings: Boosting) -> Boosting:
        """Return the settings with boosting rounds and early-stopping patience capped by the budget."""
        patience = settings.patience and min(
            settings.patience, self.patience or settings.patience
        )
        return replace(settings, rounds=self.trees(settings.rounds), patience=patience)

    def trees(self, requested: int) -> int:
        """Return the requested number of trees, capped by the budget."""
        return min(requested, self.rounds or requested)

    def trial_count(self, requested: int, min_trials: int = 2) -> int:
        """Return the requested number of trials, capped by the budget but at least ``min_trials``."""
        return max(min_trials, min(requested, self.trials or requested))

    def round_range(self, low: int, high: int, step: int = 1) -> Range:
        """Return a search range of rounds, scaled to the budget rather than clipped so that it still varies."""
        low, high, step = (
            max(1, value * self.trees(high) // high) for value in (low, high, step)
        )
        return integers(low, high, step)


FULL = TrainingBudget()
# For single models without early stopping. Most use 100 rounds at full size.
STANDARD = TrainingBudget(rounds=100)
# Small models and a minimal search, for end-to-end smoke tests.
QUICK = TrainingBudget(rounds=10, patience=3, trials=2)
