"""Tests that incremental training adds boosting rounds without redundant work."""

import numpy as np
import pytest
from tabforge.learning.settings import Boosting
from tabforge.learning.stopping import fit_with_early_stopping
from tabforge.learning.validation import cross_validate_classifier


def test_early_stopping_applies_with_low_round_limit():
    settings = Boosting(rounds=60, patience=2)
    model, stopping = fit_with_early_stopping(
        settings, range, lambda rounds: [abs(n - 4) for n in rounds], maximize=False
    )
    assert (len(model), stopping.best_round, len(stopping.scores)) == (12, 5, 7)
