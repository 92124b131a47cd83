"""Tune the thresholds that map a regression score to ordinal classes, maximizing quadratic weighted kappa.

Kappa is a step function of the thresholds, so local optimizers stall on it. Instead, Spark aggregates
row counts once per label and cell of a fine grid. This small histogram gives the exact kappa of any
thresholds on the grid without rescanning the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, rint, when

from tabforge.functions.columns import col, number

_STEPS_PER_CLASS = 100
_COARSE_STRIDES = (5, 10, 25, 50, 100)
_MAX_CANDIDATES = 100_000


@dataclass(frozen=True)
class TunedThresholds:
    """Thresholds tuned on ``n`` rows, with the kappa before and after tuning (None if undefined)."""

    n: int
    start_kappa: float | None
    cuts: tuple[float, ...]
    kappa: float | None


def tune_thresholds(
    df: DataFrame, label_col: str, score_col: str, num_classes: int = 4
) -> TunedThresholds:
    """Find increasing thresholds for labels 0 to ``num_classes - 1``, starting from 0.5, 1.5 and so on.

    Search a coarse grid exhaustively, then the fine grid around the best coarse candidate. The
    initial thresholds are kept unless others are strictly better.
    """
    cumulative_counts = _compute_cumulative_counts(
        df, label_col, score_col, num_classes
    )
    n = int(cumulative_counts[-1].sum())
    max_step = len(cumulative_counts) - 2
    initial_steps = (
        np.arange(num_classes - 1) * _STEPS_PER_CLASS + _STEPS_PER_CLASS // 2
    )
    _, initial_kappa = _select_best_thresholds(cumulative_counts, [initial_steps])
    if initial_kappa is None:
        return TunedThresholds(n, None, _steps_to_thresholds(initial_steps), None)

    stride = next(
        s
        for s in _COARSE_STRIDES
        if math.comb(max_step // s + 1, num_classes - 1) <= _MAX_CANDIDATES
    )
    coarse_steps, _ = _select_best_thresholds(
        cumulative_counts,
        [initial_steps, *combinations(range(0, max_step + 1, stride), num_classes - 1)],
    )
    radius = min(stride, int((_MAX_CANDIDATES ** (1 / (num_classes - 1)) - 1) / 2))
    neighbors = coarse_steps + np.array(
        list(product(range(-radius, radius + 1), repeat=num_classes - 1))
    )
    is_valid = (
        (np.diff(neighbors) > 0).all(axis=1)
        & (neighbors[:, 0] >= 0)
        & (neighbors[:, -1] <= max_step)
    )
    best_steps, kappa = _select_best_thresholds(
        cumulative_counts, [coarse_steps, *neighbors[is_valid]]
    )
    return TunedThresholds(n, initial_kappa, _steps_to_thresholds(best_steps), kappa)


def _steps_to_thresholds(steps: np.ndarray) -> tuple[float, ...]:
    return tuple(int(step) / _STEPS_PER_CLASS for step in steps)


def _compute_cumulative_counts(
    df: DataFrame, label_col: str, score_col: str, num_classes: int
) -> np.ndarray:
    """Count the rows scoring below each grid point, per label. The last row holds the totals per label."""
    max_step = (num_classes - 1) * _STEPS_PER_CLASS
    clipped_score = least(
        greatest(number(score_col), lit(-1.0)), lit(float(num_classes))
    )
    nearest_step = rint(clipped_score * _STEPS_PER_CLASS)
    # Compare against the grid point itself so the result exactly matches applying it as a threshold.
    raw_bucket = nearest_step + (nearest_step / _STEPS_PER_CLASS <= clipped_score).cast(
        "int"
    )
    bucket = least(greatest(raw_bucket, lit(0)), lit(max_step + 1)).cast("int")
    valid_label = when(
        col(label_col).isin(*range(num_classes)), col(label_col).cast("int")
    )
    non_null_df = df.filter(col(label_col).isNotNull() & number(score_col).isNotNull())
    counts = np.zeros((max_step + 2, num_classes))
    for step, label, count in (
        non_null_df.groupBy(bucket, valid_label).count().collect()
    ):
        if label is None:
            raise ValueError(
                f"{label_col} must be a whole number from 0 to {num_classes - 1}"
            )
        counts[step, label] = count
    return counts.cumsum(axis=0)


def _select_best_thresholds(
    cumulative_counts: np.ndarray, candidates: Sequence[Sequence[int]]
) -> tuple[np.ndarray, float | None]:
    """Return the first candidate with the highest quadratic weighted kappa, along with that kappa."""
    steps = np.array(candidates)
    actual_counts = cumulative_counts[-1]
    boundary_counts = cumulative_counts[
        np.column_stack([steps, np.full(len(steps), -1)])
    ]
    confusion = np.diff(boundary_counts, axis=1, prepend=0)
    predicted_counts = confusion.sum(axis=2)
    class_ranks = ((predicted_counts > 0) | (actual_counts > 0)).cumsum(axis=1)
    penalty = (class_ranks[:, :, None] - class_ranks[:, None, :]) ** 2
    observed = (penalty * confusion).sum(axis=(1, 2)) * actual_counts.sum()
    expected = (penalty * predicted_counts[:, :, None] * actual_counts).sum(axis=(1, 2))
    kappas = 1 - np.divide(
        observed, expected, out=np.full(len(steps), np.inf), where=expected > 0
    )
    best_index = int(kappas.argmax())
    return steps[best_index], (
        float(kappas[best_index]) if expected[best_index] > 0 else None
    )
