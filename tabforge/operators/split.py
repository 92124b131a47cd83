"""Reproducible folds, holdout sets and class weights.

Randomness comes from hashing the seed with the row's unique key. Unlike ``randomSplit`` and
``sample``, these splits therefore do not depend on row order, partitioning or retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tabforge.functions.columns import col
from tabforge.operators.ranking import add_row_numbers
from tabforge.runtime import collect_bounded

MAX_CLASSES = 1_000
CLASS_WEIGHTINGS = ("none", "positive", "balanced", "sqrt_balanced")


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), col(key))


def _with_random_position(
    df: DataFrame, key: str, seed: int, stratify_by: Sequence[str]
) -> DataFrame:
    """Add ``_position``, a row number in a random order that keeps each class contiguous.

    Round-robin assignment in this order balances splits both within each class and overall.
    """
    return add_row_numbers(
        df, [*stratify_by, _seeded_hash(key, seed), key], "_position"
    )


def assign_folds(
    df: DataFrame,
    key: str,
    folds: int = 5,
    seed: int = 42,
    stratify_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most 1, overall and within each class."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {folds}")
    fold = (F.col("_position") % folds).cast("int")
    return (
        _with_random_position(df, key, seed, stratify_by)
        .withColumn("fold", fold)
        .drop("_position")
    )


def assign_folds_by_key(df: DataFrame, key: str, folds: int = 5) -> DataFrame:
    """Add ``fold`` as an integer key modulo ``folds``. Needs no shuffle and is stable as rows are added."""
    return df.withColumn("fold", pmod(col(key), lit(folds)).cast("int"))


def assign_holdout(
    df: DataFrame,
    key: str,
    share: float = 0.2,
    seed: int = 42,
    stratify_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``held_out``, true for exactly the fraction ``share`` of rows, rounded up.

    With ``stratify_by``, the fraction also applies within each class, rounded up or down.
    """
    _validate_holdout_fraction(share)
    numerator, denominator = (
        Fraction(share).limit_denominator(1_000_000).as_integer_ratio()
    )
    # Hold out a row whenever the cumulative quota, position * share, crosses an integer.
    is_held_out = pmod(-F.col("_position") * numerator, lit(denominator)) < numerator
    return (
        _with_random_position(df, key, seed, stratify_by)
        .withColumn("held_out", is_held_out)
        .drop("_position")
    )


def assign_holdout_by_hash(
    df: DataFrame, key: str, share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Flag about ``share`` of the rows as ``held_out``. Needs no shuffle and is stable as rows are added."""
    _validate_holdout_fraction(share)
    return df.withColumn(
        "held_out", shiftrightunsigned(_seeded_hash(key, seed), 11) < share * 2**53
    )


def _validate_holdout_fraction(share: float) -> None:
    if not 0 < share < 1:
        raise ValueError(
            f"the held-out share must lie strictly between 0 and 1, got {share}"
        )


def class_counts(df: DataFrame, label: str) -> dict:
    """Return the row count per class, ignoring null labels."""
    counts_df = df.filter(col(label).isNotNull()).groupBy(col(label)).count()
    return dict(sorted(collect_bounded(counts_df, MAX_CLASSES, f"classes of {label}")))


def class_weight_column(label: str, counts: dict, scheme: str) -> Column:
    """Return a column with each row's class weight from :func:`compute_class_weights`."""
    weights = compute_class_weights(counts, scheme)
    return coalesce(
        *(when(col(label) == value, weight) for value, weight in weights.items()),
        lit(1.0),
    )


def compute_class_weights(counts: dict, scheme: str) -> dict:
    """Compute weights that offset class imbalance from :func:`class_counts`. Omitted classes have weight 1.

    'positive' weights class 1 by the negative-to-positive ratio; 'balanced' divides the majority class
    count by each class's count; 'sqrt_balanced' takes the square root of that; 'none' weights all equally.
    """
    if scheme not in CLASS_WEIGHTINGS:
        raise ValueError(
            f"class weighting must be one of {CLASS_WEIGHTINGS}, got {scheme!r}"
        )
    weights = {}
    if scheme == "positive" and 1 in counts:
        weights = {1: counts.get(0, 0) / counts[1]}
    elif scheme.endswith("balanced"):
        scale_fn = math.sqrt if scheme == "sqrt_balanced" else float
        weights = {
            value: scale_fn(max(counts.values()) / count)
            for value, count in counts.items()
        }
    return weights
