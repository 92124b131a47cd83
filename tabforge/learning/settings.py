"""Boosted tree hyperparameters, with JSON persistence for reuse across runs."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

from pyspark.sql import SparkSession

from tabforge.operators.split import CLASS_WEIGHTINGS
from tabforge.sources.files import read_json, write_json

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Boosting:
    """Settings for training and cross-validating boosted trees.

    ``subsample`` is the fraction of rows per tree and ``feature_share`` the fraction of features per split.
    If ``patience`` is set, training with validation stops after that many rounds without improvement. MLlib has
    no leaf regularization or leaf-wise growth, so those settings are omitted rather than silently ignored.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    depth: int = 6
    subsample: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 10
    min_gain: float = 0.0
    max_bins: int = 64
    class_weighting: str = "none"
    patience: int | None = None
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, bool) or not isinstance(
                value, int | float if field.type is float else field.type
            ):
                raise ValueError(f"{field.name} cannot be {value!r}")
        range_checks = {
            "rounds": self.rounds >= 1,
            "learning_rate": 0 < self.learning_rate <= 1,
            "depth": 0 <= self.depth <= 30,
            "subsample": 0 < self.subsample <= 1,
            "feature_share": 0 < self.feature_share <= 1,
            "min_leaf_rows": self.min_leaf_rows >= 1,
            "min_gain": self.min_gain >= 0,
            "max_bins": self.max_bins >= 2,
            "class_weighting": self.class_weighting in CLASS_WEIGHTINGS,
            "patience": self.patience is None or self.patience >= 1,
            "folds": self.folds >= 2,
        }
        for name, is_valid in range_checks.items():
            if not is_valid:
                raise ValueError(f"{name} cannot be {getattr(self, name)!r}")

    def merged(self, overrides: Mapping[str, Any]) -> "Boosting":
        """Return a copy with ``overrides`` applied. Unknown keys are logged and ignored."""
        field_names = {field.name for field in fields(self)}
        if unknown_keys := sorted(overrides.keys() - field_names):
            logger.warning("ignoring unknown settings: %s", ", ".join(unknown_keys))
        return replace(
            self,
            **{name: value for name, value in overrides.items() if name in field_names},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all settings, both tuned and fixed, to a JSON file."""
        write_json(spark, path, asdict(self))

    def load(self, spark: SparkSession, path: str) -> "Boosting":
        """Return a copy with overrides from a JSON file, which must exist and be valid."""
        overrides = read_json(spark, path)
        if not isinstance(overrides, dict):
            raise ValueError(f"{path} does not hold a JSON object")
        return self.merged(overrides)

    def try_load(self, spark: SparkSession, path: str) -> "Boosting | None":
        """Like :meth:`load`, but return None if the file is missing or invalid. An invalid file logs a warning."""
        try:
            return self.load(spark, path)
        except FileNotFoundError:
            logger.info("no saved settings at %s", path)
        except ValueError as error:
            logger.warning(
                "cannot read the settings in %s (%s); going on without them",
                path,
                error,
            )
        return None
