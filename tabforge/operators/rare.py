"""Handle categories that are too rare to learn from by masking the value or dropping the row."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, get, lit, size, when

from tabforge.functions.columns import col
from tabforge.operators.vocabulary import Vocabulary
from tabforge.stages import Learner, Stage

DEFAULT_MIN_COUNT = 100


@dataclass(eq=False)
class RareValueMaskerModel(Stage):
    """Nulls out values that were rare or unseen in training, optionally counting them per row."""

    frequent: Vocabulary
    count_column: str | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        in_vocabulary = {
            name: self.frequent.code(name).isNotNull() for name in self.frequent.columns
        }
        output_cols = {
            name: when(is_known, col(name)) for name, is_known in in_vocabulary.items()
        }
        if self.count_column:
            masked_flags = (
                (col(name).isNotNull() & ~is_known).cast("int")
                for name, is_known in in_vocabulary.items()
            )
            output_cols[self.count_column] = sum(masked_flags, lit(0))
        return self.frequent.tidy(
            self.frequent.transform(dataset).withColumns(output_cols)
        )


@dataclass(eq=False)
class RareValueMasker(Learner):
    """Fits a model that masks values occurring fewer than ``min_count`` times in training."""

    columns: list[str]
    min_count: int = DEFAULT_MIN_COUNT
    count_column: str | None = None

    def _fit(self, dataset: DataFrame) -> RareValueMaskerModel:
        return RareValueMaskerModel(
            Vocabulary.fit(dataset, self.columns, min_count=self.min_count),
            self.count_column,
        )


@dataclass(eq=False)
class RareRowFilterModel(Stage):
    """Keeps rows whose categorical values are all non-null and were frequent in training."""

    frequent: Vocabulary

    def verdicts(self, dataset: DataFrame) -> DataFrame:
        """Return all rows annotated with ``kept``, ``failing_cells`` and ``first_failing_column``."""
        failure_exprs = (
            when(self.frequent.code(name).isNull(), name)
            for name in self.frequent.columns
        )
        failing_columns = array_compact(array(*failure_exprs))
        diagnostic_cols = {
            "kept": size(failing_columns) == 0,
            "failing_cells": size(failing_columns),
            "first_failing_column": get(failing_columns, 0),
        }
        return self.frequent.tidy(
            self.frequent.transform(dataset).withColumns(diagnostic_cols)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        all_known = reduce(
            and_,
            (self.frequent.code(name).isNotNull() for name in self.frequent.columns),
        )
        return self.frequent.tidy(self.frequent.transform(dataset).filter(all_known))


@dataclass(eq=False)
class RareRowRemover(Learner):
    """Fits a filter that drops rows with rare values. Frequencies are computed once, before filtering."""

    columns: list[str]
    min_count: int = DEFAULT_MIN_COUNT

    def _fit(self, dataset: DataFrame) -> RareRowFilterModel:
        return RareRowFilterModel(
            Vocabulary.fit(dataset, self.columns, min_count=self.min_count)
        )
