"""Missing value imputation with constants, rules, medians and modes. See ``neighbours`` for KNN imputation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from tabforge.functions.columns import col, number_sql
from tabforge.operators.frames import replace_columns
from tabforge.operators.profile import category_counts
from tabforge.operators.quantiles import medians, out_of_fold_medians
from tabforge.stages import Learner, Stage


@dataclass(eq=False)
class ConstantImputer(Stage):
    """Imputes each listed column with a constant, casting the column to double if the constant is numeric.

    Columns are skipped if their fill value is None or they are missing from the input.
    """

    values: dict[str, float | str | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = {
            name: value
            for name in dataset.columns
            if (value := self.values.get(name)) is not None
        }
        string_exprs = {
            name: coalesce(col(name), lit(v))
            for name, v in fills.items()
            if isinstance(v, str)
        }
        numeric_exprs = {
            name: fill_null_sql(name, v)
            for name, v in fills.items()
            if name not in string_exprs
        }
        return replace_columns(dataset, numeric_exprs).withColumns(string_exprs)


def fill_null_sql(name: str, value: float) -> str:
    """Return a SQL expression that fills a numeric column's missing values with a constant."""
    return f"coalesce({number_sql(name)}, double('{float(value)!r}'))"


@dataclass(eq=False)
class MedianImputer(Learner):
    """Fits exact, interpolated medians, using ``fallback`` for all-null columns."""

    columns: list[str]
    fallback: float | None = 0.0

    def _fit(self, dataset: DataFrame) -> ConstantImputer:
        return self._fill_with(medians(dataset, self.columns))

    def fit_without_each_fold(
        self, dataset: DataFrame, folds: int
    ) -> list[ConstantImputer]:
        """Return one imputer per value of the ``fold`` column, each fitted on the other folds."""
        return [
            self._fill_with(m)
            for m in out_of_fold_medians(dataset, self.columns, folds)
        ]

    def _fill_with(self, column_medians: dict[str, float | None]) -> ConstantImputer:
        return ConstantImputer(
            {
                name: self.fallback if m is None else m
                for name, m in column_medians.items()
            }
        )


@dataclass(eq=False)
class ModeImputer(Learner):
    """Fits the mode of each string column, breaking ties by the smallest value."""

    columns: list[str]

    def _fit(self, dataset: DataFrame) -> ConstantImputer:
        mode_expr = F.min(struct((-F.col("n")).alias("rank"), "category"))["category"]
        modes = (
            category_counts(dataset, self.columns).groupBy("column_name").agg(mode_expr)
        )
        return ConstantImputer(dict.fromkeys(self.columns) | dict(modes.collect()))


@dataclass(eq=False)
class SegmentImputer(Stage):
    """Imputes per-segment constants for columns that do not apply to that segment.

    ``rules`` maps a value of the ``segment`` column to a constant per column. Only nulls are
    filled by default; set ``overwrite`` to replace existing values as well.
    """

    segment: str
    rules: dict[str, dict[str, float | str]]
    overwrite: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs_by_column: dict[str, list[Column]] = {}
        for segment, rule in self.rules.items():
            for name, value in rule.items():
                exprs_by_column.setdefault(name, []).append(
                    when(col(self.segment) == segment, value)
                )
        return dataset.withColumns(
            {
                name: (
                    coalesce(*fill_exprs, col(name))
                    if self.overwrite
                    else coalesce(col(name), *fill_exprs)
                )
                for name, fill_exprs in exprs_by_column.items()
                if name in dataset.columns
            }
        )
