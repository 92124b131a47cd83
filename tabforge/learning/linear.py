"""Least-squares baselines computed from co-moments.

Spark aggregates the rows to means and covariances, and the small system of normal equations is
solved on the driver. A single aggregation therefore fits all folds or all candidate feature sets,
whereas ``LinearRegression`` would scan the table for each of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit

from tabforge.functions.columns import col, constant, number, number_sql
from tabforge.learning.validation import FoldModels
from tabforge.operators.frames import require_columns
from tabforge.operators.impute import MedianImputer, fill_null_sql
from tabforge.operators.quantiles import explode_training_folds
from tabforge.stages import Learner, Stage

# Standardised features are treated as collinear if a linear combination of them has less variance than this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares over a set of rows. The label is the last variable."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of rows."""
        n = self.n + other.n
        w_self = self.n / n
        w_other = other.n / n
        delta = other.mean - self.mean
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + w_other * delta, covariance, low, high)

    def solve(self, require_unique: bool = True) -> tuple[float, np.ndarray]:
        """Return the least-squares intercept and slopes.

        Constant or collinear features make the system rank-deficient. The model then predicts the mean label or,
        if ``require_unique`` is false, uses the minimum-norm solution, which has the same fitted values as any other.
        """
        non_constant = (self.low < self.high)[:-1]
        slopes = np.zeros(len(non_constant))
        stddev = np.sqrt(np.diag(self.covariance)[:-1][non_constant])
        correlation = self.covariance[:-1, :-1][
            np.ix_(non_constant, non_constant)
        ] / np.outer(stddev, stddev)
        solution, _, rank, _ = np.linalg.lstsq(
            correlation,
            self.covariance[-1, :-1][non_constant] / stddev,
            _COLLINEARITY_TOLERANCE,
        )
        if rank == len(slopes) or not require_unique:
            slopes[non_constant] = solution / stddev
        return float(self.mean[-1] - slopes @ self.mean[:-1]), slopes

    def rmse(self, intercept: float, slopes: np.ndarray) -> float:
        """Return the root mean squared error of a linear model on these rows."""
        residual = np.append(-slopes, 1.0)
        return math.sqrt(
            max(residual @ self.covariance @ residual, 0)
            + (residual @ self.mean - intercept) ** 2
        )


def _compute_group_moments(
    df: DataFrame, keys: Sequence[str], width: int
) -> dict[tuple, Moments]:
    """Compute the moments of the ``variables`` array per group, skipping rows where any element is null."""
    variables = [f"variables[{i}]" for i in range(width)]
    upper_indices = np.triu_indices(width)

    def agg_array_sql(function: str) -> str:
        return f"array({', '.join(f'{function}({v})' for v in variables)})"

    covar_sql = ", ".join(
        f"covar_pop({variables[i]}, {variables[j]})" for i, j in zip(*upper_indices)
    )
    aggregates = (
        "count(*)",
        agg_array_sql("avg"),
        f"array({covar_sql})",
        agg_array_sql("min"),
        agg_array_sql("max"),
    )
    complete_df = df.filter(" AND ".join(f"{v} IS NOT NULL" for v in variables))
    moments = {}
    for *key, n, mean, upper_triangle, low, high in (
        complete_df.groupBy(*keys).agg(*map(expr, aggregates)).collect()
    ):
        covariance = np.zeros((width, width))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle
        moments[tuple(key)] = Moments(
            n, np.array(mean), covariance, np.array(low), np.array(high)
        )
    return moments


@dataclass(eq=False)
class LinearModel(Stage):
    """Adds a ``prediction`` column from median-imputed features. It is null if the training set was empty."""

    medians: dict[str, float]
    intercept: float | None
    slopes: list[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.medians, "the data to score")
        terms = (
            slope * expr(fill_null_sql(*fill))
            for slope, fill in zip(self.slopes, self.medians.items())
        )
        return dataset.withColumn(
            "prediction", sum(terms, lit(self.intercept).cast("double"))
        )


@dataclass(eq=False)
class LinearBaseline(Learner):
    """Median imputation followed by ordinary least squares with an intercept, fitted on labelled rows.

    See :meth:`Moments.solve` for ``require_unique``.
    """

    features: list[str]
    label: str = "label"
    require_unique: bool = True

    def _fit(self, dataset: DataFrame) -> LinearModel:
        labelled_df = dataset.filter(col(self.label).isNotNull())
        medians = MedianImputer(self.features).fit(labelled_df).values
        return self._solve(labelled_df.withColumn("_model", lit(0)), [medians])[0]

    def fit_folds(self, dataset: DataFrame, folds: int) -> FoldModels:
        """Fit one model per ``fold``, computing its medians and coefficients from the other folds only."""
        labelled_df = dataset.filter(col(self.label).isNotNull())
        medians = [
            imputer.values
            for imputer in MedianImputer(self.features).fit_without_each_fold(
                labelled_df, folds
            )
        ]
        return FoldModels(
            self._solve(
                labelled_df.withColumn("_model", explode_training_folds("fold", folds)),
                medians,
            )
        )

    def _solve(
        self, df: DataFrame, medians: list[dict[str, float]]
    ) -> list[LinearModel]:
        imputed_columns = (
            coalesce(
                number(name),
                constant([m[name] for m in medians], "array<double>")[F.col("_model")],
            )
            for name in self.features
        )
        variables_df = df.select(
            "_model", array(*imputed_columns, number(self.label)).alias("variables")
        )
        moments_by_model = _compute_group_moments(
            variables_df, ["_model"], len(self.features) + 1
        )
        models = [LinearModel(model_medians, None, []) for model_medians in medians]
        for (index,), moments in moments_by_model.items():
            intercept, slopes = moments.solve(self.require_unique)
            models[index] = LinearModel(medians[index], intercept, slopes.tolist())
        return models


def compute_fold_moments(
    df: DataFrame, feature_sets: Sequence[Sequence[str]], label: str
) -> list[dict[int, Moments]]:
    """Compute per-``fold`` moments for each feature set over its complete rows. All sets must be the same size."""
    arrays_sql = ", ".join(
        f"array({', '.join(map(number_sql, [*names, label]))})"
        for names in feature_sets
    )
    variables_df = df.selectExpr(
        "fold", f"posexplode(array({arrays_sql})) AS (candidate, variables)"
    )
    fold_moments: list[dict[int, Moments]] = [{} for _ in feature_sets]
    for (candidate, fold), moments in _compute_group_moments(
        variables_df, ["candidate", "fold"], len(feature_sets[0]) + 1
    ).items():
        fold_moments[candidate][fold] = moments
    return fold_moments


def validation_rmse(by_fold: dict[int, Moments], fold: int) -> float | None:
    """Return the held-out RMSE on ``fold`` of a least-squares fit to the other folds; None if either set is empty."""
    training = [moments for k, moments in sorted(by_fold.items()) if k != fold]
    return (
        by_fold[fold].rmse(*reduce(Moments.merged, training).solve())
        if training and fold in by_fold
        else None
    )
