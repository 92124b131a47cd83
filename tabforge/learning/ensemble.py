"""Weighted-average model ensembles."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from tabforge.functions.columns import quoted
from tabforge.learning.boosting import BoostedClassifier, BoostedRegressor
from tabforge.learning.packed import Rows, as_dataframe
from tabforge.runtime import jobs_at_once, map_concurrently
from tabforge.stages import Learner, Stage


@dataclass(eq=False)
class AveragingModel(Stage):
    """Adds a ``predictions`` array with each model's prediction, and their weighted mean as ``prediction``.

    The models are applied sequentially in a single pass over the data, without a shuffle.
    """

    models: list[Transformer]
    weights: list[float] | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pred_cols = [f"_{self.uid}_{i}" for i in range(len(self.models))]
        input_cols = [quoted(name) for name in dataset.columns]
        for i, model in enumerate(self.models):
            dataset = model.transform(dataset).selectExpr(
                *input_cols, *pred_cols[:i], f"prediction AS {pred_cols[i]}"
            )
        weights = [float(weight) for weight in self.weights or [1] * len(pred_cols)]
        sum_expr = " + ".join(
            f"{weight!r}D * {name}"
            for weight, name in zip(weights, pred_cols, strict=True)
        )
        mean_expr = f"({sum_expr}) / {sum(weights)!r}D"
        return dataset.selectExpr(
            *input_cols,
            f"array({', '.join(pred_cols)}) AS predictions",
            f"{mean_expr} AS prediction",
        )


@dataclass(eq=False)
class Ensemble(Learner):
    """Fits its members concurrently. A member can be any estimator or pipeline that adds ``prediction``.

    If the input is already packed, boosted members share the packed rows.
    """

    members: list[Estimator]
    weights: list[float] | None = None

    def _fit(self, dataset: Rows) -> AveragingModel:
        if self.weights is not None and (
            len(self.weights) != len(self.members) or sum(self.weights) <= 0
        ):
            raise ValueError(
                "an ensemble needs one weight per member, with a positive sum"
            )
        df = as_dataframe(dataset)

        def fit_member(member: Estimator) -> Transformer:
            return member.fit(
                dataset
                if isinstance(member, BoostedRegressor | BoostedClassifier)
                else df
            )

        return AveragingModel(
            map_concurrently(
                df.sparkSession, fit_member, self.members, jobs_at_once(df)
            ),
            self.weights,
        )


def random_forest(
    trees: int = 100, depth: int = 10, seed: int = 42
) -> RandomForestRegressor:
    """Create a random forest regressor that uses bootstrap samples and considers a third of the features per split."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5, seed=seed
    )
