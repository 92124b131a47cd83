"""Explainability for boosted trees: split-count feature importance and per-row SHAP values."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    desc,
    expr,
    inline,
    lit,
    posexplode_outer,
    row_number,
    struct,
    zip_with,
)

from tabforge.functions.columns import col, constant
from tabforge.functions.vectors import vector_entries
from tabforge.learning import tree_shapley
from tabforge.learning.boosting import BoostedTrees
from tabforge.learning.trees import Forest
from tabforge.operators.frames import numeric_columns
from tabforge.operators.ranking import top_n_rows
from tabforge.runtime import (
    map_concurrently,
    materialize,
    register_pickle_by_value,
    create_small_df,
)

register_pickle_by_value(tree_shapley)


def split_importance(
    spark: SparkSession, models: Sequence[BoostedTrees], inputs: Sequence[str]
) -> DataFrame:
    """Rank features by their mean split count across the models, breaking ties by name.

    ``inputs`` gives the source feature name for each element of the feature vector.
    """
    index_counts = map_concurrently(spark, BoostedTrees.split_counts, models)
    counts = [
        Counter(inputs[index] for index in count.elements()) for count in index_counts
    ]
    splits = {name: [count[name] for count in counts] for name in inputs}
    totals = [count.total() for count in counts]
    ranked = sorted(splits, key=lambda name: (-sum(splits[name]), name))
    return create_small_df(
        spark,
        [
            (name, splits[name], totals, sum(splits[name]) / len(models), rank)
            for rank, name in enumerate(ranked, 1)
        ],
        "feature string, fold_splits array<bigint>, model_splits array<bigint>, mean_splits double, place int",
    )


@dataclass(frozen=True)
class Explainer:
    """Decomposes a model's margin into ``base_value`` plus one SHAP contribution per feature.

    ``inputs`` gives the source feature name for each element of the feature vector. A feature that
    spans several elements gets the sum of their contributions, and one with no elements gets 0.
    Features outside a coalition are marginalized using the training weights stored in the trees, so
    a loaded model needs no background data. Values are computed on the executors. SHAP values are
    additive across trees, so a model that exceeds the broadcast limit is explained chunk by chunk.
    """

    model: BoostedTrees
    inputs: list[str]
    features: list[str]

    @classmethod
    def of(
        cls,
        model: BoostedTrees,
        inputs: Sequence[str],
        features: Sequence[str] | None = None,
    ) -> "Explainer":
        """Create an explainer for ``features`` in the given order, defaulting to the distinct names in ``inputs``."""
        return cls(model, list(inputs), list(features or dict.fromkeys(inputs)))

    @property
    def base_value(self) -> float:
        """The expected margin when no feature values are known."""
        return sum(
            tree_shapley.expected_value(chunk.forest.value)
            for chunk in self.model.parts
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the ``margin``, ``base_value`` and ``contributions`` (array) columns, unless already present.

        Materialize the result to reuse one computation across the methods below.
        """
        if "contributions" in df.columns:
            return df
        first, *remaining = (self._values(chunk.forest) for chunk in self.model.parts)
        df = self.model.with_margin(df).withColumns(
            {"base_value": lit(self.base_value), "contributions": first}
        )
        for chunk_values in remaining:
            chunk_df = materialize(df).withColumn("_more", chunk_values)
            df = chunk_df.withColumn(
                "contributions", zip_with("contributions", "_more", lambda a, b: a + b)
            )
            df = df.drop("_more")
        return df

    def contributions(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one row per input row and ``feature``, with ``contribution``, ``base_value`` and ``margin``."""
        exploded_df = self.explain(df).select(
            "*", posexplode_outer("contributions").alias("_index", "contribution")
        )
        feature = constant(self.features, "array<string>")[F.col("_index")].alias(
            "feature"
        )
        return exploded_df.select(
            *map(col, keep_columns), feature, "contribution", "base_value", "margin"
        )

    def ranked_contributions(self, df: DataFrame, key: str) -> DataFrame:
        """Return :meth:`contributions` with each row's features ranked by descending absolute contribution."""
        window = Window.partitionBy(col(key)).orderBy(
            F.abs("contribution").desc(), "feature"
        )
        return self.contributions(df, [key]).withColumn(
            "place", row_number().over(window)
        )

    def importance(self, df: DataFrame) -> DataFrame:
        """Rank features by their mean absolute contribution over all rows."""
        aggregates = (
            struct(
                lit(name).alias("feature"),
                F.count("*").alias("n"),
                expr(f"avg(abs(contributions[{index}])) AS mean_abs_contribution"),
                expr(f"avg(contributions[{index}]) AS mean_contribution"),
            )
            for index, name in enumerate(self.features)
        )
        means_df = (
            self.explain(df)
            .agg(array(*aggregates).alias("means"))
            .select(inline("means"))
            .filter("n > 0")
        )
        return top_n_rows(
            means_df,
            [desc("mean_abs_contribution"), F.col("feature")],
            len(self.features),
        )

    def dependence(
        self, df: DataFrame, key: str, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Return each row's raw value and contribution for ``features``, by default the two most important."""
        if features is None:
            top_df = self.importance(df).filter("place <= 2").select("place", "feature")
            features = [name for _, name in sorted(top_df.collect())]
        numeric_names = set(numeric_columns(df))
        columns = [col(key)]
        for position, name in enumerate(features, 1):
            value, text = (
                (col(name), lit(None))
                if name in numeric_names
                else (lit(None), col(name))
            )
            columns += [
                lit(name).alias(f"feature_{position}"),
                value.cast("double").alias(f"number_{position}"),
                text.cast("string").alias(f"text_{position}"),
                F.col("contributions")[self.features.index(name)].alias(
                    f"contribution_{position}"
                ),
            ]
        return self.explain(df).select(*columns)

    def _values(self, forest: Broadcast[Forest]) -> Column:
        width = len(self.features)
        feature_indices = [self.features.index(name) for name in self.inputs]

        @arrow_udf("array<double>")
        def shapley_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matrices = (
                vectors.flatten().to_numpy().reshape(-1, len(feature_indices))
                for vectors in batches
            )
            for matrix in tree_shapley.coalesce_batches(matrices):
                values = np.zeros((width, len(matrix)))
                for feature, input_values in zip(
                    feature_indices, tree_shapley.contributions(forest.value, matrix).T
                ):
                    values[feature] += input_values
                yield pa.ListArray.from_arrays(
                    np.arange(len(matrix) + 1, dtype=np.int32) * width, values.T.ravel()
                )

        return shapley_values(vector_entries("features"))
