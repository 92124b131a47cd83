"""Aggregate time series into one feature row per entity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    collect_list,
    lit,
    sort_array,
    struct,
)

from tabforge.functions.columns import col, quoted
from tabforge.functions.derived import map_category
from tabforge.operators.encode import Standardizer
from tabforge.operators.impute import MedianImputer
from tabforge.operators.summaries import STATISTICS, describe_groups
from tabforge.runtime import materialize
from tabforge.stages import Learner, Stage


def series_feature_names(channels: Sequence[str]) -> list[str]:
    """Return the feature names of :func:`extract_series_features`, ordered by statistic, then channel."""
    return [
        f"{channel}_{statistic}" for statistic in STATISTICS for channel in channels
    ]


def extract_series_features(
    series_df: DataFrame, key: str, channels: Sequence[str]
) -> DataFrame:
    """Return one row per entity with eight exact statistics per channel. NaN is treated as missing."""
    channel_index = map_category(
        "column_name", {name: i for i, name in enumerate(channels)}
    )
    channel_stats = struct(
        channel_index.alias("place"), array(*STATISTICS).alias("figures")
    )
    entity_stats_df = (
        describe_groups(series_df, channels, [key])
        .groupBy(col(key))
        .agg(sort_array(collect_list(channel_stats))["figures"].alias("_channels"))
    )
    feature_exprs = (
        f"_channels[{c}][{s}]"
        for s in range(len(STATISTICS))
        for c in range(len(channels))
    )
    names = series_feature_names(channels)
    return entity_stats_df.selectExpr(
        quoted(key),
        *(f"{expr} AS {quoted(name)}" for expr, name in zip(feature_exprs, names)),
    )


def _assemble_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_scaled", array_to_vector(F.expr(f"array({', '.join(map(quoted, columns))})"))
    )


@dataclass(eq=False)
class PCAReducerModel(Stage):
    """Replaces the input columns with ``component_1`` to ``component_<count>``, by decreasing variance."""

    columns: list[str]
    count: int
    scaling: PipelineModel
    projection: PCAModel | None

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [f"component_{number}" for number in range(1, self.count + 1)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.projection is None:
            projected_df = dataset.withColumn(
                "_components", array_repeat(lit(0.0), self.count)
            )
        else:
            projected_df = self.projection.transform(
                _assemble_vector(self.scaling.transform(dataset), self.columns)
            )
            projected_df = projected_df.withColumn(
                "_components", vector_to_array(F.col("_components"))
            )
        passthrough_cols = [
            quoted(name) for name in dataset.columns if name not in self.columns
        ]
        return projected_df.selectExpr(
            *passthrough_cols,
            *(f"_components[{i}] AS {name}" for i, name in enumerate(self.names)),
        )


@dataclass(eq=False)
class PCAReducer(Learner):
    """Fits PCA on median-imputed, standardised columns.

    The components are the encoding an optimal linear autoencoder would learn (Baldi and Hornik, 1989),
    at the cost of one covariance aggregation. With fewer than two rows there is no variance, so the
    model outputs zeros.
    """

    columns: list[str]
    count: int

    def _fit(self, dataset: DataFrame) -> PCAReducerModel:
        if not 1 <= self.count <= len(self.columns):
            raise ValueError(
                f"cannot take {self.count} components from {len(self.columns)} columns"
            )
        scaling_model = Pipeline(
            stages=[MedianImputer(self.columns), Standardizer(self.columns)]
        ).fit(dataset)
        pca_model = None
        if dataset.count() > 1:
            scaled_df = materialize(
                _assemble_vector(scaling_model.transform(dataset), self.columns).select(
                    "_scaled"
                )
            )
            pca_model = PCA(
                k=self.count, inputCol="_scaled", outputCol="_components"
            ).fit(scaled_df)
        return PCAReducerModel(list(self.columns), self.count, scaling_model, pca_model)
