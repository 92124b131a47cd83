"""Categorical encoding and numeric scaling.

State is fitted once on the training data, so values are encoded consistently across DataFrames.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    array_repeat,
    avg,
    coalesce,
    concat,
    lit,
    raise_error,
    stddev_pop,
    transform,
    when,
)

from tabforge.functions.columns import col, number_sql
from tabforge.functions.derived import category_cross, map_category
from tabforge.functions.vectors import sparse_vector
from tabforge.operators.frames import (
    unpivot_numeric_columns,
    replace_columns,
    require_columns,
)
from tabforge.operators.vocabulary import Vocabulary
from tabforge.stages import Learner, Stage

UNSEEN_CODE = -1
MAX_INDICATOR_COLUMNS = 2_000


@dataclass(eq=False)
class CategoryCross(Stage):
    """Adds a feature cross of two categorical columns. No-op if either column is missing."""

    left: str
    right: str
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not {self.left, self.right} <= set(dataset.columns):
            return dataset
        return dataset.withColumn(self.output, category_cross(self.left, self.right))


@dataclass(eq=False)
class OrdinalMapper(Stage):
    """Ordinal-encodes each column using a fixed mapping. Unmapped values become null."""

    ranks: dict[str, dict[str, int]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: map_category(name, mapping) for name, mapping in self.ranks.items()}
        )


@dataclass(eq=False)
class CategoryEncoderModel(Stage):
    """Writes category codes to ``<column><suffix>``. Nulls are preserved and unseen values map to -1."""

    vocabulary: Vocabulary
    suffix: str = ""
    fail_on_unseen: bool = False

    def as_nominal(self) -> list[Column]:
        """Return the codes from ``transform`` as MLlib nominal features, with null as 0 and unseen as 1."""
        nominal_columns = []
        for source, size in self.vocabulary.sizes.items():
            name = f"{source}{self.suffix}"
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 2}}
            nominal_columns.append(
                coalesce(col(name) + 2.0, lit(0.0)).alias(name, metadata=metadata)
            )
        return nominal_columns

    def _transform(self, dataset: DataFrame) -> DataFrame:
        codes = {
            f"{name}{self.suffix}": self._code(name) for name in self.vocabulary.columns
        }
        return self.vocabulary.tidy(
            self.vocabulary.transform(dataset).withColumns(codes)
        )

    def _code(self, name: str) -> Column:
        unseen = lit(UNSEEN_CODE)
        if self.fail_on_unseen:
            unseen = raise_error(
                concat(lit(f"{name} holds a value unseen in training: "), col(name))
            )
        return when(
            col(name).isNotNull(), coalesce(self.vocabulary.code(name), unseen)
        ).cast("int")


@dataclass(eq=False)
class CategoryEncoder(Learner):
    """Assigns 0-based category codes per column, in sorted order or by first occurrence in key order."""

    columns: list[str]
    first_seen_by: str | None = None
    suffix: str = ""
    fail_on_unseen: bool = False

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        vocabulary = Vocabulary.fit(dataset, self.columns, self.first_seen_by)
        return CategoryEncoderModel(vocabulary, self.suffix, self.fail_on_unseen)


@dataclass(eq=False)
class IndicatorEncoderModel(Stage):
    """A fitted one-hot encoder with features ordered by input column, then by sorted value.

    ``transform`` adds a sparse representation, ``hot_places`` and ``hot_names``, whose size is independent of
    the feature count. Null and unseen values are omitted. Use the ``as_*`` methods to expand it.
    """

    vocabulary: Vocabulary

    @property
    def count(self) -> int:
        """The total number of one-hot features."""
        return sum(self.vocabulary.sizes.values())

    def names(self) -> DataFrame:
        """Return each feature's index (``place``), ``feature_name`` (``<column>_<value>``) and ``source_column``."""
        offset = map_category("column_name", self._starts())
        return self.vocabulary.table.select(
            (offset + F.col("code")).cast("int").alias("place"),
            category_cross("column_name", "category").alias("feature_name"),
            F.col("column_name").alias("source_column"),
        )

    def as_array(self) -> Column:
        """Return the indicators from ``transform`` as a dense 0/1 array."""
        zeros = array_repeat(lit(0), self.count)
        return transform(
            zeros, lambda _, index: array_contains("hot_places", index).cast("int")
        )

    def as_vector(self) -> Column:
        """Return the indicators from ``transform`` as a sparse MLlib vector."""
        ones = array_repeat(lit(1.0), F.size("hot_places"))
        return sparse_vector(self.count, F.col("hot_places"), ones)

    def as_columns(self) -> list[Column]:
        """Return the indicators from ``transform`` as named 0/1 columns, raising if there are too many."""
        if self.count > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{self.count} indicators are too many for columns; use a vector"
            )
        return [
            array_contains("hot_places", row.place).cast("int").alias(row.feature_name)
            for row in sorted(self.names().collect())
        ]

    def _starts(self) -> dict[str, int]:
        sizes = self.vocabulary.sizes
        return dict(zip(sizes, accumulate(sizes.values(), initial=0)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indices, names = [lit(-1)], []
        for column, offset in self._starts().items():
            code = self.vocabulary.code(column)
            indices.append(coalesce((code + offset).cast("int"), lit(-1)))
            names.append(when(code.isNotNull(), category_cross(lit(column), column)))
        # Avoid array_compact for the indices: it is interpreted per row and disables codegen wherever they are read.
        one_hot = {
            "hot_places": array_remove(array(*indices), -1),
            "hot_names": array_compact(array(*names)),
        }
        return self.vocabulary.tidy(
            self.vocabulary.transform(dataset).withColumns(one_hot)
        )


@dataclass(eq=False)
class IndicatorEncoder(Learner):
    """Fits a one-hot encoder with one indicator per value, without dropping a reference category."""

    columns: list[str]

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        return IndicatorEncoderModel(Vocabulary.fit(dataset, self.columns))


@dataclass(eq=False)
class StandardizerModel(Stage):
    """Replaces values with their z-score, ``(x - mean) / stddev``, or 0 for zero-variance columns."""

    means: dict[str, float]
    deviations: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.means)
        return replace_columns(
            dataset, {name: self._score_sql(name) for name in self.means}
        )

    def _score_sql(self, name: str) -> str:
        if self.deviations[name] == 0:
            return f"IF({number_sql(name)} IS NULL, NULL, 0D)"
        return (
            f"({number_sql(name)} - {self.means[name]!r}D) / {self.deviations[name]!r}D"
        )


@dataclass(eq=False)
class Standardizer(Learner):
    """Fits means and population standard deviations. MLlib's scaler uses sample standard deviations instead."""

    columns: list[str]

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        means = dict.fromkeys(self.columns, 0.0)
        stddevs = dict.fromkeys(self.columns, 0.0)
        stddev_expr = when(F.min("value") < F.max("value"), stddev_pop("value"))
        stats = (
            unpivot_numeric_columns(dataset, self.columns)
            .groupBy("column_name")
            .agg(avg("value"), stddev_expr)
        )
        for name, mean, stddev in stats.collect():
            means[name], stddevs[name] = mean or 0.0, stddev or 0.0
        return StandardizerModel(means, stddevs)
