"""Encode DataFrame columns as a feature vector for tree models."""

import math
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, greatest, lit, when

from tabforge.functions.columns import col
from tabforge.operators.frames import require_columns, string_columns
from tabforge.operators.impute import MedianImputer, fill_null_sql
from tabforge.operators.vocabulary import Vocabulary
from tabforge.runtime import run_concurrently, materialize
from tabforge.stages import Learner, Stage

# Each tree level runs as one Spark job, so a task needs _MIN_TASK_ROWS rows to amortize its startup cost.
# Once there are _SMALL_TABLE_PARTITIONS partitions, they grow in size instead, up to _MAX_TASK_ROWS.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 40_000, 1_000_000
_SMALL_TABLE_PARTITIONS = 64

DEFAULT_BINS = 64

# Reserved codes in a categorical column's first vector element: null, unseen and infrequent values.
_NULL, _UNSEEN, _IN_TAIL = range(3)
_RESERVED_CODES = 3


@dataclass(eq=False)
class FeatureEncoderModel(Stage):
    """Adds a ``features`` vector, preserving all rows and input columns. Supports streaming DataFrames.

    A numeric column maps to one vector element, with missing values imputed from the training median.
    A categorical column is nominal: each training value gets a distinct encoding, with one more for
    null and one for unseen values. Trees allow only ``bins`` bins per element, so the first element
    encodes the most frequent values, and additional elements encode the frequency rank of the
    remaining values as base-``bins`` digits.
    """

    columns: list[str]
    medians: dict[str, float]
    vocabulary: Vocabulary | None = None
    bins: int = DEFAULT_BINS

    @property
    def inputs(self) -> list[str]:
        """The source column name for each element of the feature vector."""
        return [name for name in self.columns for _ in self._arities(name) or [None]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns, "the data to score")
        exprs, code_columns = [], {}
        for name in self.columns:
            if name in self.medians:
                exprs.append(fill_null_sql(name, self.medians[name]))
            for code in self._codes(name):
                exprs.append(f"_input_{len(exprs)}")
                code_columns[exprs[-1]] = code.cast("double")
        vector = array_to_vector(expr(f"array({', '.join(exprs)})")).alias(
            "features", metadata=self._metadata()
        )
        if self.vocabulary is None:
            return dataset.select("*", vector)
        encoded_df = self.vocabulary.transform(dataset).withColumns(code_columns)
        return self.vocabulary.tidy(encoded_df.select("*", vector).drop(*code_columns))

    def _arities(self, name: str) -> list[int]:
        """Return the cardinality of each nominal vector element of a column, or an empty list if it is numeric."""
        if name in self.medians:
            return []
        num_codes = self.vocabulary.sizes[name] + _RESERVED_CODES
        arities = [min(num_codes, self.bins)]
        max_tail_rank = num_codes - self.bins
        while max_tail_rank > 0:
            arities.append(min(max_tail_rank + 1, self.bins))
            max_tail_rank //= self.bins
        return arities

    def _codes(self, name: str) -> list[Column]:
        if name in self.medians:
            return []
        code = self.vocabulary.code(name) + _RESERVED_CODES
        head_code = (
            when(code < self.bins, code)
            .when(code >= self.bins, _IN_TAIL)
            .when(col(name).isNull(), _NULL)
        )
        tail_rank = greatest(code - self.bins + 1, lit(0))
        digits = (
            floor(tail_rank / self.bins**power) % self.bins
            for power in range(len(self._arities(name)) - 1)
        )
        return [head_code.otherwise(_UNSEEN), *digits]

    def _metadata(self) -> dict:
        attrs_by_type: dict[str, list[dict]] = {}
        elements = [
            (name, *element)
            for name in self.columns
            for element in enumerate(self._arities(name) or [0])
        ]
        for index, (name, sub_index, arity) in enumerate(elements):
            attribute = {
                "idx": index,
                "name": f"{name}[{sub_index}]" if sub_index else name,
            }
            attr_type, extra_fields = (
                ("nominal", {"num_vals": arity}) if arity else ("numeric", {})
            )
            attrs_by_type.setdefault(attr_type, []).append(attribute | extra_fields)
        return {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(elements)}}


@dataclass(eq=False)
class FeatureEncoder(Learner):
    """Fits a :class:`FeatureEncoderModel` for trees with at most ``max_bins`` bins.

    String columns and those listed in ``categorical`` are treated as categorical.
    """

    columns: list[str]
    categorical: list[str] = field(default_factory=list)
    max_bins: int = DEFAULT_BINS

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        require_columns(dataset, self.columns)
        categorical_columns = [
            name
            for name in self.columns
            if name in {*string_columns(dataset), *self.categorical}
        ]
        imputer_model, vocabulary, row_count = run_concurrently(
            dataset.sparkSession,
            lambda: MedianImputer(
                [name for name in self.columns if name not in categorical_columns]
            ).fit(dataset),
            lambda: (
                Vocabulary.by_frequency(dataset, categorical_columns)
                if categorical_columns
                else None
            ),
            dataset.count,
        )
        # MLlib caps the number of bins at the row count, and a fold may contain only half of the rows.
        bins = max(_RESERVED_CODES, min(self.max_bins, row_count // 2))
        return FeatureEncoderModel(
            list(self.columns), imputer_model.values, vocabulary, bins
        )


def materialize_training_table(
    df: DataFrame, key: str, count: int | None = None
) -> DataFrame:
    """Materialize ``df`` for iterative training, deterministically partitioned and sorted by ``key``.

    MLlib samples by row position, so a fixed layout makes models independent of input order and
    cluster configuration. Pass the row ``count``, if known, to avoid an extra scan.
    """
    count = df.count() if count is None else count
    if count == 0:
        raise ValueError("there are no rows to learn from")
    partitions = max(
        min(math.ceil(count / _MIN_TASK_ROWS), _SMALL_TABLE_PARTITIONS),
        math.ceil(count / _MAX_TASK_ROWS),
    )
    return materialize(
        df.repartition(partitions, col(key)).sortWithinPartitions(col(key))
    )
