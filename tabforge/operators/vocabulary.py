"""Fitted vocabularies for categorical columns.

A vocabulary grows with the data, so it is kept as a DataFrame: indexed in parallel, saved as
Parquet and applied with a join. Only very low-cardinality columns skip the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_element_at

from tabforge.functions.columns import col, constant
from tabforge.limits import INLINE_VALUES
from tabforge.operators.frames import require_columns
from tabforge.operators.joins import lookup_join, estimate_row_bytes
from tabforge.operators.profile import category_counts
from tabforge.operators.ranking import add_row_numbers
from tabforge.runtime import materialize
from tabforge.stages import Stage


@dataclass(eq=False)
class Vocabulary(Stage):
    """Maps each known value of the fitted columns to a ``code`` and its training count ``n``.

    ``sizes`` and ``table_bytes`` hold each column's cardinality and estimated bytes in the table.
    ``short`` holds the values of low-cardinality columns in code order, for inline lookups.
    ``transform`` adds temporary columns that :meth:`code` references and :meth:`tidy` drops.
    """

    table: DataFrame
    sizes: dict[str, int]
    table_bytes: dict[str, int]
    short: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        first_seen_by: str | None = None,
        min_count: int = 1,
    ) -> "Vocabulary":
        """Assign zero-based codes to each column's values that occur at least ``min_count`` times.

        Values are sorted by code point or, if ``first_seen_by`` is set, by their minimum key in that column.
        """
        counts_df = category_counts(df, columns, key=first_seen_by).filter(
            F.col("n") >= min_count
        )
        return cls._numbered(
            counts_df, columns, ["first_id" if first_seen_by else "category"]
        )

    @classmethod
    def by_frequency(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Assign zero-based codes to each column's values by descending frequency, then by code point."""
        return cls._numbered(
            category_counts(df, columns), columns, [-F.col("n"), "category"]
        )

    @classmethod
    def _numbered(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        order_by: Sequence[str | Column],
    ) -> "Vocabulary":
        indexed_df = add_row_numbers(
            materialize(counts_df), order_by, "code", ["column_name"]
        )
        vocab_df = materialize(
            indexed_df.select("column_name", "category", "code", "n")
        )
        inline_values_sql = f"sort_array(collect_list(IF(code < {INLINE_VALUES.of(vocab_df)}, struct(code, category), NULL))).category"
        sizes = dict.fromkeys(columns, 0)
        table_bytes = {}
        inline_values = {name: [] for name in columns}
        stats_df = vocab_df.groupBy("column_name").agg(
            count("*"), F.sum(estimate_row_bytes(vocab_df)), expr(inline_values_sql)
        )
        for name, size, num_bytes, values in stats_df.collect():
            sizes[name], table_bytes[name], inline_values[name] = (
                size,
                num_bytes,
                values,
            )
        return cls(
            vocab_df,
            sizes,
            table_bytes,
            {name: v for name, v in inline_values.items() if len(v) == sizes[name]},
        )

    @property
    def columns(self) -> list[str]:
        """The columns that the vocabulary was fitted on, in order."""
        return list(self.sizes)

    def code(self, column: str) -> Column:
        """Return the code column added by ``transform``, which is null for null or unknown values."""
        return col(self._working_name(column))

    def tidy(self, df: DataFrame) -> DataFrame:
        """Drop the temporary code columns."""
        return df.drop(*map(self._working_name, self.columns))

    def _working_name(self, column: str) -> str:
        return f"_code_{self.columns.index(column)}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        encoded_df = dataset
        for name in self.columns:
            if name not in self.short:
                encoded_df = self._join_codes(encoded_df, name, dataset)
        return encoded_df.select("*", *map(self._inline_code, self.short))

    def _inline_code(self, name: str) -> Column:
        code_map = constant(
            {value: code for code, value in enumerate(self.short[name])},
            "map<string,bigint>",
        )
        return try_element_at(code_map, col(name).cast("string")).alias(
            self._working_name(name)
        )

    def _join_codes(self, df: DataFrame, name: str, source_df: DataFrame) -> DataFrame:
        vocab_df = self.table.filter(F.col("column_name") == name)
        category = col(name).cast("string").alias("_category")
        if df.isStreaming:
            counts_df = vocab_df.selectExpr("category AS _category", "n AS count")
        else:
            counts_df = source_df.groupBy(category).count()
        codes_df = vocab_df.selectExpr(
            "category AS _category", f"code AS {self._working_name(name)}"
        )
        joined_df = lookup_join(
            df.select("*", category),
            codes_df,
            ["_category"],
            self.table_bytes[name],
            counts_df,
        )
        return joined_df.drop("_category")
