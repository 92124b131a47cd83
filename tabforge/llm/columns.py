"""Column expressions and query plan helpers shared by the text operators."""

import math
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from tabforge.functions.columns import col
from tabforge.llm.arrays import slice_by_size
from tabforge.runtime import materialize

TextKernel = Callable[[pa.StringArray], pa.Array]


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def document_key(key: str, text: str) -> list[Column]:
    """Return the composite key ``id`` and ``version`` (a text hash), which distinguishes documents with null or duplicate ids."""
    return [col(key).alias("id"), xxhash64(col(text)).alias("version")]


def packed(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how downstream expressions use them.

    Catalyst inlines projected expressions into filters and lambda bodies, so a text could be split into
    words again for every word. A generator acts as an optimisation barrier that prevents this.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def materialize_and_coalesce(
    df: DataFrame, rows_per_task: int = 50_000
) -> tuple[DataFrame, int]:
    """Materialize a narrow DataFrame, coalesce it based on its row count, and return it with that count.

    Iterative algorithms shrink the data at each step, but every read would otherwise launch a task per shuffle partition.
    """
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    return (
        materialized_df.coalesce(max(1, math.ceil(row_count / rows_per_task))),
        row_count,
    )


def map_texts(
    text: str | Column, kernel_factory: Callable[[], TextKernel], return_type: str
) -> Column:
    """Apply an Arrow function to a text column in slices of about one megabyte.

    ``kernel_factory`` is called once per task. Only the text column is sent to Python, and only the result is returned.
    """

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, slice_by_size(batch))

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    return apply_kernel.asNondeterministic()(sanitize_text(text))
