"""Choosing, checking and combining columns and rows."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from tabforge.functions.columns import array_sql, col, constant, number, quoted
from tabforge.runtime import materialize


class MissingColumnsError(ValueError):
    """A table lacks columns that a job or a fitted model needs."""


def numeric_columns(df: DataFrame, except_for: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns, in table order."""
    return _columns_of_type(df, NumericType, except_for)


def string_columns(df: DataFrame, except_for: Sequence[str] = ()) -> list[str]:
    """Names of the string columns, in table order."""
    return _columns_of_type(df, StringType, except_for)


def _columns_of_type(df: DataFrame, kind: type, except_for: Sequence[str]) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, kind) and f.name not in except_for
    ]


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Names in which the regular expression is found, in table order."""
    return [name for name in df.columns if re.search(pattern, name)]


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the input"
) -> None:
    """Fail, before any job runs, naming every required column that is absent."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns: {', '.join(missing)}")


def align_columns(
    df: DataFrame, names: Sequence[str], table: str = "the input"
) -> DataFrame:
    """Exactly these columns in this order, such as the layout that a model was trained on."""
    require_columns(df, names, table)
    return df.selectExpr(*map(quoted, names))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place by SQL expressions. On wide tables this plans faster than ``withColumns``."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping repeats. A column that a table lacks is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def stack(tables: Mapping[object, DataFrame], tag: str = "origin") -> DataFrame:
    """Append tables by column name, with a first column that says where each row came from."""
    return union_all(
        df.select(lit(name).alias(tag), "*") for name, df in tables.items()
    )


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Give keyless rows a unique id. The result is stored, so that ids never change on a retry."""
    return materialize(df.withColumn(name, monotonically_increasing_id()))


def sample_for_partitioning(
    df: DataFrame, keys: Sequence[str], size: int, rows: int
) -> DataFrame:
    """About ``size`` of a table's ``rows``, chosen by the hash of their keys, to plan partitions with.

    Filtering comes first so that all tasks together, not each of them, send that many on.
    """
    draw = shiftrightunsigned(xxhash64(*map(col, keys)), 11)
    return (
        df.filter(draw < 2.0**53 * 1.5 * size / max(rows, 1)).orderBy(draw).limit(size)
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per cell: the ``keep`` columns, ``column_name`` and the double ``value``, never NaN.

    In this shape one aggregation serves every column, and the plan does not grow with the width.
    """
    return _cells(df, columns, keep, "double", number("_cell").alias("value"))


def text_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per cell: the ``keep`` columns, ``column_name`` and the string ``category``."""
    return _cells(df, columns, keep, "string", expr("_cell AS category"))


def _cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], kind: str, cell: Column
) -> DataFrame:
    # Unlike ``unpivot``, exploding an array does not generate a projection per column.
    kept = [quoted(name) for name in keep]
    name = constant(list(columns), "array<string>")[expr("_position")]
    cells = df.selectExpr(
        *kept, f"posexplode({array_sql(columns, kind)}) AS (_position, _cell)"
    )
    return cells.select(*kept, name.alias("column_name"), cell)


def filled_cells(columns: Sequence[str]) -> Column:
    """How many of a row's cells in these columns are not null."""
    return expr(" + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep the rows without a null. The test is pushed down to the scan."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in df.columns))


@dataclass(frozen=True)
class FilterResult:
    """The rows that passed a series of rules, and how many each rule removed."""

    rows: DataFrame
    kept: int
    dropped: dict[str, int]


def filter_by_rules(df: DataFrame, rules: Mapping[str, Column]) -> FilterResult:
    """Keep the rows that pass all rules; a dropped row counts against the first rule it fails."""
    passed, counts = lit(True), []
    for rule in rules.values():
        counts.append(count_if(passed & ~rule.eqNullSafe(True)))
        passed = passed & rule
    kept, *dropped = df.agg(count_if(passed), *counts).first()
    return FilterResult(df.filter(passed), kept, dict(zip(rules, dropped)))


def drop_unlabelled_rows(df: DataFrame, label: str) -> FilterResult:
    """Drop the rows without a label, and fail if that leaves nothing to learn from."""
    require_columns(df, [label])
    screening = filter_by_rules(df, {"unlabelled": col(label).isNotNull()})
    if screening.kept == 0:
        raise ValueError(f"no row has a value for {label}")
    return screening
