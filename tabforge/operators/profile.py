"""Data profiling: column types, null counts, frequencies, distinct values and domain validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_if,
    expr,
    lit,
    min_by,
    posexplode,
    raise_error,
    struct,
    when,
)

from tabforge.functions.columns import col, constant, number_sql, quoted
from tabforge.operators.frames import numeric_columns, text_cells, string_columns
from tabforge.operators.ranking import add_row_numbers
from tabforge.runtime import collect_bounded, materialize

MAX_CROSSTAB_COLUMNS = 1_000
# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_SKETCH_BITS = 14


def _aggregate_column_stats(
    df: DataFrame, stats_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute one struct of aggregates per column in a single scan; return a row per column."""
    position = F.col("_position")
    return (
        df.agg(array(*stats_exprs.values()).alias("_columns"))
        .select(posexplode("_columns").alias("_position", "_figures"))
        .select(
            constant(list(stats_exprs), "array<string>")[position].alias("column_name"),
            "_figures.*",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, and total, non-null and null counts."""
    counts_template = (
        "struct({place} AS column_no, count(*) AS row_count, count({x}) AS filled_cells, "
        "count(*) - count({x}) AS null_cells)"
    )
    stats_exprs = {
        name: expr(counts_template.format(place=position, x=quoted(name)))
        for position, name in enumerate(df.columns, 1)
    }
    type_name = constant(dict(df.dtypes), "map<string,string>")[F.col("column_name")]
    return _aggregate_column_stats(df, stats_exprs).select(
        "column_name",
        "column_no",
        type_name.alias("type_name"),
        "row_count",
        "filled_cells",
        "null_cells",
    )


def token_counts(df: DataFrame, token: str) -> DataFrame:
    """Count exact matches of ``token`` and non-null values in each column."""
    string_column_names = set(string_columns(df))

    def build_stats_expr(name: str) -> Column:
        match_count = count_if(
            col(name) == token if name in string_column_names else lit(False)
        )
        return struct(
            match_count.alias("token_cells"), count(col(name)).alias("filled_cells")
        )

    return _aggregate_column_stats(
        df, {name: build_stats_expr(name) for name in df.columns}
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return exact non-null and null counts and a HyperLogLog distinct count estimate per column.

    Runs in one scan and shuffles only a 16 kB sketch per column and task.
    """
    sketch = f"hll_sketch_agg(IF({{x}} IS NULL, NULL, xxhash64({{x}})), {_SKETCH_BITS})"
    counts_template = (
        "struct(count({x}) AS filled_cells, count(*) - count({x}) AS null_cells, "
        f"least(hll_sketch_estimate({sketch}), count({{x}})) AS distinct_estimate)"
    )
    return _aggregate_column_stats(
        df, {name: expr(counts_template.format(x=quoted(name))) for name in df.columns}
    )


def category_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    key: str | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Compute the frequency ``n`` of each ``category`` per group and ``column_name`` in one shuffle.

    If ``key`` is given, ``first_id`` is the minimum key for each category. Supports streaming DataFrames.
    """
    long_df = text_cells(df, columns, [*by, key] if key else by)
    if not keep_nulls:
        long_df = long_df.filter(F.col("category").isNotNull())
    first_id_aggs = [F.min(col(key)).alias("first_id")] if key else []
    return long_df.groupBy(*map(col, by), "column_name", "category").agg(
        count("*").alias("n"), *first_id_aggs
    )


def ranked_category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`category_counts` with a 1-based rank (``place``) by descending frequency within each column."""
    sort_keys = [-F.col("n"), "category"]
    return add_row_numbers(
        materialize(category_counts(df, columns)),
        sort_keys,
        "place",
        ["column_name"],
        start=1,
    )


def distinct_values(df: DataFrame, key: str) -> DataFrame:
    """Return each column's distinct values, including null, ranked by first occurrence in ``key`` order.

    Numeric values are returned in ``number_value``; other types are cast to string in ``text_value``.
    """
    numeric_column_names = set(numeric_columns(df))

    def build_struct_sql(name: str) -> str:
        text, value = (
            ("NULL", number_sql(name))
            if name in numeric_column_names
            else (quoted(name), "NULL")
        )
        return f"struct(string({text}) AS text_value, double({value}) AS number_value) AS {quoted(name)}"

    distinct_df = (
        df.selectExpr(
            quoted(key), *(build_struct_sql(name) for name in df.columns if name != key)
        )
        .unpivot(quoted(key), None, "column_name", "cell")
        .groupBy("column_name", "cell.text_value", "cell.number_value")
        .agg(F.min(col(key)).alias("first_id"))
    )
    ranked_df = add_row_numbers(
        materialize(distinct_df), ["first_id"], "place", ["column_name"], start=1
    )
    return ranked_df.select(
        "column_name", "place", "first_id", "text_value", "number_value"
    )


def crosstab(
    df: DataFrame, category: str, label: str, values: Sequence | None = None
) -> DataFrame:
    """Build a contingency table of categories (rows) by label (columns ``<label>_<value>``).

    Combinations that never occur are null. Passing the label's ``values`` fixes the output
    columns and avoids a scan to discover them.
    """
    valid_df = df.filter(col(category).isNotNull() & col(label).isNotNull())
    if values is None:
        label_rows = collect_bounded(
            valid_df.select(col(label)).distinct(),
            MAX_CROSSTAB_COLUMNS,
            f"values of {label}",
        )
        values = sorted(value for (value,) in label_rows)
    pivoted_df = (
        valid_df.groupBy(col(category)).pivot(quoted(label), list(values)).count()
    )
    return pivoted_df.toDF(category, *(f"{label}_{value}" for value in values))


def validate_domain(
    df: DataFrame,
    columns: Sequence[str],
    domain: Sequence[str],
    key: str,
    strict: bool = False,
) -> DataFrame:
    """Check columns against the allowed values, reporting counts and the first invalid value per column.

    Nulls are allowed. If ``strict`` is set, an invalid value raises ``ValueError`` naming the column and value.
    """

    def build_stats_expr(name: str) -> Column:
        is_valid = col(name).isin(*domain)
        return struct(
            count_if(is_valid).alias("valid_cells"),
            count_if(col(name).isNull()).alias("null_cells"),
            count_if(~is_valid).alias("invalid_cells"),
        )

    invalid_df = text_cells(df, columns, [key]).filter(~F.col("category").isin(*domain))
    first_invalid_df = invalid_df.groupBy("column_name").agg(
        F.min(col(key)).alias("first_invalid_id"),
        min_by("category", col(key)).alias("first_invalid_value"),
    )
    counts = _aggregate_column_stats(
        df, {name: build_stats_expr(name) for name in columns}
    )
    report = counts.join(first_invalid_df, "column_name", "left").withColumn(
        "passed", F.col("invalid_cells") == 0
    )
    if strict and (failures := report.filter(~F.col("passed")).collect()):
        details = ", ".join(
            f"{row.column_name} holds {row.first_invalid_value!r}"
            for row in sorted(failures)
        )
        raise ValueError(f"expected one of {', '.join(domain)}, but {details}")
    return report


def enforce_domain(
    df: DataFrame, columns: Sequence[str], domain: Sequence[str]
) -> DataFrame:
    """Add lazy checks that fail any job reading an out-of-domain value from these columns, with no extra scan."""

    def build_check_expr(name: str) -> Column:
        error_message = concat(
            lit(f"{name} holds a value outside its domain: "), col(name)
        )
        return when(~col(name).isin(*domain), raise_error(error_message)).otherwise(
            col(name)
        )

    return df.withColumns({name: build_check_expr(name) for name in columns})
