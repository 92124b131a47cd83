"""CSV input: strict reading of files with a header, and per-record validation of raw lines."""

import csv
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count_if,
    explode,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from tabforge.functions.columns import col
from tabforge.functions.parsing import (
    MISSING_TOKENS,
    infer_cell_type,
    parse_exported_cell,
    is_missing,
    is_quoted,
    parse_cell,
    split_record,
)
from tabforge.operators.joins import anti_join
from tabforge.runtime import create_small_df, spread
from tabforge.sources.records import read_records

CELL_TYPES = ("missing", "integer", "decimal", "text")

_STRICT_CSV_OPTIONS = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
_SENTINEL_CHAR = "\uffff"


def read_csv(
    spark: SparkSession,
    path: str,
    schema_ddl: str | None = None,
    rename: Callable[[str], str] = str,
    line_breaks: bool = False,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV files with a header, converting empty fields and ``missing_tokens`` such as ``NA`` to null.

    Header names are mapped through ``rename`` and then matched to ``schema_ddl``. An unclosed quote,
    a wrong field count or a value that cannot be cast to its type fails the job; use
    :func:`parse_lines` to quarantine bad records instead. Types of undeclared columns are inferred
    from all their values, which costs an extra scan. Quoted empty strings are preserved.

    A quote inside an unquoted field is treated as a literal. Set ``line_breaks`` to allow multiline
    quoted fields: files are still split across tasks, but the data is materialized once.
    """
    names, records_df = (
        _read_multiline_records(spark, path)
        if line_breaks
        else _read_single_line_records(spark, path)
    )
    raw_df = _split_into_columns(records_df, names, path)
    raw_df = raw_df.toDF(*map(rename, raw_df.columns))
    column_types = (
        {f.name: f.dataType for f in StructType.fromDDL(schema_ddl)}
        if schema_ddl
        else {}
    )
    undeclared_columns = [name for name in raw_df.columns if name not in column_types]
    if undeclared_columns:
        records_df = raw_df.select(array(*map(col, undeclared_columns)).alias("fields"))
        for row in infer_field_types(records_df, undeclared_columns).collect():
            column_types[row.column_name] = DataType.fromDDL(row.inferred_type)
    return raw_df.select(
        *(
            _cast_or_fail(name, column_types[name], missing_tokens).alias(name)
            for name in raw_df.columns
        )
    )


def _read_single_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return header names and raw data lines. Spark only skips and compares headers, as it would repair bad records."""
    lines_df = spark.read.csv(
        path,
        sep=_SENTINEL_CHAR,
        quote="",
        recursiveFileLookup=True,
        **_STRICT_CSV_OPTIONS,
    )
    return next(csv.reader(lines_df.columns)), lines_df.toDF("raw_line")


def _read_multiline_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return header names and raw data records. All files must have the same header."""
    records_df = read_records(spark, path)
    if (header := records_df.filter("is_header").first()) is None:
        raise ValueError(f"{path} has no header")
    mismatch_error = raise_error(
        concat(lit(f"{path} has files with different headers: "), F.col("raw_line"))
    )
    is_data = (
        when(~F.col("is_header"), True)
        .when(F.col("raw_line") == header.raw_line, False)
        .otherwise(mismatch_error)
    )
    return next(csv.reader([header.raw_line])), records_df.filter(is_data).select(
        "raw_line"
    )


def _split_into_columns(lines_df: DataFrame, names: list[str], path: str) -> DataFrame:
    """Split raw lines into one string column per field, failing on malformed records."""
    records_df = _with_fields(lines_df, bare_quotes=True)
    error_message = concat(
        lit(f"{path} has a line that is no record of {len(names)} fields: "),
        F.col("raw_line"),
    )
    validated_df = records_df.filter(
        when(size("fields") == len(names), True).otherwise(raise_error(error_message))
    )
    # Only the raw line distinguishes an empty field from a quoted empty string.
    empty_values = [
        when(F.col("raw_line").contains('""') & is_quoted(F.col("raw_line"), i), "")
        for i in range(len(names))
    ]
    cells = (
        coalesce(nullif(get("fields", i), lit("")), empty_values[i])
        for i in range(len(names))
    )
    return validated_df.select(*cells).toDF(*names)


def _cast_or_fail(
    name: str, data_type: DataType, missing_tokens: Sequence[str]
) -> Column:
    cell = col(name)
    value = parse_exported_cell(cell, data_type, missing_tokens)
    if isinstance(data_type, StringType):
        return value
    error_message = concat(
        lit(f"column {name} holds no {data_type.simpleString()} in: "), cell
    )
    return coalesce(
        value, when(~is_missing(cell, missing_tokens), raise_error(error_message))
    )


def infer_field_types(records_df: DataFrame, names: list[str]) -> DataFrame:
    """Count the cell types at each position of the ``fields`` array and infer the column type.

    A field is 'string' if it has any text values or no numeric values, 'double' if it has any
    decimal values, and 'bigint' otherwise. Returns one row per name, with a 1-based ``field_no``.
    """
    counts_df = (
        records_df.select(posexplode("fields").alias("position", "cell"))
        .select(
            (F.col("position") + 1).alias("field_no"),
            infer_cell_type(F.col("cell")).alias("kind"),
        )
        .groupBy("field_no")
        .agg(
            *(
                count_if(F.col("kind") == cell_type).alias(f"{cell_type}_cells")
                for cell_type in CELL_TYPES
            )
        )
    )
    fields_df = create_small_df(
        records_df.sparkSession, enumerate(names, 1), "field_no int, column_name string"
    )
    numeric_count = F.col("integer_cells") + F.col("decimal_cells")
    inferred_type = (
        when((F.col("text_cells") > 0) | (numeric_count == 0), "string")
        .when(F.col("decimal_cells") > 0, "double")
        .otherwise("bigint")
    )
    return (
        fields_df.join(counts_df, "field_no", "left")
        .na.fill(0)
        .withColumn("inferred_type", inferred_type)
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and each file's header from ``(line_id, file_name, raw_line)`` rows."""
    if "line_no" in lines_df.columns:
        return lines_df.filter("line_no > 1 AND raw_line != ''")
    header_ids_df = (
        lines_df.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    return anti_join(spread(lines_df.filter(F.col("raw_line") != "")), header_ids_df)


def get_header_names(lines_df: DataFrame) -> list[str]:
    """Return the column names from the first line of the input."""
    names = lines_df.select(split_record(min_by("raw_line", "line_id"))).first()[0]
    if names is None:
        raise ValueError("the input has no readable header line")
    return names


def _with_fields(lines_df: DataFrame, bare_quotes: bool = False) -> DataFrame:
    # Explode a single-element array so the optimizer does not repeat the split in every downstream filter.
    return lines_df.withColumn(
        "fields", explode(array(split_record(F.col("raw_line"), bare_quotes)))
    )


def infer_line_types(lines_df: DataFrame) -> DataFrame:
    """Infer column types from all raw lines whose field count matches the header."""
    names = get_header_names(lines_df)
    records_df = _with_fields(filter_data_lines(lines_df)).filter(
        size("fields") == len(names)
    )
    return infer_field_types(records_df, names)


def parse_lines(lines_df: DataFrame, schema_ddl: str, key: str) -> DataFrame:
    """Parse raw lines against a DDL schema, assigning each a ``status`` instead of failing.

    The status is the first match among 'bad_shape', 'bad_number', 'no_id' (``key`` is
    missing) and 'ok'. The schema's columns are added, and are null unless the line is 'ok'.
    """
    schema = StructType.fromDDL(schema_ddl)
    cells = {field.name: get("fields", i) for i, field in enumerate(schema)}
    parsed_df = _with_fields(filter_data_lines(lines_df)).withColumns(
        {field.name: parse_cell(cells[field.name], field.dataType) for field in schema}
    )
    has_parse_error = reduce(
        or_, (col(name).isNull() & ~is_missing(c) for name, c in cells.items())
    )
    status = (
        when(F.col("fields").isNull() | (size("fields") != len(schema)), "bad_shape")
        .when(has_parse_error, "bad_number")
        .when(col(key).isNull(), "no_id")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return parsed_df.withColumn("status", status).select(
        *lines_df.columns,
        "status",
        *(when(is_valid, col(name)).alias(name) for name in cells),
    )
