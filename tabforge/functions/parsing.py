"""Strict parsing of CSV records and cell values. Whitespace is not trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Tokens that represent missing values in hand-written and exported CSV files.
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "None", "NaN", "nan")

# Possessive quantifiers keep matching time linear and stack depth constant for any line length.
_OPEN_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_STRICT_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|[^",]*+)'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!")[^,]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_record(
    line: Column, bare_quotes: bool = False, keep_quotes: bool = False
) -> Column:
    """Split a CSV record into unquoted fields, returning null if a quote is misplaced or unclosed.

    With ``bare_quotes``, quotes inside an unquoted field are treated as literal characters.
    With ``keep_quotes``, fields are returned verbatim.
    ``from_csv`` is avoided because it silently repairs malformed lines, so they would never be quarantined.
    """
    field = _FIELD if bare_quotes else _STRICT_FIELD
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({field}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{field}(?:,{field})*+\z"),
        fields if keep_quotes else transform(fields, unquote),
    )


def is_quoted(line: Column, field_index: int) -> Column:
    """Check whether the field at the 0-based ``field_index`` is quoted."""
    return line.rlike(rf'\A(?:{_FIELD},){{{field_index}}}+"')


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, indicating a multiline record."""
    return line.rlike(rf"\A(?:{_FIELD}[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z")


def is_missing(cell: Column, missing_tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether the cell is null, empty or a missing-value token."""
    return cell.isNull() | cell.isin("", *missing_tokens)


def infer_cell_type(cell: Column) -> Column:
    """Classify the cell as 'missing', 'integer' (fits in 64 bits), 'decimal' (any other number) or 'text'."""
    return (
        when(is_missing(cell), "missing")
        .when(cell.rlike(_INTEGER) & cell.try_cast("bigint").isNotNull(), "integer")
        .when(cell.rlike(_DECIMAL), "decimal")
        .otherwise("text")
    )


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Cast the cell to ``data_type``, returning null if it is missing, malformed or out of range."""
    value = cell.try_cast(data_type.simpleString())
    if isinstance(data_type, IntegralType):
        return when(cell.rlike(_INTEGER), value)
    if isinstance(data_type, FractionalType):
        return when(cell.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)
    return when(~is_missing(cell), value)


def parse_exported_cell(
    cell: Column, data_type: DataType, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Parse an exported cell like :func:`parse_cell`, but preserve empty strings and accept "3.0" as an integer."""
    if isinstance(data_type, StringType):
        return when((cell == "") | ~is_missing(cell, missing_tokens), cell)
    if isinstance(data_type, IntegralType):
        # Exporters write integers as "3.0" when the column contains missing values.
        cell = regexp_replace(cell, r"(?<=[0-9])\.0*\z", "")
    return parse_cell(cell, data_type)
