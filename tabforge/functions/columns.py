"""Helpers for column references and literals that handle special characters safely."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, nanvl, when


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and slashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def col(column: str | Column) -> Column:
    """Return the column with this exact name. A ``Column`` is returned unchanged."""
    return column if isinstance(column, Column) else expr(quoted(column))


def number_sql(name: str) -> str:
    """Return the SQL equivalent of :func:`number`, for expressions over many columns of a wide table."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def number(column: str | Column) -> Column:
    """Cast the column to double and replace NaN with null, so that null is the only missing value."""
    if isinstance(column, str):
        return expr(number_sql(column))
    return nanvl(column.cast("double"), lit(None))


def array_sql(names: Sequence[str], element_type: str = "double") -> str:
    """Return a SQL expression for an array of the given columns, each cast to ``element_type``."""
    elements = ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in names)
    return f"CAST(array({elements}) AS array<{element_type}>)"


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal that is sent to the JVM in a single call and constant-folded there."""
    return from_json(lit(json.dumps(value)), data_type)


def zero_if_tiny(value: Column, tolerance: float = 1e-12) -> Column:
    """Replace values within ``tolerance`` of zero with 0.0 to suppress floating-point error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
