"""Derived feature expressions. Missing inputs produce null, and no input raises an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expm1,
    floor,
    least,
    lit,
    log1p,
    try_divide,
    try_element_at,
    when,
)

from tabforge.functions.columns import col, constant, number

# Avoids division by zero in the body mass index when the recorded height is 0.
BMI_EPSILON = 1e-6
NORMAL_BODY_CELSIUS = 37.0


def product(left: str | Column, right: str | Column) -> Column:
    """Multiply two numeric columns."""
    return number(left) * number(right)


def ratio(dividend: str | Column, divisor: str | Column) -> Column:
    """Divide two numeric columns, returning null where the divisor is 0."""
    return try_divide(number(dividend), number(divisor))


def body_mass_index(weight_kg: str | Column, height_cm: str | Column) -> Column:
    """Compute the body mass index in kg/m^2."""
    height_m = number(height_cm) / 100
    return number(weight_kg) / (height_m * height_m + BMI_EPSILON)


def temperature_elevation(body_celsius: str | Column) -> Column:
    """Return the degrees Celsius above normal body temperature."""
    return number(body_celsius) - NORMAL_BODY_CELSIUS


def clip_at_zero(value: str | Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(col(value) < 0, 0.0).otherwise(col(value))


def to_log_scale(value: str | Column) -> Column:
    """Compute ln(1 + x), returning null where it is undefined."""
    return log1p(number(value))


def from_log_scale(value: str | Column) -> Column:
    """Invert :func:`to_log_scale` for a non-negative quantity, clipping the result at 0."""
    return clip_at_zero(expm1(col(value)))


def category_cross(left: str | Column, right: str | Column) -> Column:
    """Concatenate two categorical columns with an underscore, returning null if either is null."""
    return concat(col(left), lit("_"), col(right))


def map_category(
    category: str | Column, mapping: Mapping[str, object], data_type: str = "int"
) -> Column:
    """Look up the category in a small static mapping, returning null for unmapped categories."""
    return try_element_at(
        constant(dict(mapping), f"map<string,{data_type}>"), col(category)
    )


def equal_width_bin(
    value: Column, low: Column | float, high: Column | float, bins: Column | int
) -> Column:
    """Return the 0-based bin index of a value in ``[low, high]``. The last bin includes ``high``."""
    bin_index = coalesce(
        floor(try_divide(bins * (value - low), lit(high) - low)), lit(0)
    )
    return when(value.isNotNull(), least(bin_index, lit(bins) - 1)).cast("int")
