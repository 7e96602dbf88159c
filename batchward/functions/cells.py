"""Cell-level repair expressions. Each repair preserves the value's data type."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, try_subtract, when
from pyspark.sql.types import DataType, DoubleType, FloatType

from batchward.functions.numeric import finite_or_null


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point, and so can hold NaN and infinities."""
    return isinstance(data_type, FloatType | DoubleType)


def is_missing(value: Column, data_type: DataType) -> Column:
    """Return true for null and NaN."""
    return value.isNull() | isnan(value) if is_floating(data_type) else value.isNull()


def valid_or_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN and infinities with null to exclude them from statistics."""
    return finite_or_null(value) if is_floating(data_type) else value


def fill_missing(value: Column, data_type: DataType, fill_value: Column) -> Column:
    """Replace null or NaN with ``fill_value``, unless ``fill_value`` is null.

    For integer columns, ``fill_value`` is truncated toward zero.
    """
    replacement = when(is_missing(value, data_type), fill_value.cast(data_type))
    return coalesce(replacement, value)


def is_not_negative(value: Column) -> Column:
    """Return true for zero, positive numbers and NaN."""
    return (value >= 0) | isnan(value)


def made_absolute(value: Column, data_type: DataType) -> Column:
    """Return the absolute value, or null for an integer type's minimum, which would overflow."""
    return when(value < 0, try_subtract(lit(0), value).try_cast(data_type)).otherwise(
        value
    )


def made_zero(value: Column, data_type: DataType) -> Column:
    """Replace negative values with zero."""
    return when(value < 0, lit(0).cast(data_type)).otherwise(value)


def is_distinct_from(before: Column, after: Column) -> Column:
    """Return whether the values differ, using a null-safe comparison in which NaN equals NaN."""
    return ~before.eqNullSafe(after)
