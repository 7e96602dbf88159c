"""Numeric expressions that handle nulls, NaN, infinities and constant columns."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    expr,
    greatest,
    isnan,
    least,
    stddev_pop,
    try_divide,
    when,
)

# Prevents floating-point error from pushing a value that is exactly at a limit over it.
LIMIT_TOLERANCE_FACTOR = 1 + 1e-9

# Sums of squares can overflow for values above OVERFLOW_THRESHOLD, such as a sentinel of 1e308.
# These values are scaled down by a power of two, which loses no precision.
OVERFLOW_THRESHOLD = 1e140
OVERFLOW_SCALE = 2.0**600


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def exceeds(value: Column, limit: Column | float) -> Column:
    """Return true if ``value`` is greater than ``limit`` or is NaN.

    Spark already orders NaN above every number, but Parquet statistics often omit NaN, so
    predicate pushdown of a plain comparison could skip row groups that contain one.
    """
    return (value > limit) | isnan(value)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return least(greatest(value, low), high)


def scale_down(value: Column) -> Column:
    """Divide ``value`` by ``OVERFLOW_SCALE`` so that sums of squares cannot overflow."""
    return value * (1 / OVERFLOW_SCALE)


def with_overflow_fallback(unscaled: Column, scaled: Column) -> Column:
    """Return the ``unscaled`` mean or deviation if finite, otherwise ``scaled`` scaled back up.

    ``scaled`` is the same statistic computed on ``scale_down`` values.
    """
    return coalesce(finite_or_null(unscaled), scaled * OVERFLOW_SCALE)


def _aggregate_without_overflow(
    aggregate: Callable[[Column], Column], value: Column
) -> Column:
    return with_overflow_fallback(aggregate(value), aggregate(scale_down(value)))


def mean(value: Column) -> Column:
    """Compute the group's mean, which is exact when all values are equal."""
    return clamp(_aggregate_without_overflow(avg, value), F.min(value), F.max(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the group's weighted mean, ignoring null values."""
    raw_mean = try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
    return clamp(raw_mean, F.min(value), F.max(value))


def stddev(value: Column) -> Column:
    """Compute the group's population standard deviation; exactly 0 when all values are equal."""
    raw_stddev = _aggregate_without_overflow(stddev_pop, value)
    return when(F.min(value) == F.max(value), 0.0).otherwise(raw_stddev)


def lower_median(column: str) -> Column:
    """Return the group's value at rank ceil(n / 2). Each group must fit in memory."""
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def exceeds_sigmas(
    value: Column, center: Column, spread: Column, sigmas: Column | float
) -> Column:
    """Return whether ``value`` is more than ``sigmas`` times ``spread`` from ``center``."""
    return F.abs(value - center) > spread * sigmas * LIMIT_TOLERANCE_FACTOR


def sigma_fences(
    center: Column, spread: Column, sigmas: Column | float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds at ``sigmas`` times ``spread`` from ``center``."""
    margin = spread * sigmas * LIMIT_TOLERANCE_FACTOR
    return center - margin, center + margin


def quartile_fences(
    q1: Column, q3: Column, ranges: Column | float
) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, using ``ranges`` as the IQR multiplier."""
    margin = (q3 - q1) * ranges
    return q1 - margin, q3 + margin
