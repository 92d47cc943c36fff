"""Decimal arithmetic on measures that preserves all nine decimal places.

Spark reduces the scale to make room for a carry: ``decimal(38,9) + decimal(38,9)`` has scale 8,
and a product has scale 6. Sum aggregations and division by a count preserve the scale.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, try_divide, when

from barrelhouse.schemas import MEASURE_TYPE

# Holds any value below 1e28, and adding two values of this type loses no precision.
_CARRY_SAFE_DECIMAL = "decimal(37,9)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def exact_add(left: Column, right: Column) -> Column:
    """Add two measures without precision loss."""
    fast_path = left.try_cast(_CARRY_SAFE_DECIMAL) + right.try_cast(_CARRY_SAFE_DECIMAL)
    return coalesce(fast_path, _from_unscaled(_to_unscaled(left) + _to_unscaled(right)))


def exact_subtract(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left`` without precision loss."""
    fast_path = left.try_cast(_CARRY_SAFE_DECIMAL) - right.try_cast(_CARRY_SAFE_DECIMAL)
    return coalesce(fast_path, _from_unscaled(_to_unscaled(left) - _to_unscaled(right)))


def exact_multiply(measure: Column, count: Column) -> Column:
    """Multiply a measure by an integer without precision loss."""
    return when(count == 1, measure).otherwise(
        _from_unscaled(_to_unscaled(measure) * count)
    )


def average(total: Column, count: Column) -> Column:
    """Divide a total by a count, rounding half away from zero. Return null if the count is 0."""
    return try_divide(total, count.cast("long")).cast(MEASURE_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two measures as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def _to_unscaled(measure: Column) -> Column:
    """Convert a measure to its unscaled integer value for exact arithmetic.

    ``try_cast`` emits all nine decimal places and no exponent, regardless of ANSI mode.
    """
    digits = replace(measure.cast(MEASURE_TYPE).try_cast("string"), lit("."))
    return digits.cast("decimal(38,0)")


def _from_unscaled(unscaled: Column) -> Column:
    return concat(unscaled.cast("string"), lit("e-9")).cast(MEASURE_TYPE)
