"""Numeric column expressions that return null instead of failing and use a consistent rounding mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")
# Doubles at or above this threshold are already integral, and much larger ones would overflow `floor`'s long result.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is not NaN or infinite, propagating nulls. Both predicates support Parquet pushdown."""
    return (as_column(value) > -INFINITY) & (as_column(value) < INFINITY)


def round_half_away(value: Column, places: int) -> Column:
    """Round a double half away from zero, based on its binary value.

    Spark's `round` uses the shortest decimal representation, so it rounds 1.005 to 1.01 even though the stored
    double is below the midpoint. Rankings on rounded rates need a rule that is reproducible across systems.
    """
    scale = 10.0**places
    shifted = F.abs(value) * scale + 0.5
    floored = F.when(
        shifted < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(shifted).cast("double")
    ).otherwise(shifted)
    return F.signum(value) * floored / scale


def percent(
    numerator: Column | str, denominator: Column | str, places: int | None = None
) -> Column:
    """Return `numerator / denominator * 100`, rounded if `places` is given, or null if the denominator is zero."""
    percentage = F.try_divide(numerator, denominator) * 100
    return percentage if places is None else round_half_away(percentage, places)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact percentage of two integral decimals, rounded half away from zero; null on division by zero."""
    abs_denominator = F.nullif(F.abs(denominator), F.lit(0))
    rounded = F.call_function(
        "div", F.abs(numerator) * 200 + abs_denominator, abs_denominator * 2
    )
    return F.when(
        (as_column(numerator) < 0) != (as_column(denominator) < 0), -rounded
    ).otherwise(rounded)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function(
        "div", as_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )


def add_ignore_nulls(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as SQL `sum` does. Return null if both are null."""
    return F.coalesce(left + right, left, right)


def to_decibels(value: Column | str) -> Column:
    """Return `10 * log10(value)`, or null for non-positive values."""
    return F.log10(value) * 10


def from_decibels(decibels: Column | str) -> Column:
    """Convert decibels to a linear scale; the inverse of `to_decibels`."""
    return F.pow(F.lit(10.0), as_column(decibels) / 10)


def softplus(value: Column) -> Column:
    """Compute `ln(1 + exp(value))` without overflowing for large values."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
