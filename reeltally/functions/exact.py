"""Exact fixed-point arithmetic in cents (hundredths of a star).

Published averages have two decimal places. Using integer cents makes them independent of Spark's
summation order and rounds ties such as 2.675 deterministically.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    pmod,
    shiftright,
    sqrt,
    when,
)

# Up to this many ratings, the intermediate products in a variance fit in 64 bits.
NARROW_COUNT = 2**20


def wide(whole_number: Column) -> Column:
    """Cast to decimal(38,0) so products of counts and cents can't overflow. Division is slow."""
    return whole_number.cast("decimal(38,0)")


def quotient(numerator: Column, denominator: Column) -> Column:
    """Divide integers, truncating toward zero. Return null unless the denominator is positive."""
    return call_function("div", numerator, when(denominator > 0, denominator))


def divide_half_up(
    numerator: Column, denominator: Column, plus: Column | int = 0
) -> Column:
    """Round ``plus + numerator / denominator`` to the nearest integer, with ties away from zero.

    No multiplication is used, so 64-bit inputs can't overflow. The result is null unless the
    denominator is positive.
    """
    remainder = pmod(numerator, when(denominator > 0, denominator))
    floored = quotient(numerator - remainder, denominator) + plus
    half_cmp = remainder - (denominator - remainder)
    return floored + ((half_cmp > 0) | ((half_cmp == 0) & (floored >= 0))).cast("long")


def scaled_deviation(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return ``count`` times the sum of squared deviations from the mean, for integer values."""
    return count * sum_squares - total * total


def sample_std_half_up(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of ratings in cents, rounded half up.

    Rounding s half up needs only floor(2s), the integer square root of floor(4 * variance), so
    floating-point error can't affect ties. The result is null for fewer than two ratings.
    """

    def scaled_variance(n: Column, *sums: Column) -> Column:
        return quotient(scaled_deviation(n, *sums) * 4, n * (n - 1))

    stats = (count, total, sum_squares)
    decimal_stats = map(wide, (count, total, sum_squares))
    variance_x4 = when(count <= NARROW_COUNT, scaled_variance(*stats)).otherwise(
        scaled_variance(*decimal_stats)
    )
    return shiftright(floor(sqrt(variance_x4)) + 1, 1)


def decimal_to_cents(value: Column) -> Column:
    """Convert a stored value with two decimal places to integer cents."""
    return (value * 100).cast("long")


def cents_to_decimal(cents: Column, digits: int = 3) -> Column:
    """Convert cents to ``decimal(digits,2)``. The default matches the type of stored averages."""
    return (cents.cast("decimal(9,0)") * lit(Decimal("0.01"))).cast(
        f"decimal({digits},2)"
    )
