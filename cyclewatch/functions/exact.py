"""Exact fixed-point arithmetic on numbers with four decimal places.

Results are the exact value rounded once, half away from zero. Doubles round ties incorrectly and decimal
division is several times slower, so calculations use *ticks*: units of 0.0001 stored as a 64-bit
integer. Stored values have at most 15 digits, so none of the products below overflow.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    greatest,
    least,
    lit,
    nullifzero,
    signum,
    when,
)
from pyspark.sql.types import DecimalType

from cyclewatch.schemas import DIFFERENCE, MEAN, PERCENTILE, VALUE, WIDE_RATIO

TICKS_PER_UNIT = 10_000


def to_ticks(column: str) -> Column:
    """Convert a scale-4 decimal column to ticks."""
    return (col(column) * TICKS_PER_UNIT).cast("long")


def from_ticks(ticks: Column, decimal_type: DecimalType = VALUE) -> Column:
    """Convert ticks to a scale-4 decimal, or null if the result overflows `decimal_type`."""
    return (ticks * lit(Decimal("0.0001"))).try_cast(decimal_type)


def product_sum_sign(*pairs: tuple[Column, Column]) -> Column:
    """Return the sign of a sum of integer products. Terms may have up to 60 digits if they mostly cancel.

    Decimal precision is limited to 38 digits, so each factor is split into high and low parts for long multiplication.
    """
    wide_type = "decimal(38,0)"
    base = lit(Decimal(10**18))

    def split_high_low(value: Column) -> tuple[Column, Column]:
        low = value % base
        return ((value - low) * lit(Decimal("1e-18"))).cast(wide_type), low

    def add_product(acc: Column, pair: Column) -> Column:
        (a, b), (c, d) = split_high_low(pair[0]), split_high_low(pair[1])
        return array(acc[0] + a * c, acc[1] + a * d + b * c, acc[2] + b * d)

    def compute_sign(acc: Column) -> Column:
        upper = acc[0] * base + acc[1]
        clamp_limit = base * len(pairs)
        return signum(greatest(-clamp_limit, least(upper, clamp_limit)) * base + acc[2])

    factors = array(*(array(*pair) for pair in pairs)).cast(
        f"array<array<{wide_type}>>"
    )
    return aggregate(
        factors, lit([0, 0, 0]).cast(f"array<{wide_type}>"), add_product, compute_sign
    )


def truncating_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", numerator, denominator)


def rounded_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding half away from zero. The denominator must be positive."""
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return truncating_divide(numerator * 2 + rounding_offset, denominator * 2)


def _percent_change_parts(ticks: Column, base: Column) -> tuple[Column, Column]:
    """Compute a percent change by long division, returning whole tenths of a percent and the remaining ticks."""
    divisor = when(base != 0, F.abs(base))
    scaled_delta = when(base < 0, base - ticks).otherwise(ticks - base) * 1000
    return truncating_divide(scaled_delta, divisor), rounded_divide(
        scaled_delta % divisor * 1000, divisor
    )


def percent_change(ticks: Column, base: Column) -> Column:
    """Return (ticks / base - 1) * 100 as a decimal wide enough for any change, or null for a zero base."""
    tenths, remainder = _percent_change_parts(ticks, base)
    return from_ticks(tenths.cast("decimal(19,0)") * 1000 + remainder, WIDE_RATIO)


def percent_change_ticks(ticks: Column, base: Column) -> Column:
    """Return `percent_change` in ticks, saturating at 1e14 percent, far beyond the storable range."""
    tenths, remainder = _percent_change_parts(ticks, base)
    return when(F.abs(tenths) > 10**15, 10**15).otherwise(tenths) * 1000 + remainder


def percentile_of_rank(doubled_rank: Column, count: Column) -> Column:
    """Return 100 * rank / count to two decimal places. The rank is passed doubled, as ties can average to halves."""
    hundredths = rounded_divide(doubled_rank * 5000, count)
    return (hundredths * lit(Decimal("0.01"))).cast(PERCENTILE)


def mean_of_ticks(total: Column, count: Column) -> Column:
    """Compute the mean to eight decimal places from a sum of ticks and a count. A null sum returns null."""
    fraction = rounded_divide((total % count).cast("long") * 10_000, count)
    scaled_mean = (
        truncating_divide(total, count).cast("decimal(15,0)") * 10_000 + fraction
    )
    return (scaled_mean * lit(Decimal("0.00000001"))).cast(MEAN)


def period_mean(column: str) -> Column:
    """Aggregate a scale-4 decimal column to its scale-8 mean. Supports groups of up to 9,000 rows."""
    return mean_of_ticks(F.sum(to_ticks(column)), F.count(column))


def rounded_mean(value: Column, decimal_type: DecimalType = DIFFERENCE) -> Column:
    """Aggregate scale-4 decimals to their exact mean, rounded once to four decimal places."""
    total = (F.sum(value) * TICKS_PER_UNIT).cast("decimal(36,0)")
    return from_ticks(rounded_divide(total, nullifzero(F.count(value))), decimal_type)
