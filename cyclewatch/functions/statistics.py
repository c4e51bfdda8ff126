"""Statistical functions that return null for undefined results, instead of NaN or an error."""

from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    regr_syy,
    shiftright,
    signum,
    size,
    sqrt,
    stddev,
    try_divide,
    when,
)

from cyclewatch.functions.exact import TICKS_PER_UNIT, from_ticks, product_sum_sign
from cyclewatch.schemas import MEAN, RATIO

PARTS_PER_UNIT = 10**MEAN.scale

_DIGIT_BITS = 17
_DIGIT_BASE = 2**_DIGIT_BITS
_TOTAL_COLUMNS = ("total_0", "total_1")
_SQUARES_COLUMNS = tuple(f"squares_{n}" for n in range(5))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < float("inf"), value)


def exact_moment_terms(offset: Column) -> dict[str, Column]:
    """Split a tick offset and its square into base-2**17 digits whose sums over a series fit in 64 bits."""
    low, middle, high = (
        shiftright(F.abs(offset), _DIGIT_BITS * n) % _DIGIT_BASE for n in range(3)
    )
    square_terms = (
        low * low,
        2 * low * middle,
        middle * middle + 2 * low * high,
        2 * middle * high,
        high * high,
    )
    return dict(
        zip(
            _TOTAL_COLUMNS + _SQUARES_COLUMNS,
            (
                pmod(offset, lit(_DIGIT_BASE)),
                shiftright(offset, _DIGIT_BITS),
                *square_terms,
            ),
        )
    )


def _from_digits(columns: tuple[str, ...], data_type: str) -> Column:
    return reduce(
        lambda acc, digit: acc * _DIGIT_BASE + digit,
        (col(name).cast(data_type) for name in reversed(columns)),
    )


def approx_z_score_ticks(offset: Column, count: Column) -> Column:
    """Approximate the z-score in ticks as a double. Rows must contain their sample's summed `exact_moment_terms`.

    Offsets are relative to one value in the sample, which bounds the error. Zero variance returns null.
    """
    total = _from_digits(_TOTAL_COLUMNS, "double")
    sum_squares = _from_digits(_SQUARES_COLUMNS, "double")
    scale = (
        sqrt(try_divide(count - 1, (count * sum_squares - total * total) * count))
        * TICKS_PER_UNIT
    )
    return (count * offset.cast("double") - total) * scale


def z_score(approx_ticks: Column, offset: Column, count: Column) -> Column:
    """Round `approx_z_score_ticks` to a scale-4 decimal, or 0 if null. Near-ties use exact integer arithmetic."""
    abs_ticks = F.abs(approx_ticks)
    floor_ticks = floor(abs_ticks)
    # Test abs_ticks >= floor_ticks + 1/2 exactly by squaring both sides and clearing denominators.
    total = _from_digits(_TOTAL_COLUMNS, "decimal(38,0)")
    sum_squares = _from_digits(_SQUARES_COLUMNS, "decimal(38,0)")
    deviation = (count * offset.cast("decimal(16,0)") - total) * (2 * TICKS_PER_UNIT)
    midpoint_x2 = (2 * floor_ticks + 1).cast("decimal(10,0)")
    diff_sign = product_sum_sign(
        (deviation, deviation * (count - 1)),
        (midpoint_x2 * total, midpoint_x2 * total * count),
        (-midpoint_x2 * midpoint_x2 * count * count, sum_squares),
    )
    is_near_tie = (
        F.abs(abs_ticks - floor_ticks - 0.5)
        <= (abs_ticks + TICKS_PER_UNIT) * count * 1e-15
    )
    rounded = floor_ticks + when(is_near_tie, diff_sign >= 0).otherwise(
        abs_ticks - floor_ticks > 0.5
    ).cast("int")
    return from_ticks(
        coalesce(signum(approx_ticks).cast("int") * rounded, lit(0)), RATIO
    )


def subtract_group_min(column: str, window: WindowSpec) -> Column:
    """Subtract the group minimum before casting a decimal column to double, to preserve precision for large values."""
    return (col(column) - F.min(column).over(window)).cast("double")


def standardise(column: str, window: WindowSpec) -> Column:
    """Standardise a double column by its group mean and sample standard deviation. Constant groups return null."""
    return try_divide(
        col(column) - avg(column).over(window), stddev(column).over(window)
    )


def clip(score: Column, limit: float = 3.0) -> Column:
    """Clip a score to [-limit, limit] so that a single outlier cannot distort a model."""
    return when(F.abs(score) > limit, signum(score) * limit).otherwise(score)


def pearson(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation over rows where both columns are non-null.

    The result is null for fewer than two such rows or a constant column, where `corr` raises an error.
    """

    def has_variance(column: str, other: str) -> Column:
        # Merging partial aggregates can give a constant column a tiny nonzero variance.
        paired = when(col(other).isNotNull(), col(column))
        return F.min(paired) < F.max(paired)

    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(
        has_variance(x, y) & has_variance(y, x),
        clip(finite_or_null(try_divide(regr_sxy(y, x), denominator)), 1),
    )


def paired_offsets(x: str, y: str, window: WindowSpec) -> tuple[Column, Column]:
    """Convert two decimal columns to doubles for a numerically stable correlation. Both are null if either is.

    Each is shifted by its minimum over the group's complete rows, so incomplete rows cannot reduce precision.
    """
    paired_columns = (
        when(col(other).isNotNull(), col(name)) for name, other in ((x, y), (y, x))
    )
    return tuple(
        (column - F.min(column).over(window)).cast("double")
        for column in paired_columns
    )


def split_decimal(column: str) -> Column:
    """Split a scale-8 decimal losslessly into two doubles: its integer part and its scaled fractional part."""
    fraction = col(column) % 1
    return array(
        (col(column) - fraction).cast("double"),
        (fraction * PARTS_PER_UNIT).cast("double"),
    )


def array_pearson(points: Column) -> Column:
    """Return the Pearson correlation of a short array of `split_decimal` (x, y) pairs, or null if either is constant."""

    def add_point(acc: Column, point: Column) -> Column:
        x, y = (
            (point[i] - points[0][i]) * PARTS_PER_UNIT
            + (point[i + 1] - points[0][i + 1])
            for i in (0, 2)
        )
        return array(
            acc[0] + x, acc[1] + y, acc[2] + x * x, acc[3] + y * y, acc[4] + x * y
        )

    def compute_correlation(acc: Column) -> Column:
        n, x, y = size(points), acc[0], acc[1]
        return try_divide(
            n * acc[4] - x * y, sqrt((n * acc[2] - x * x) * (n * acc[3] - y * y))
        )

    return aggregate(
        points,
        array_repeat(lit(0.0), 5),
        add_point,
        lambda acc: clip(compute_correlation(acc), 1),
    )
