"""Parse raw text into dates and numbers. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, trim, when

from cyclewatch.schemas import VALUE

# Spark's casts alone are too lenient: they accept "2020", "2020-1-5 noon" and non-ASCII digits.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MANTISSA_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r"\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?[0-9]++)?\z"


def pushdown_barrier(*columns: Column) -> Column:
    """Project the named columns so that downstream filters reuse their results.

    With a plain projection, predicate pushdown copies the whole expression into each filter. A
    single-row generator prevents that, while filters on other columns are still pushed down to the scan.
    """
    return inline(array(struct(*columns)))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces. Return null if it is invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DATE_PATTERN), trimmed.try_cast("date"))


def is_number(text: Column) -> Column:
    """Check whether the text is a number of any magnitude: digits with optional sign, decimal point and exponent."""
    return text.isNotNull() & trim(text).rlike(_NUMBER_PATTERN)


def parse_value(text: Column) -> Column:
    """Parse a number, rounding to four decimal places. Return null if it is invalid or too large to store."""
    trimmed = trim(text)
    parsed = trimmed.try_cast(VALUE)
    # A decimal cast would expand all the digits of 1e-999999999, so check the magnitude as a double first.
    magnitude = F.abs(trimmed.try_cast("double"))
    scientific = when(magnitude < 1e-5, lit(0).cast(VALUE)).when(
        magnitude < 1e12, parsed
    )
    return when(trimmed.rlike(_PLAIN_NUMBER_PATTERN), parsed).when(
        trimmed.rlike(_NUMBER_PATTERN), scientific
    )
