"""Calendar arithmetic that is independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    greatest,
    hour,
    least,
    lit,
    make_dt_interval,
    month,
    quarter,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from cyclewatch.schemas import TIME


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Convert a datetime, or a date at midnight, to a timestamp literal without a time zone."""
    return lit(value.isoformat()).cast(TIME)


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(column).cast(TIME) + make_dt_interval(hours=hour(column))


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(column), "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential calendar month index for range frames and differences."""
    return year(day) * 12 + month(day)


def quarter_number(day: Column | str) -> Column:
    """Return a sequential calendar quarter index."""
    return year(day) * 4 + quarter(day)


def week_number(day: Column) -> Column:
    """Return a sequential index of Monday-to-Sunday weeks."""
    return floor((unix_date(day) - weekday(day)) / 7)


def _weekdays_before(day: Column) -> Column:
    return week_number(day) * 5 + least(weekday(day), lit(5))


def periods_between(frequency: Column, start_date: Column, end_date: Column) -> Column:
    """Count the whole periods strictly between two dates, or return null for an unknown frequency.

    Frequency D counts weekdays, while W, M, Q and A count calendar periods.
    """
    count = when(
        frequency == "D",
        _weekdays_before(end_date) - _weekdays_before(date_add(start_date, 1)),
    )
    index_functions = {
        "W": week_number,
        "M": month_number,
        "Q": quarter_number,
        "A": year,
    }
    for code, to_index in index_functions.items():
        count = count.when(
            frequency == code,
            greatest(to_index(end_date) - to_index(start_date) - 1, lit(0)),
        )
    return count
