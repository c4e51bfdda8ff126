"""Stricter variants of the standard metrics: by calendar time, and without hindsight."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    last,
    lit,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

from cyclewatch.functions import exact
from cyclewatch.functions.dates import month_number
from cyclewatch.functions.exact import TICKS_PER_UNIT
from cyclewatch.operators.histories import scan_series
from cyclewatch.operators.selection import drop_null_values
from cyclewatch.schemas import BIGINT, RATIO, READING_KEY, schema

# A change may be measured from a reading up to this many days before the day it looks back to.
BASE_GRACE_DAYS = 6

_MONTH_SLOTS = 31
_DIRECT_RANK_ROWS = 160


def compute_calendar_metrics(observations: DataFrame) -> DataFrame:
    """Changes over one and twelve calendar months, and means over three and twelve.

    Dates are laid on a grid that gives every month 31 slots. "So many months back" is then a fixed
    distance, which range frames can express, and the 31st falls back on a shorter month's end.
    """
    day = col("observation_date")
    by_slot = Window.partitionBy("series_id").orderBy("slot")

    def until(months_back: int) -> WindowSpec:
        return by_slot.rangeBetween(
            Window.unboundedPreceding, -months_back * _MONTH_SLOTS
        )

    def base(months: int) -> Column:
        age = datediff(add_months(day, -months), F.max(day).over(until(months)))
        return when(age <= BASE_GRACE_DAYS, last("ticks").over(until(months)))

    # Means are differences of running sums, since a sliding frame is added up afresh for every row.
    # Summing the upper and lower bits of the ticks apart keeps a long series from overflowing.
    parts = {
        "rows": lit(1),
        "upper": shiftright("ticks", 24),
        "lower": pmod("ticks", lit(2**24)),
    }
    sums = {
        f"{part}_{months}": F.sum(part).over(until(months))
        for part in parts
        for months in (0, 3, 12)
    }

    def mean(months: int) -> Column:
        rows, upper, lower = (
            col(f"{part}_0") - zeroifnull(f"{part}_{months}") for part in parts
        )
        return exact.from_ticks(exact.rounded_divide(upper * 2**24 + lower, rows))

    slot = month_number(day) * _MONTH_SLOTS + F.day(day)
    return (
        drop_null_values(observations)
        .withColumns({"slot": slot, "ticks": exact.to_ticks("value")})
        .withColumns(parts)
        .withColumns({"month_ago": base(1), "year_ago": base(12), **sums})
        .select(
            *READING_KEY,
            "value",
            exact.percent_change(col("ticks"), col("month_ago")).alias("mom_change"),
            exact.percent_change(col("ticks"), col("year_ago")).alias("yoy_change"),
            mean(3).alias("avg_3_months"),
            mean(12).alias("avg_12_months"),
        )
    )


def _expanding_doubled_ranks(ticks: np.ndarray) -> np.ndarray:
    """Twice the average rank of each value among the values up to it.

    Each half is ranked on its own, and the later half against the earlier by binary search.
    """
    if len(ticks) <= _DIRECT_RANK_ROWS:
        wins = (ticks[:, None] > ticks).astype(np.int8) + (ticks[:, None] >= ticks)
        return np.tril(wins).sum(axis=1) + 1
    earlier = ticks[: len(ticks) // 2]
    later = ticks[len(ticks) // 2 :]
    ordered = np.sort(earlier)
    beaten = ordered.searchsorted(later, "left") + ordered.searchsorted(later, "right")
    return np.concatenate(
        [_expanding_doubled_ranks(earlier), _expanding_doubled_ranks(later) + beaten]
    )


def _expanding_z_score_ticks(ticks: np.ndarray) -> Iterator[int]:
    """The z-score of each value among the values up to it, rounded to ticks in whole-number arithmetic."""
    total = squares = 0
    for count, offset in enumerate((ticks - ticks[0]).tolist(), 1):
        total = total + offset
        squares = squares + offset * offset
        spread = count * squares - total * total
        deviation = (count * offset - total) * 2 * TICKS_PER_UNIT
        size = (
            (math.isqrt(deviation * deviation * (count - 1) // (count * spread)) + 1)
            // 2
            if spread
            else 0
        )
        yield size if deviation > 0 else -size


def _expanding_scores(ticks: np.ndarray) -> tuple[np.ndarray, ...]:
    return (
        _expanding_doubled_ranks(ticks),
        np.arange(1, len(ticks) + 1),
        np.fromiter(_expanding_z_score_ticks(ticks), np.int64),
    )


def without_hindsight(observations: DataFrame) -> DataFrame:
    """The z-score and percentile of each reading among the series' readings up to its date.

    No window frame can rank a row among its predecessors short of comparing all pairs.
    """
    standing = schema(doubled_rank=BIGINT, n_history=BIGINT, z_ticks=BIGINT)
    doubled_rank, count, z_ticks = map(col, standing.names)
    return scan_series(observations, _expanding_scores, standing).select(
        *READING_KEY,
        "value",
        count,
        exact.from_ticks(z_ticks, RATIO).alias("z_score"),
        exact.percentile_of_rank(doubled_rank, count).alias("percentile_rank"),
    )
