"""Exponential smoothing, trend extraction and seasonal adjustment of time series."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    element_at,
    last,
    row_number,
    when,
    zeroifnull,
)

from cyclewatch.functions.dates import month_number, month_start
from cyclewatch.functions.exact import TICKS_PER_UNIT
from cyclewatch.functions.windows import date_ordered_window, cumulative_window, whole
from cyclewatch.operators.histories import scan_series
from cyclewatch.operators.selection import drop_null_values
from cyclewatch.schemas import DOUBLE, READING_KEY, schema
from cyclewatch.sources.sizing import spread

# Smoothing factors, alpha = 2 / (span + 1), for the spans of the two rolling means.
SMOOTHING_WEIGHTS = {"smooth_3": 2 / 4, "smooth_12": 2 / 13}

# Over one block, the slowest decay factor falls below double precision, while the inverse of the
# fastest stays far from overflow.
_BLOCK_ROWS = 256

# The standard Hodrick-Prescott penalties by frequency (Ravn and Uhlig, 2002).
TREND_PENALTIES = {"Q": 1600, "M": 129600}


def smooth_exponentially(observations: DataFrame) -> DataFrame:
    """Compute an exponential moving average for each smoothing factor, seeded with the first value.

    The recurrence s[t] = alpha * value + (1 - alpha) * s[t-1] unrolls to a running sum of values scaled
    by powers of 1 - alpha. The powers would overflow in a long series, so each block of rows is summed
    separately and then the decayed final value of the previous block is added.
    """
    block_window = cumulative_window(date_ordered_window("series_id", "block"))
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    row_index = col("row")
    block_offset = col("row") % _BLOCK_ROWS
    block_sums, smoothed_cols = {}, {}
    for name, alpha in SMOOTHING_WEIGHTS.items():
        decay = F.pow(1 - alpha, block_offset)
        weighted_value = col("value").cast("double") * when(
            row_index == 0, 1.0
        ).otherwise(alpha)
        block_sums[name] = F.sum(weighted_value / decay).over(block_window) * decay
        previous_block_sum = last(
            when(block_offset == _BLOCK_ROWS - 1, col(name)), True
        ).over(preceding_window)
        smoothed_cols[name] = col(name) + zeroifnull(previous_block_sum) * decay * (
            1 - alpha
        )
    return (
        spread(drop_null_values(observations), "series_id")
        .withColumn("row", row_number().over(date_ordered_window()) - 1)
        .withColumn("block", row_index - block_offset)
        .withColumns(block_sums)
        .withColumns(smoothed_cols)
        .select(*READING_KEY, "value", *SMOOTHING_WEIGHTS)
    )


def _sine_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal discrete sine transform, which is its own inverse."""
    period = 2 * (len(values) + 1)
    return np.fft.rfft(np.concatenate([[0.0], values]), period).imag[1:-1] * (
        -2 / np.sqrt(period)
    )


def _hodrick_prescott(ticks: np.ndarray, penalty: int) -> np.ndarray:
    """Compute the trend y - D'(DD' + I / penalty)^-1 Dy, where D is the second-difference operator.

    In the sine basis, DD' is diagonal except for one rank-one term for the odd frequencies and one
    for the even (Cornea-Madeira, 2017), so the system is solved exactly in O(n log n).
    """
    if len(ticks) < 3:
        return ticks / TICKS_PER_UNIT
    angles = np.pi * np.arange(1, len(ticks) - 1) / (len(ticks) - 1)
    diagonal = 16 * np.sin(angles / 2) ** 4 + 1 / penalty
    update_vector = 2 * np.sin(angles) / np.sqrt(len(ticks) - 1)
    solution = _sine_transform(np.diff(ticks, 2)) / diagonal
    for parity in (slice(0, None, 2), slice(1, None, 2)):
        scaled = update_vector[parity] / diagonal[parity]
        solution[parity] -= (
            scaled
            * (update_vector[parity] @ solution[parity])
            / (1 + update_vector[parity] @ scaled)
        )
    return (ticks - np.convolve(_sine_transform(solution), [1, -2, 1])) / TICKS_PER_UNIT


def extract_trend(observations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Extract the Hodrick-Prescott trend of monthly and quarterly series, treating rows as equally spaced."""
    penalty = coalesce(
        *(
            when(col("frequency") == code, value)
            for code, value in TREND_PENALTIES.items()
        )
    )
    eligible_df = metadata.filter(col("frequency").isin(*TREND_PENALTIES))
    joined_df = observations.join(
        eligible_df.select("series_id", penalty.alias("penalty")), "series_id"
    )
    return scan_series(joined_df, _hodrick_prescott, schema(trend=DOUBLE), "penalty")


def adjust_seasonally(observations: DataFrame) -> DataFrame:
    """Compute trend, seasonal and adjusted values by classical additive decomposition of monthly means.

    The trend is the centred 2x12 moving average, null unless all 13 months have a value. A series is
    excluded if any calendar month never has a trend value.
    """
    month_window = Window.partitionBy("series_id").orderBy("month")
    window_13m = month_window.rangeBetween(-6, 6)
    window_11m = month_window.rangeBetween(-5, 5)
    trend = (F.sum("value").over(window_13m) + F.sum("value").over(window_11m)) / 24
    seasonal_effects = [
        avg(when(F.month("month_date") == month, col("value") - col("trend")))
        for month in range(1, 13)
    ]
    mean_effect = sum(col("effects")[index] for index in range(12)) / 12
    return (
        drop_null_values(observations)
        .repartition("series_id")
        .groupBy("series_id", month_start("observation_date").alias("month_date"))
        .agg(avg(col("value").cast("double")).alias("value"))
        .withColumn("month", month_number("month_date"))
        .withColumn("trend", when(count("*").over(window_13m) == 13, trend))
        .withColumn(
            "effects",
            array(*(effect.over(whole(month_window)) for effect in seasonal_effects)),
        )
        .withColumn(
            "seasonal", element_at("effects", F.month("month_date")) - mean_effect
        )
        .filter(col("seasonal").isNotNull())
        .withColumn("adjusted", col("value") - col("seasonal"))
        .drop("month", "effects")
    )
