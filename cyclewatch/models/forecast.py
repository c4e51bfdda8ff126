"""Forecast monthly series by fitting a small regression to each series' own history.

The change over h months is the series' drift plus a correction from five features: the drift
itself, seasonality, and the level's deviation from its 3-, 12- and 60-month trailing means.
Depending on their signs these give smoothing, momentum or mean reversion. A ridge penalty shrinks
a series with little evidence towards a random walk with drift.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array_contains,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pandas_udf,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from cyclewatch.functions.dates import month_number

FORECAST_START = date(2025, 1, 1)
HORIZON_MONTHS = 6
MIN_HISTORY_MONTHS = 36
INTERVAL_COVERAGE = 0.8

_SEASON_YEARS = 5
_WARM_UP_MONTHS = 12
_RIDGE_PENALTY = 50

# Down-weight examples far above this multiple of the mean absolute change, such as data errors and rebasings.
_OUTLIER_STEPS = 6

# Intervals use only this many of the latest residuals, since errors grow with a series' level.
_INTERVAL_ERRORS = 72

_HORIZONS = np.arange(1, HORIZON_MONTHS + 1)


def _take_or_nan(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at the given indices, with NaN for out-of-bounds indices."""
    return np.where(
        (indices >= 0) & (indices < len(values)),
        values.take(indices, mode="clip"),
        np.nan,
    )


def _build_features(
    months: np.ndarray, values: np.ndarray, dense_values: np.ndarray
) -> np.ndarray:
    """Build features for each observed month and horizon, using only data up to and including that month."""
    drift = (values - values[0]) / np.maximum(months, 1)
    trend = drift[:, None] * _HORIZONS

    lag_months = months[:, None] - 12 * np.arange(1, _SEASON_YEARS + 1)[:, None, None]
    detrended_changes = (
        _take_or_nan(dense_values, lag_months + _HORIZONS)
        - _take_or_nan(dense_values, lag_months)
        - trend
    )
    seasonality = np.nansum(detrended_changes, axis=0) / np.maximum(
        np.isfinite(detrended_changes).sum(axis=0), 1
    )

    value_sums, month_sums = (
        np.append(0, column.cumsum()) for column in (values, months)
    )

    def gap_to_mean(window: int) -> np.ndarray:
        """Return the drift-adjusted trailing mean minus the current value."""
        start = months.searchsorted(months - window + 1)
        end = np.arange(1, len(months) + 1)
        mean_value = (value_sums[end] - value_sums[start]) / (end - start)
        mean_month = (month_sums[end] - month_sums[start]) / (end - start)
        return (mean_value + drift * (months - mean_month) - values)[:, None]

    horizon_scale = _HORIZONS / HORIZON_MONTHS
    columns = np.broadcast_arrays(
        trend,
        seasonality,
        gap_to_mean(3),
        gap_to_mean(12) * horizon_scale,
        gap_to_mean(60) * horizon_scale,
    )
    return np.stack(columns, axis=-1)


def _forecast(months: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return forecasts for the months after the last observation, and their prediction interval half-widths."""
    scale = np.abs(np.diff(levels)).mean() or 1.0
    months = months - months[0]
    values = (levels - levels[-1]) / scale
    dense_values = np.full(months[-1] + 1, np.nan)
    dense_values[months] = values

    features = _build_features(months, values, dense_values)
    targets = (
        _take_or_nan(dense_values, months[:, None] + _HORIZONS)
        - values[:, None]
        - features[..., 0]
    )
    targets[:_WARM_UP_MONTHS] = np.nan
    has_target = np.isfinite(targets)
    x, y = features[has_target], targets[has_target]
    weighted_xt = x.T / (1 + (y**2 + (x**2).sum(axis=1)) / _OUTLIER_STEPS**2)
    corrections = features @ np.linalg.solve(
        weighted_xt @ x + _RIDGE_PENALTY * np.eye(len(x.T)), weighted_xt @ y
    )

    errors = np.sort(np.abs(targets - corrections)[-_INTERVAL_ERRORS:], axis=0)
    error_quantiles = errors[
        (np.isfinite(errors).sum(axis=0) * INTERVAL_COVERAGE).astype(int), _HORIZONS - 1
    ]
    margins = np.where(
        np.isfinite(error_quantiles), error_quantiles, np.sqrt(_HORIZONS)
    )
    return levels[-1] + (features[-1, :, 0] + corrections[-1]) * scale, margins * scale


def forecast_months(monthly: DataFrame, start: date = FORECAST_START) -> DataFrame:
    """Forecast six months from `start`, with 80% prediction intervals and the `actual` means where available.

    Months from `start` onwards are held out. A series needs at least 36 months of history, including
    the month immediately before `start`.
    """

    @pandas_udf("forecast array<double>, margin array<double>")
    def predict(months: pd.Series, levels: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(_forecast, months, levels)), columns=["forecast", "margin"]
        )

    month = col("month")
    history = when(month < 0, struct(month, col("value").cast("double").alias("level")))
    held_out = when(month.between(0, HORIZON_MONTHS - 1), struct(month, "value"))
    series = (
        monthly.withColumn(
            "month", month_number("month_date") - month_number(lit(start))
        )
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(history)).alias("past"),
            map_from_entries(collect_list(held_out)).alias("actuals"),
        )
        .where((size("past") >= MIN_HISTORY_MONTHS) & array_contains("past.month", -1))
        .withColumn("outlook", predict("past.month", "past.level"))
    )
    month_offset = col("ahead")
    forecast = col("outlook.forecast")[month_offset]
    margin = col("outlook.margin")[month_offset]
    return series.withColumn("ahead", explode(lit(list(range(HORIZON_MONTHS))))).select(
        "series_id",
        add_months(lit(start), month_offset).alias("month_date"),
        forecast.alias("forecast"),
        (forecast - margin).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
        try_element_at("actuals", month_offset).alias("actual"),
    )
