"""Jobs for per-series metrics, resampling, smoothing and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cyclewatch.operators import (
    deflation,
    level_shifts,
    lookback,
    metrics,
    quality,
    resample,
    rules,
    smoothing,
)
from cyclewatch.operators.selection import filter_by_series
from cyclewatch.sources.inputs import Inputs


def calculated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MoM and YoY percent changes, two rolling means, a z-score and a percentile for each reading."""
    return metrics.derive_metrics(
        Inputs(spark, data_dir).observations.drop("created_at")
    )


def calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-based changes and rolling means, which stay correct at any frequency and across gaps."""
    return lookback.compute_calendar_metrics(Inputs(spark, data_dir).observations)


def inflation_adjusted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate output and retail sales to constant prices and compute real year-over-year growth."""
    inputs = Inputs(spark, data_dir)
    return deflation.adjust_for_inflation(inputs.observations, inputs.catalog)


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's point-in-time z-score and percentile to avoid look-ahead bias in backtests."""
    return lookback.without_hindsight(Inputs(spark, data_dir).observations)


def lagged_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its series' values lagged by 1 and 12 rows."""
    return metrics.with_lagged_levels(Inputs(spark, data_dir).observations)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored series: count, date range, mean, dispersion, minimum and maximum."""
    return metrics.profile_series(Inputs(spark, data_dir).observations)


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading using the first matching rule in the user's rule table."""
    inputs = Inputs(spark, data_dir)
    return rules.apply_rules(
        calculated_metrics(spark, data_dir), inputs.catalog, inputs.label_rules
    )


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample series of any frequency to monthly means of value and YoY change, from 2015 onward."""
    return resample.monthly_metrics(calculated_metrics(spark, data_dir))


def resample_quarter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by quarter and by year into mean, sum, first, last, minimum and maximum values."""
    return resample.period_summaries(Inputs(spark, data_dir).observations)


def forward_fill_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series to a complete monthly grid, forward-filling values for up to three months."""
    return resample.monthly_grid(Inputs(spark, data_dir).observations)


def interpolate_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample quarterly and annual series to monthly frequency using linear interpolation."""
    inputs = Inputs(spark, data_dir)
    low_frequency_series = inputs.metadata.filter(col("frequency").isin("Q", "A"))
    return resample.interpolate_monthly(
        filter_by_series(inputs.observations, low_frequency_series)
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust the monthly series that the source delivers unadjusted."""
    inputs = Inputs(spark, data_dir)
    is_monthly_nsa = (col("frequency") == "M") & (col("seasonal_adjustment") == "NSA")
    return smoothing.adjust_seasonally(
        filter_by_series(inputs.observations, inputs.metadata.filter(is_monthly_nsa))
    )


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trend of each monthly and quarterly series; the residual is its cyclical component."""
    inputs = Inputs(spark, data_dir)
    return smoothing.extract_trend(inputs.observations, inputs.metadata)


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' exponential moving averages, the recursive counterparts of the two rolling means."""
    return smoothing.smooth_exponentially(Inputs(spark, data_dir).observations)


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at persistent level shifts, which distort its full-history scores."""
    return level_shifts.segment_series(Inputs(spark, data_dir).observations)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing periods within each series, which silently misalign its row-based metrics."""
    inputs = Inputs(spark, data_dir)
    return quality.find_gaps(inputs.observations, inputs.metadata)


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stored series' staleness, in days and in multiples of its typical reporting interval."""
    inputs = Inputs(spark, data_dir)
    return quality.measure_freshness(inputs.observations, inputs.metadata)


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose change from the previous value is an outlier for the series."""
    return quality.find_spikes(Inputs(spark, data_dir).observations)


def decimal_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with a likely misplaced decimal point and suggest corrected values."""
    return quality.find_slips(Inputs(spark, data_dir).observations)


def frequency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with an incorrect or missing declared frequency, which affects gap checks and smoothing."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_frequencies(inputs.observations, inputs.metadata)
