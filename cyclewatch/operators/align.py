"""Align each economy's series by date and pivot them into wide tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, last, when

from cyclewatch.functions.windows import date_ordered_window
from cyclewatch.indicators import Measure
from cyclewatch.operators.metrics import find_overflowing_series
from cyclewatch.operators.selection import (
    filter_by_series,
    filter_by_indicators,
    drop_null_values,
)

ECONOMY_DATE_KEY = ["economy_id", "observation_date"]


def join_catalog(
    df: DataFrame, catalog: DataFrame, indicators: Iterable[str] | None = None
) -> DataFrame:
    """Inner join the catalog to add `economy_id` and `indicator`, optionally filtering by `indicators`."""
    selected_series = (
        catalog if indicators is None else filter_by_indicators(catalog, indicators)
    )
    return df.join(
        selected_series.select("series_id", "economy_id", "indicator"), "series_id"
    )


def measure_columns(measures: Sequence[Measure]) -> list[Column]:
    """Build one pivot aggregate per measure, taking the maximum when several series share an indicator."""
    return [
        F.max(when(col("indicator") == indicator, col(metric))).alias(name)
        for name, indicator, metric in measures
    ]


def pivot(
    metrics: DataFrame, catalog: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Pivot measures by economy and exact date, for dates where at least one of their series has a row."""
    joined_df = join_catalog(
        metrics, catalog, [measure.indicator for measure in measures]
    )
    return joined_df.groupBy(*ECONOMY_DATE_KEY).agg(*measure_columns(measures))


def pivot_all_dates(
    metrics: DataFrame, catalog: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Like `pivot`, but include dates from all of the economy's series and count those series in `n_series`."""
    by_date = join_catalog(metrics, catalog).groupBy(*ECONOMY_DATE_KEY)
    return by_date.agg(*measure_columns(measures), count("*").alias("n_series"))


def unpivot(wide_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Unpivot a wide table into `measure` and `value` rows, dropping null values."""
    long_df = wide_df.unpivot(
        ECONOMY_DATE_KEY, [measure.name for measure in measures], "measure", "value"
    )
    return long_df.filter(col("value").isNotNull())


def filter_by_anchor(wide_df: DataFrame, anchor: Measure) -> DataFrame:
    """Keep the rows of a wide table where the anchor measure is not null."""
    return wide_df.filter(col(anchor.name).isNotNull())


def carry_forward(wide_df: DataFrame, measure: Measure, max_rows: int) -> DataFrame:
    """Forward-fill nulls within each economy, at most `max_rows` rows past the last non-null value."""
    fill_window = date_ordered_window("economy_id").rowsBetween(-max_rows, 0)
    return wide_df.withColumn(
        measure.name, last(measure.name, ignorenulls=True).over(fill_window)
    )


def get_anchor_dates(
    observations: DataFrame, catalog: DataFrame, indicator: str
) -> DataFrame:
    """Return each economy's latest date with metrics for the indicator, as `anchor_date`."""
    non_null_df = drop_null_values(
        filter_by_series(observations, filter_by_indicators(catalog, [indicator]))
    )
    latest_dates = non_null_df.groupBy("series_id").agg(
        F.max("observation_date").alias("anchor_date")
    )
    valid_df = latest_dates.join(
        find_overflowing_series(non_null_df), "series_id", "left_anti"
    )
    return (
        join_catalog(valid_df, catalog)
        .groupBy("economy_id")
        .agg(F.max("anchor_date").alias("anchor_date"))
    )


def filter_to_anchor_date(
    metrics: DataFrame, catalog: DataFrame, anchor_dates: DataFrame
) -> DataFrame:
    """Keep the rows of all series whose date equals their economy's `anchor_date`."""
    lookup_df = catalog.join(anchor_dates, "economy_id").select(
        "series_id", "economy_id", "indicator", "anchor_date"
    )
    # Use datediff because a direct equality would become a join key and shuffle the metrics a second time.
    matched_df = metrics.join(lookup_df, "series_id").filter(
        datediff("observation_date", "anchor_date") == 0
    )
    return matched_df.select(
        *ECONOMY_DATE_KEY, *metrics.drop("observation_date").columns, "indicator"
    )


def add_missing_economies(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a row of nulls for each economy in the catalog that is missing from `df`."""
    return catalog.select("economy_id").distinct().join(df, "economy_id", "left")
