"""Filters for rows and series."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

SeriesSelector = DataFrame | Iterable[str] | str | None


def drop_null_values(observations: DataFrame) -> DataFrame:
    """Drop observations whose `value` is null."""
    return observations.filter(col("value").isNotNull())


def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Keep rows whose `series_id` appears in `series`."""
    return df.join(series.select("series_id"), "series_id", "left_semi")


def filter_partitioned_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Filter like `filter_by_series`, for a DataFrame that is already partitioned by series.

    Spark would push a semi-join below the existing shuffle, adding another shuffle with a few large tasks.
    """
    return df.join(series.select("series_id").distinct(), "series_id").select(
        df.columns
    )


def filter_by_series_and_dates(
    df: DataFrame,
    series: SeriesSelector = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Filter rows by series and an inclusive date range. Omitted arguments apply no filter.

    IDs must match exactly, and an empty list returns no rows. Pass large sets of IDs as a DataFrame.
    """
    if isinstance(series, DataFrame):
        df = filter_by_series(df, series)
    elif series is not None:
        df = df.filter(
            col("series_id").isin([series] if isinstance(series, str) else list(series))
        )
    if first is not None:
        df = df.filter(col("observation_date") >= first)
    return df if last is None else df.filter(col("observation_date") <= last)


def filter_by_indicators(catalog: DataFrame, indicators: Iterable[str]) -> DataFrame:
    """Filter the catalog to series mapped to one of the given indicators."""
    return catalog.filter(col("indicator").isin(*indicators))
