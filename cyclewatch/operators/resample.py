"""Resample time series to other frequencies."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from cyclewatch.functions import exact
from cyclewatch.functions.dates import month_number, month_start
from cyclewatch.functions.windows import date_ordered_window
from cyclewatch.operators.selection import drop_null_values
from cyclewatch.sources.sizing import spread

MONTHLY_START = date(2015, 1, 1)
FILL_MONTHS = 3


def _explode_months(start: Column, end: Column) -> Column:
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))


def monthly_means(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Average `value` and `extra_cols` per series and observed month, to eight decimal places."""
    by_month = drop_null_values(df).groupBy(
        "series_id", month_start("observation_date").alias("month_date")
    )
    means = (exact.period_mean(name).alias(name) for name in ("value", *extra_cols))
    return by_month.agg(count("*").alias("n_rows"), *means)


def monthly_metrics(metrics: DataFrame, since: date = MONTHLY_START) -> DataFrame:
    """Compute monthly means of `value` and `yoy_change` (the mean of changes, not the change of means)."""
    return monthly_means(metrics.filter(col("observation_date") >= since), "yoy_change")


def monthly_grid(observations: DataFrame, fill_months: int = FILL_MONTHS) -> DataFrame:
    """Return every month from a series' first to its last, forward-filling means for up to `fill_months`.

    `source_month` is the month that a value comes from. Both are null beyond the fill limit.
    """
    next_observed_month = lead("source_month").over(
        Window.partitionBy("series_id").orderBy("source_month")
    )
    observed_df = (
        monthly_means(spread(observations, "series_id"))
        .withColumnRenamed("month_date", "source_month")
        .withColumn(
            "until", coalesce(add_months(next_observed_month, -1), "source_month")
        )
    )
    grid_df = observed_df.withColumn(
        "month_date", _explode_months(col("source_month"), col("until"))
    )
    within_limit = (
        month_number("month_date") - month_number("source_month") <= fill_months
    )
    filled_cols = (
        when(within_limit, col(name)).alias(name) for name in ("value", "source_month")
    )
    return grid_df.select("series_id", "month_date", *filled_cols)


def period_summaries(
    observations: DataFrame, grains: tuple[str, ...] = ("quarter", "year")
) -> DataFrame:
    """Compute the count, total, mean, open, close, min and max per series and calendar period."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            trunc("observation_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    readings_df = drop_null_values(observations).withColumn(
        "ticks", exact.to_ticks("value")
    )
    return (
        readings_df.select("*", inline(array(*periods)))
        .groupBy("series_id", "grain", "period_start")
        .agg(
            count("*").alias("n_values"),
            exact.from_ticks(F.sum("ticks"), "decimal(25,4)").alias("total"),
            exact.mean_of_ticks(F.sum("ticks"), count("*")).alias("mean_value"),
            min_by("value", "observation_date").alias("open_value"),
            max_by("value", "observation_date").alias("close_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def interpolate_monthly(observations: DataFrame) -> DataFrame:
    """Linearly interpolate a value for the first day of each month, without extrapolating."""
    reading_date = col("observation_date")
    readings_df = drop_null_values(observations).withColumn(
        "ticks", exact.to_ticks("value").cast("decimal(15,0)")
    )
    # Each interval runs up to, but excludes, the next reading. The last reading covers only its own date.
    intervals_df = readings_df.withColumns(
        {
            "next_day": coalesce(
                lead(reading_date).over(date_ordered_window()),
                date_add(reading_date, 1),
            ),
            "next_ticks": coalesce(lead("ticks").over(date_ordered_window()), "ticks"),
            "first_month": date_add(last_day(date_sub(reading_date, 1)), 1),
        }
    )
    grid_df = intervals_df.filter(col("first_month") < col("next_day")).withColumn(
        "month_date", _explode_months(col("first_month"), date_sub("next_day", 1))
    )
    days_elapsed = datediff("month_date", reading_date)
    days_left = datediff("next_day", "month_date")
    ticks = exact.rounded_divide(
        col("ticks") * days_left + col("next_ticks") * days_elapsed,
        days_elapsed + days_left,
    )
    return grid_df.select(
        "series_id",
        "month_date",
        exact.from_ticks(ticks).alias("value"),
        (days_elapsed > 0).alias("interpolated"),
    )
