"""Compute the six standard metrics for each reading, and other row-based statistics per series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    greatest,
    lag,
    least,
    lit,
    nullifzero,
    rank,
    row_number,
    sqrt,
    try_divide,
    when,
)

from cyclewatch.functions import exact
from cyclewatch.functions.statistics import (
    exact_moment_terms,
    approx_z_score_ticks,
    z_score,
)
from cyclewatch.functions.windows import date_ordered_window, cumulative_window, whole
from cyclewatch.operators.selection import filter_by_series, drop_null_values
from cyclewatch.schemas import RATIO
from cyclewatch.sources.scratch import materialize
from cyclewatch.sources.sizing import spread

# Window size of each rolling mean in rows, including the current row.
ROLLING_ROWS = {"rolling_avg_3m": 3, "rolling_avg_12m": 12}

# A percent change column can only store magnitudes below one million percent.
CHANGE_LIMIT = 10 ** (RATIO.precision - RATIO.scale)


def _change_bases(
    date_window: WindowSpec, year_rows: int | None = None
) -> dict[str, Column]:
    """Return the lagged base values for the two percent changes. Requires a `ticks` column."""

    def lag_ticks(periods: int) -> Column:
        return lag("ticks", periods).over(date_window)

    default_year_ago = when(
        F.count("*").over(whole(date_window)) > 12, lag_ticks(12)
    ).otherwise(lag_ticks(4))
    return {
        "previous": lag_ticks(1),
        "year_ago": default_year_ago if year_rows is None else lag_ticks(year_rows),
    }


def _with_changes(df: DataFrame) -> DataFrame:
    """Add both percent changes in ticks, and an `overflows` flag set if either is too large for its column."""
    changes = {
        "mom_ticks": exact.percent_change_ticks(col("ticks"), col("previous")),
        "yoy_ticks": exact.percent_change_ticks(col("ticks"), col("year_ago")),
    }
    max_abs_change = greatest(F.abs("mom_ticks"), F.abs("yoy_ticks"), lit(0))
    overflows = max_abs_change >= CHANGE_LIMIT * exact.TICKS_PER_UNIT
    return df.withColumns(changes).withColumn("overflows", overflows)


def derive_metrics(
    observations: DataFrame,
    by: Sequence[str] = ("series_id",),
    year_rows: int | None = None,
    storable: bool = True,
) -> DataFrame:
    """Add the six metrics to the non-null observations, using a single shuffle.

    Lags and rolling means are row-based, not calendar-based, so `mom_change` of a daily series is day
    over day. `yoy_change` lags by `year_rows`, which defaults to 12 if the series has more than 12 rows
    and to 4 otherwise, regardless of frequency: for a long quarterly series it spans three years.
    `z_score` and `percentile_rank` are computed over the whole series, including later rows.

    If `storable` is true, any series with a change that overflows the warehouse column is dropped
    entirely. Otherwise all series are kept and the changes use a wider type.

    Windows whose metrics the caller does not use are pruned from the plan.
    """
    date_window = date_ordered_window(*by)
    series_window = whole(date_window)
    value_window = Window.partitionBy(*by).orderBy("value")

    readings = spread(
        drop_null_values(observations), *(["series_id"] if "series_id" in by else by)
    )
    # The default frame includes all tied rows, so this is their minimum rank plus their maximum rank.
    ranked = readings.withColumn(
        "doubled_rank", rank().over(value_window) + F.count("*").over(value_window)
    )
    ticks, offset = col("ticks"), col("offset")
    lagged = ranked.withColumn("ticks", exact.to_ticks("value")).withColumns(
        {
            **_change_bases(date_window, year_rows),
            "n": F.count("*").over(series_window),
            "row": row_number().over(date_window),
            "offset": ticks - first(ticks).over(series_window),
            **{
                name: ticks - lag(ticks, periods, 0).over(date_window)
                for name, periods in ROLLING_ROWS.items()
            },
        }
    )
    # Compute each rolling sum as a running total of the value entering the window minus the one
    # leaving it. Spark would recompute a sliding frame for every row.
    summed = _with_changes(lagged).withColumns(
        {
            "dropped": F.max("overflows").over(series_window),
            **{
                name: F.sum(term).over(series_window)
                for name, term in exact_moment_terms(offset).items()
            },
            **{
                name: F.sum(name).over(cumulative_window(date_window))
                for name in ROLLING_ROWS
            },
        }
    )

    def rolling_mean(name: str) -> Column:
        row_count = least("row", lit(ROLLING_ROWS[name]))
        return exact.from_ticks(exact.rounded_divide(col(name), row_count)).alias(name)

    def pct_change(change_col: str, base_col: str) -> Column:
        return (
            exact.from_ticks(col(change_col), RATIO)
            if storable
            else exact.percent_change(ticks, col(base_col))
        )

    filtered = summed.filter(~col("dropped")) if storable else summed
    return filtered.withColumn(
        "rough_z", approx_z_score_ticks(offset, col("n"))
    ).select(
        *observations.columns,
        pct_change("mom_ticks", "previous").alias("mom_change"),
        pct_change("yoy_ticks", "year_ago").alias("yoy_change"),
        *map(rolling_mean, ROLLING_ROWS),
        z_score(col("rough_z"), offset, col("n")).alias("z_score"),
        exact.percentile_of_rank(col("doubled_rank"), col("n")).alias(
            "percentile_rank"
        ),
    )


def find_overflow_candidates(readings: DataFrame) -> DataFrame:
    """Return the series whose range of magnitudes is wide enough for a percent change to overflow.

    This prefilter shuffles one row per series and lets nearly all series skip the exact check.
    """
    abs_value = F.abs(col("value").cast("double"))
    ranges = readings.groupBy("series_id").agg(
        F.max(abs_value).alias("largest"),
        F.min(nullifzero(abs_value)).alias("smallest"),
    )
    ratio_threshold = CHANGE_LIMIT // 100 - 2
    return ranges.filter(col("largest") > col("smallest") * ratio_threshold).select(
        "series_id"
    )


def find_overflowing_rows(observations: DataFrame) -> DataFrame:
    """Return the observations whose percent change overflows, causing `derive_metrics` to drop their series."""
    readings = drop_null_values(observations).withColumn(
        "ticks", exact.to_ticks("value")
    )
    changes = _with_changes(readings.withColumns(_change_bases(date_ordered_window())))
    return changes.filter("overflows").select(observations.columns)


def find_overflowing_series(observations: DataFrame) -> DataFrame:
    """Return the series that `derive_metrics` drops, with the `count` of overflowing rows in each."""
    candidates = materialize(find_overflow_candidates(observations), "suspects")
    return (
        find_overflowing_rows(filter_by_series(observations, candidates))
        .groupBy("series_id")
        .count()
    )


def with_lagged_levels(observations: DataFrame) -> DataFrame:
    """Return each non-null value with its 1-row and 12-row lags."""
    return drop_null_values(observations).select(
        "series_id",
        "observation_date",
        "value",
        lag("value", 1).over(date_ordered_window()).alias("prev_month"),
        lag("value", 12).over(date_ordered_window()).alias("prev_year"),
    )


def profile_series(observations: DataFrame) -> DataFrame:
    """Compute the row counts, date range, min, max, mean and sample standard deviation of each series."""
    date_with_value = when(col("value").isNotNull(), col("observation_date"))
    ticks = exact.to_ticks("value").cast("decimal(15,0)")
    aggregates = observations.groupBy("series_id").agg(
        F.count("value").alias("n_values"),
        count_if(col("value").isNull()).alias("n_missing"),
        F.min(date_with_value).alias("first_date"),
        F.max(date_with_value).alias("latest_date"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(ticks).alias("total"),
        F.sum(ticks * ticks).alias("squares"),
    )
    # Centre the sum of squares in integer arithmetic to avoid catastrophic cancellation with a large mean.
    count, total = col("n_values"), col("total")
    int_mean = exact.truncating_divide(total, count)
    remainder = (total % count).cast("long")
    sum_sq_deviations = (col("squares") - (total + remainder) * int_mean).cast(
        "double"
    ) - remainder**2 / count
    return aggregates.withColumns(
        {
            "mean_value": exact.mean_of_ticks(total, count),
            "std_value": sqrt(try_divide(sum_sq_deviations, count - 1))
            / exact.TICKS_PER_UNIT,
        }
    ).drop("total", "squares")
