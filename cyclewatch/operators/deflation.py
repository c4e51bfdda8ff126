"""Convert nominal monetary values to constant prices."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    day,
    first,
    max_by,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from cyclewatch.functions.dates import month_start
from cyclewatch.functions.exact import TICKS_PER_UNIT, to_ticks
from cyclewatch.indicators import GDP_GROWTH, INFLATION, RETAIL_SALES
from cyclewatch.operators.align import join_catalog
from cyclewatch.operators.selection import filter_by_indicators, drop_null_values
from cyclewatch.schemas import READING_KEY

# A month has at most 31 readings, so its mean in ticks is an integer when scaled by this factor.
_COMMON_DENOMINATOR = math.lcm(*range(1, 32))


def _compute_price_levels(
    observations: DataFrame, catalog: DataFrame, indicator: str
) -> DataFrame:
    """Return the monthly, complete-quarter and latest-month (`base`) mean prices per economy and `month`."""
    price_series = (
        filter_by_indicators(catalog, [indicator])
        .groupBy("economy_id")
        .agg(F.min("series_id").alias("series_id"))
    )
    monthly_totals = (
        drop_null_values(observations)
        .join(price_series, "series_id")
        .groupBy("economy_id", month_start("observation_date").alias("month"))
        .agg(F.sum(to_ticks("value")).alias("total"), count("*").alias("n"))
    )
    quarter_window = Window.partitionBy("economy_id", trunc("month", "quarter"))
    monthly_mean = col("total") / col("n") / TICKS_PER_UNIT
    # Sum in exact decimals so that means that cancel out give zero, not a small positive residual.
    scaled_sum = F.sum(
        col("total").cast("decimal(19,0)")
        * (_COMMON_DENOMINATOR / col("n")).cast("decimal(14,0)")
    )
    quarterly_mean = scaled_sum.over(quarter_window).cast("double") / (
        3.0 * _COMMON_DENOMINATOR * TICKS_PER_UNIT
    )
    return monthly_totals.select(
        "economy_id",
        "month",
        monthly_mean.alias("monthly"),
        max_by(monthly_mean, "month")
        .over(Window.partitionBy("economy_id"))
        .alias("base"),
        when(count("*").over(quarter_window) == 3, quarterly_mean).alias("quarterly"),
    )


def adjust_for_inflation(
    observations: DataFrame,
    catalog: DataFrame,
    monthly_indicators: Sequence[str] = (RETAIL_SALES.indicator,),
    quarterly_indicators: Sequence[str] = (GDP_GROWTH.indicator,),
    price_indicator: str = INFLATION.indicator,
) -> DataFrame:
    """Restate the given indicators at their economy's latest prices and compute real year-over-year growth.

    `price` is the price level of the reading's month or, for `quarterly_indicators`, the mean of the
    quarter's three months. If an economy has several price series, the one with the lowest id is used.
    `real_value` is null unless both `price` and the latest price are known and positive.
    `real_growth_yoy` compares with the same calendar day one year earlier.
    """
    obs_date = col("observation_date")
    price = col("price")
    is_quarterly = col("indicator").isin(*quarterly_indicators)
    readings = join_catalog(
        drop_null_values(observations),
        catalog,
        [*monthly_indicators, *quarterly_indicators],
    )
    same_day_window = Window.partitionBy(
        "series_id", month(obs_date), day(obs_date)
    ).orderBy(year(obs_date))
    prior_year_value = first("real_value").over(same_day_window.rangeBetween(-1, -1))
    return (
        readings.withColumn("month", month_start("observation_date"))
        .join(
            _compute_price_levels(observations, catalog, price_indicator),
            ["economy_id", "month"],
            "left",
        )
        .withColumn(
            "price", when(is_quarterly, col("quarterly")).otherwise(col("monthly"))
        )
        .withColumn(
            "real_value",
            when((price > 0) & (col("base") > 0), col("value") * col("base") / price),
        )
        .withColumn(
            "real_growth_yoy", (try_divide("real_value", prior_year_value) - 1) * 100
        )
        .select(
            "economy_id",
            *READING_KEY,
            "value",
            "price",
            "real_value",
            "real_growth_yoy"
        )
    )
