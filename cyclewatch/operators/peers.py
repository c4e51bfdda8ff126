"""Cross-series and cross-economy aggregates: diffusion indexes, rankings and bloc averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, lag, when

from cyclewatch.functions.exact import percentile_of_rank
from cyclewatch.indicators import HEADLINE_MEASURES, Measure
from cyclewatch.operators.align import unpivot, join_catalog
from cyclewatch.operators.ordering import with_ranks


def compute_diffusion_index(monthly_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the percentage of each economy's series whose monthly mean rose. Flat series count as half."""
    month_window = Window.partitionBy("series_id").orderBy("month_date")
    is_consecutive = lag("month_date").over(month_window) == add_months(
        "month_date", -1
    )
    lagged_df = monthly_df.withColumn(
        "before", when(is_consecutive, lag("value").over(month_window))
    )
    current = col("value")
    previous = col("before")
    n_rising = count_if(current > previous)
    n_flat = count_if(current == previous)
    return (
        join_catalog(lagged_df.filter(previous.isNotNull()), catalog)
        .groupBy("economy_id", "month_date")
        .agg(
            n_rising.alias("n_rising"),
            n_flat.alias("n_flat"),
            count_if(current < previous).alias("n_falling"),
            ((100 * n_rising + 50 * n_flat) / count("*")).alias("diffusion"),
        )
    )


def rank_economies(
    dashboard: DataFrame, measures: Sequence[Measure] = HEADLINE_MEASURES
) -> DataFrame:
    """Compute each economy's rank and percentile among all economies, per month and measure."""
    unpivoted_df = unpivot(dashboard, measures)
    ranked_df = with_ranks(
        unpivoted_df, ["observation_date", "measure"], "value", tiebreak="economy_id"
    )
    group_size = col("group_size")
    first_rank = col("first_rank")
    last_rank = col("last_rank")
    return ranked_df.select(
        *unpivoted_df.columns,
        group_size.alias("n_economies"),
        (group_size - last_rank + 1).alias("rank_from_top"),
        percentile_of_rank(first_rank + last_rank, group_size).alias("percentile_rank"),
    )


def average_blocs(
    dashboard: DataFrame,
    economies: DataFrame,
    measures: Sequence[Measure] = HEADLINE_MEASURES,
) -> DataFrame:
    """Compute the min, max and population-weighted mean of each bloc's members, per month and measure."""
    weight = when(col("population") > 0, col("population").cast("double"))
    return (
        unpivot(dashboard, measures)
        .join(economies.filter(col("bloc_id").isNotNull()), "economy_id")
        .groupBy("bloc_id", "observation_date", "measure")
        .agg(
            count("*").alias("n_economies"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum(weight * col("value")) / F.sum(weight)).alias("weighted_mean"),
        )
    )
