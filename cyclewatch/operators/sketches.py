"""Approximate aggregates over groups too large to sort. Only fixed-size sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from cyclewatch.functions.exact import from_ticks, to_ticks
from cyclewatch.operators.align import join_catalog
from cyclewatch.operators.selection import drop_null_values
from cyclewatch.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Quantile sketches have a relative rank error of about 1 / accuracy to 2 / accuracy.
QUANTILE_ACCURACY = 5000

# Each group is split into 2^8 equal-frequency bins, each 0.4 percentage points wide.
BIN_BITS = 8

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
REGISTER_BITS = 14


def _pool_by_indicator(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    joined_df = join_catalog(
        drop_null_values(observations), catalog.filter(col("indicator").isNotNull())
    )
    return joined_df.withColumn("ticks", to_ticks("value"))


def yearly_quantiles(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate five quantiles per indicator and year across all economies. Each is an observed value."""
    estimates = percentile_approx("ticks", list(QUANTILES.values()), QUANTILE_ACCURACY)
    yearly_df = (
        _pool_by_indicator(observations, catalog)
        .groupBy("indicator", year("observation_date").alias("year"))
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
    )
    quantile_cols = {
        name: from_ticks(col("estimates")[i]) for i, name in enumerate(QUANTILES)
    }
    return yearly_df.withColumns(quantile_cols).drop("estimates")


def pooled_percentiles(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each reading's percentile among all readings of its indicator, to within 0.3 points."""
    n_bins = 2**BIN_BITS
    pooled_df = _pool_by_indicator(observations, catalog)
    probabilities = expr(f"array({', '.join(f'{i / n_bins}D' for i in range(n_bins))})")
    edges_df = pooled_df.groupBy("indicator").agg(
        percentile_approx("ticks", probabilities, QUANTILE_ACCURACY).alias("edges")
    )
    # Sketches depend on row order, so materialize the bin edges to keep them stable across task retries.
    binned_df = pooled_df.join(materialize(edges_df, "edges"), "indicator").withColumn(
        "bin", lit(0)
    )
    for bit in reversed(range(BIN_BITS)):
        candidate_bin = col("bin") + 2**bit
        at_or_above_edge = col("edges")[candidate_bin] <= col("ticks")
        binned_df = binned_df.withColumn(
            "bin", when(at_or_above_edge, candidate_bin).otherwise(col("bin"))
        )
    percentile = (col("bin") + 0.5) * (100 / n_bins)
    return binned_df.select(
        "series_id",
        "observation_date",
        "indicator",
        "value",
        percentile.alias("pooled_percentile"),
    )


def feed_coverage(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and readings per fetch day, per fetch month and overall.

    Sketches are built once, by day; the monthly and overall estimates are unions of the daily sketches.
    """
    distinct_keys = {
        "approx_series": ["series_id"],
        "approx_keys": ["series_id", "observation_date"],
    }
    sketches = (
        hll_sketch_agg(xxhash64(*columns), REGISTER_BITS).alias(name)
        for name, columns in distinct_keys.items()
    )
    daily_df = (
        feed.filter(col("series_id").isNotNull() & col("observation_date").isNotNull())
        .groupBy(to_date("fetched_at").alias("day"))
        .agg(count("*").alias("n_rows"), *sketches)
        .withColumn("month", trunc("day", "month"))
    )
    totals = (
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in distinct_keys
        ),
    )
    # Unlike a rollup's grand total, a global aggregate returns a row for empty input. Both branches share one shuffle.
    subtotals_df = daily_df.groupingSets(
        [["month", "day"], ["month"]], "month", "day"
    ).agg(*totals)
    coverage_df = subtotals_df.unionByName(
        daily_df.agg(*totals), allowMissingColumns=True
    )
    grain = (
        when(col("day").isNotNull(), "day")
        .when(col("month").isNotNull(), "month")
        .otherwise("all")
    )
    return coverage_df.select(
        grain.alias("grain"),
        coalesce("day", "month").alias("period_start"),
        "n_rows",
        *distinct_keys,
    )
