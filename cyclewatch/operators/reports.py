"""The seven standard reports.

Rules are evaluated on the stored four-decimal values, before rounding for display: inflation of
4.004 shows as 4.00 but is still labelled high. Series are aligned on the exact date, so weekly claims
are null, and the labor grade is weak, in any month that does not start on their weekday.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, when
from pyspark.sql.types import DecimalType

from cyclewatch import indicators
from cyclewatch.functions import labels
from cyclewatch.functions.statistics import paired_offsets, pearson
from cyclewatch.indicators import (
    INFLATION,
    POLICY_RATE,
    RETAIL_SALES,
    SENTIMENT,
    UNEMPLOYMENT,
    Measure,
)
from cyclewatch.operators import align, dashboards
from cyclewatch.operators.ordering import (
    latest_per_group,
    latest_n_per_group,
    with_position,
)

RECENT_START = date(2020, 1, 1)
RECENT_ROWS = 24
CURVE_ROWS = 12
CORRELATION_START = date(2010, 1, 1)
MIN_SERIES_PER_DATE = 4

# Measures for the three recent-history reports. A date is included only if the first measure is present.
INFLATION_MEASURES = (INFLATION, indicators.PCE_INFLATION, POLICY_RATE)
LABOR_MEASURES = (UNEMPLOYMENT, indicators.JOBLESS_CLAIMS, indicators.PAYROLLS)
CONSUMER_MEASURES = (SENTIMENT, RETAIL_SALES, indicators.HOUSING_STARTS)

# The published heading of each report column.
HEADINGS = {
    "snapshot": {
        "title": "Indicator",
        "current_value": "Current Value",
        "units": "Units",
        "mom_change": "MoM Change %",
        "yoy_change": "YoY Change %",
        "status": "Status",
        "as_of_date": "As Of",
    },
    "yield_curve": {
        "observation_date": "Date",
        "yield_spread": "Yield Spread",
        "signal": "Signal",
        "average_3m": "3M Average",
    },
    "inflation": {
        "observation_date": "Date",
        "cpi_yoy": "CPI YoY %",
        "pce_yoy": "PCE YoY %",
        "fed_funds": "Fed Funds %",
        "real_rate": "Real Rate",
        "inflation_status": "Inflation Status",
    },
    "labor": {
        "observation_date": "Date",
        "unemployment": "Unemployment %",
        "weekly_claims": "Weekly Claims",
        "payroll_mom": "Payroll MoM %",
        "labor_market": "Labor Market",
    },
    "consumer": {
        "observation_date": "Date",
        "consumer_sentiment": "Consumer Sentiment",
        "retail_sales_yoy": "Retail Sales YoY %",
        "housing_starts": "Housing Starts (K)",
        "consumer_health": "Consumer Health",
    },
    "cycle_phase": {
        "phase": "Economic Cycle Phase",
        "gdp_growth_yoy": "GDP Growth %",
        "unemployment_rate": "Unemployment %",
        "inflation_yoy": "Inflation %",
        "yield_curve_spread": "Yield Spread",
        "consumer_sentiment": "Consumer Sentiment",
    },
    "correlations": {
        "relationship": "Relationship",
        "correlation": "Correlation",
        "strength": "Strength",
    },
}


class Relationship(NamedTuple):
    """A pair of measures to correlate, and the rules that classify the correlation's strength."""

    name: str
    x: Measure
    y: Measure
    strength: labels.RuleSet


RELATIONSHIPS = (
    Relationship(
        "Unemployment vs Sentiment", UNEMPLOYMENT, SENTIMENT, labels.INVERSE_STRENGTH
    ),
    Relationship(
        "Fed Rate vs Inflation", POLICY_RATE, INFLATION, labels.DIRECT_STRENGTH
    ),
    Relationship(
        "Sentiment vs Retail Sales", SENTIMENT, RETAIL_SALES, labels.DIRECT_STRENGTH
    ),
)
RELATED_MEASURES = tuple(
    dict.fromkeys(m for pair in RELATIONSHIPS for m in (pair.x, pair.y))
)


def rename_to_headings(rows: DataFrame, report_name: str) -> DataFrame:
    """Rename a report's columns to their published headings. Key columns keep their names."""
    return rows.withColumnsRenamed(HEADINGS[report_name])


def round_columns(rows: DataFrame, **scales: int) -> DataFrame:
    """Round the named decimal columns to the given scales, half away from zero, with precision capped at 15."""

    def target_type(name: str) -> DecimalType:
        return DecimalType(min(rows.schema[name].dataType.precision, 15), scales[name])

    return rows.withColumns(
        {name: col(name).cast(target_type(name)) for name in scales}
    )


def real_rate() -> Column:
    """Return the policy rate minus inflation."""
    return col(POLICY_RATE.name) - col(INFLATION.name)


def _get_recent_measures(
    metrics: DataFrame,
    catalog: DataFrame,
    measures: Sequence[Measure],
    since: date,
    count: int,
) -> DataFrame:
    """Return each economy's latest `count` rows where the first measure is present, newest first."""
    pivoted_df = align.pivot(
        metrics.filter(col("observation_date") >= since), catalog, measures
    )
    latest_df = latest_n_per_group(
        align.filter_by_anchor(pivoted_df, measures[0]), count, "economy_id"
    )
    return latest_df.orderBy("economy_id", desc("observation_date"))


def snapshot(metrics: DataFrame, metadata: DataFrame) -> DataFrame:
    """Report the latest value, changes and status of every series, numbered by category and title."""
    numbered_df = with_position(
        dashboards.build_snapshot(metrics, metadata), *dashboards.snapshot_order()
    )
    report_df = numbered_df.select(
        "series_id", "position", *HEADINGS["snapshot"]
    ).orderBy("position")
    return round_columns(report_df, current_value=2, mom_change=2, yoy_change=2)


def yield_curve(
    metrics: DataFrame, catalog: DataFrame, count: int = CURVE_ROWS
) -> DataFrame:
    """Report a recession signal for the latest readings of each yield spread."""
    spreads_df = align.join_catalog(
        metrics, catalog, [indicators.YIELD_SPREAD.indicator]
    )
    latest_df = latest_n_per_group(spreads_df, count, "series_id").select(
        "economy_id",
        "series_id",
        "observation_date",
        col("value").alias("yield_spread"),
        labels.CURVE_SIGNAL.label().alias("signal"),
        col("rolling_avg_3m").alias("average_3m"),
    )
    report_df = latest_df.orderBy("economy_id", "series_id", desc("observation_date"))
    return round_columns(report_df, yield_spread=2, average_3m=2)


def inflation(
    metrics: DataFrame,
    catalog: DataFrame,
    since: date = RECENT_START,
    count: int = RECENT_ROWS,
) -> DataFrame:
    """Report CPI and PCE inflation against the policy rate, with the real rate and an inflation status."""
    report_df = (
        _get_recent_measures(metrics, catalog, INFLATION_MEASURES, since, count)
        .withColumns(
            {
                "real_rate": real_rate(),
                "inflation_status": labels.INFLATION_STATUS.label(),
            }
        )
        .withColumnsRenamed({INFLATION.name: "cpi_yoy", POLICY_RATE.name: "fed_funds"})
    )
    return round_columns(report_df, cpi_yoy=2, pce_yoy=2, fed_funds=2, real_rate=2)


def labor(
    metrics: DataFrame,
    catalog: DataFrame,
    since: date = RECENT_START,
    count: int = RECENT_ROWS,
) -> DataFrame:
    """Report unemployment, jobless claims and payroll growth, with a labor market grade."""
    report_df = (
        _get_recent_measures(metrics, catalog, LABOR_MEASURES, since, count)
        .withColumn("labor_market", labels.LABOR_GRADE.label())
        .withColumnsRenamed(
            {
                UNEMPLOYMENT.name: "unemployment",
                indicators.JOBLESS_CLAIMS.name: "weekly_claims",
            }
        )
    )
    return round_columns(report_df, unemployment=1, weekly_claims=0, payroll_mom=2)


def consumer(
    metrics: DataFrame,
    catalog: DataFrame,
    since: date = RECENT_START,
    count: int = RECENT_ROWS,
) -> DataFrame:
    """Report sentiment, retail sales growth and housing starts, with a consumer health grade."""
    recent_df = _get_recent_measures(metrics, catalog, CONSUMER_MEASURES, since, count)
    report_df = recent_df.withColumn("consumer_health", labels.CONSUMER_GRADE.label())
    return round_columns(
        report_df, consumer_sentiment=1, retail_sales_yoy=2, housing_starts=0
    )


def get_cycle_inputs(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each economy's cycle measures on its latest unemployment date, or nulls if it has none."""
    pivoted_df = align.filter_by_anchor(
        align.pivot(metrics, catalog, indicators.CYCLE_MEASURES), UNEMPLOYMENT
    )
    return align.add_missing_economies(
        latest_per_group(pivoted_df, "economy_id"), catalog
    )


def cycle_phase(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each economy's cycle phase from the readings dated exactly on its latest unemployment date."""
    report_df = get_cycle_inputs(metrics, catalog).select(
        "economy_id",
        col("observation_date").alias("anchor_date"),
        labels.CYCLE_PHASE.label().alias("phase"),
        *indicators.names(indicators.CYCLE_MEASURES),
    )
    return round_columns(
        report_df,
        gdp_growth_yoy=2,
        unemployment_rate=1,
        inflation_yoy=2,
        yield_curve_spread=2,
        consumer_sentiment=1,
    )


def filter_by_coverage(
    metrics: DataFrame,
    catalog: DataFrame,
    since: date = CORRELATION_START,
    min_series: int = MIN_SERIES_PER_DATE,
) -> DataFrame:
    """Return the related measures on dates with readings from at least `min_series` series of any kind."""
    recent_df = metrics.filter(col("observation_date") >= since)
    return align.pivot_all_dates(recent_df, catalog, RELATED_MEASURES).filter(
        col("n_series") >= min_series
    )


def correlate_relationships(pivoted_df: DataFrame) -> DataFrame:
    """Compute the correlation of every relationship in a single pass, returning one row per economy."""
    economy_window = Window.partitionBy("economy_id")
    offset_cols = {}
    for i, pair in enumerate(RELATIONSHIPS):
        offset_cols[f"x{i}"], offset_cols[f"y{i}"] = paired_offsets(
            pair.x.name, pair.y.name, economy_window
        )
    by_economy = pivoted_df.withColumns(offset_cols).groupBy("economy_id")
    return by_economy.agg(
        *(
            pearson(f"x{i}", f"y{i}").alias(pair.name)
            for i, pair in enumerate(RELATIONSHIPS)
        )
    )


def unpivot_relationships(correlations_df: DataFrame) -> DataFrame:
    """Unpivot the relationship columns into one row per economy and relationship."""
    names = [relationship.name for relationship in RELATIONSHIPS]
    return correlations_df.unpivot("economy_id", names, "relationship", "correlation")


def correlations(
    metrics: DataFrame,
    catalog: DataFrame,
    since: date = CORRELATION_START,
    min_series: int = MIN_SERIES_PER_DATE,
) -> DataFrame:
    """Report the three correlations for each economy. An undefined correlation gets the default label."""
    correlations_df = correlate_relationships(
        filter_by_coverage(metrics, catalog, since, min_series)
    )
    unpivoted_df = unpivot_relationships(
        align.add_missing_economies(correlations_df, catalog)
    )
    strength = coalesce(
        *(
            when(col("relationship") == r.name, r.strength.label())
            for r in RELATIONSHIPS
        )
    )
    # Round to 12 decimal places so floating-point error cannot push a correlation of exactly 0.5 above 0.5.
    return (
        unpivoted_df.withColumn(
            "correlation", col("correlation").cast("decimal(13,12)")
        )
        .withColumn("strength", strength)
        .withColumn("correlation", col("correlation").cast("decimal(4,3)"))
    )
