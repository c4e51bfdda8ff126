"""Individual load and report steps, exposed as standalone jobs.

Use these to inspect intermediate results when debugging a report value. Each step executes only
the windows and joins required for its own output columns.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cyclewatch import indicators
from cyclewatch.functions.labels import SNAPSHOT_STATUS
from cyclewatch.functions.parsing import is_number
from cyclewatch.functions.statistics import finite_or_null
from cyclewatch.indicators import GDP_GROWTH, INFLATION, POLICY_RATE, UNEMPLOYMENT
from cyclewatch.operators import align, dashboards, feed, ordering, reports
from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.operators.selection import (
    SeriesSelector,
    filter_by_series_and_dates,
    filter_partitioned_by_series,
    drop_null_values,
)
from cyclewatch.plans.common import load_metrics_and_catalog
from cyclewatch.plans.dashboards import current_snapshot, dashboard_wide
from cyclewatch.plans.reports import report_snapshot
from cyclewatch.plans.series import calculated_metrics
from cyclewatch.schemas import CALCULATED_METRICS, READING_KEY
from cyclewatch.sources.inputs import Inputs
from cyclewatch.warehouse.outputs import EXPORT_START

# Cleaning


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw strings alongside its parsed date and numeric value."""
    parsed = feed.parse_feed(Inputs(spark, data_dir).feed)
    return parsed.select(
        "seq", "series_id", "date_text", "value_text", "observation_date", "value"
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed rows whose value is missing or cannot be parsed as a storable number."""
    return drop_null_values(coerce_types(spark, data_dir)).drop(
        "date_text", "value_text"
    )


def scrub_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed value to an unrounded double, replacing NaN and infinite values with null."""
    finite_value = finite_or_null(
        when(is_number(col("value")), col("value").try_cast("double"))
    )
    raw_feed = Inputs(spark, data_dir).feed
    return raw_feed.select(
        "seq",
        "series_id",
        col("value").alias("value_text"),
        finite_value.alias("number"),
    )


# Metrics


def _select_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    metrics = derive_metrics(Inputs(spark, data_dir).observations, storable=False)
    return metrics.select(*READING_KEY, "value", metric)


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's percent change from the previous reading."""
    return _select_metric(spark, data_dir, "mom_change")


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's percent change at a lag of 12 rows, or 4 rows for a short series."""
    return _select_metric(spark, data_dir, "yoy_change")


def rolling_avg_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean over the current reading and up to 2 preceding readings."""
    return _select_metric(spark, data_dir, "rolling_avg_3m")


def rolling_avg_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean over the current reading and up to 11 preceding readings."""
    return _select_metric(spark, data_dir, "rolling_avg_12m")


def z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's z-score within its series, using the sample standard deviation."""
    return _select_metric(spark, data_dir, "z_score")


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's percentile rank within its series, using the average rank for ties."""
    return _select_metric(spark, data_dir, "percentile_rank")


def storage_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the metrics to the columns and decimal scales of the warehouse schema."""
    return derive_metrics(Inputs(spark, data_dir).observations).to(CALCULATED_METRICS)


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a snapshot status label to every reading, not just the latest."""
    return z_score(spark, data_dir).withColumn("status", SNAPSHOT_STATUS.label())


# Row selection


def slice_series(
    spark: SparkSession,
    data_dir: str,
    series: SeriesSelector = None,
    first: date | None = EXPORT_START,
    last: date | None = None,
) -> DataFrame:
    """Return metrics filtered by series and date range, defaulting to catalog series from 2010 onward."""
    inputs = Inputs(spark, data_dir)
    metrics = derive_metrics(
        filter_by_series_and_dates(inputs.observations.drop("created_at"), series)
    )
    return filter_by_series_and_dates(
        (
            filter_partitioned_by_series(metrics, inputs.catalog)
            if series is None
            else metrics
        ),
        first=first,
        last=last,
    )


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics row for each series."""
    return ordering.latest_per_group(calculated_metrics(spark, data_dir), "series_id")


def latest_n(
    spark: SparkSession, data_dir: str, count: int = reports.CURVE_ROWS
) -> DataFrame:
    """Return the latest `count` metrics rows for each series (12 by default)."""
    return ordering.latest_n_per_group(
        calculated_metrics(spark, data_dir), count, "series_id"
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's latest unemployment date, used as the cycle report's anchor date."""
    inputs = Inputs(spark, data_dir)
    return align.get_anchor_dates(
        inputs.observations, inputs.catalog, UNEMPLOYMENT.indicator
    )


def rows_at_anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics rows dated exactly on their economy's latest unemployment date."""
    return align.filter_to_anchor_date(
        *load_metrics_and_catalog(spark, data_dir), latest_date(spark, data_dir)
    )


def join_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each non-null reading with its series' title, units and category."""
    inputs = Inputs(spark, data_dir)
    enriched = drop_null_values(inputs.observations).join(inputs.metadata, "series_id")
    return enriched.select(*READING_KEY, "value", "title", "units", "category")


# Series alignment


def pivot_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all 12 dashboard and report measures by economy and exact date."""
    measures = (
        *indicators.DASHBOARD_MEASURES,
        indicators.PCE_INFLATION,
        indicators.PAYROLLS,
    )
    return align.pivot(*load_metrics_and_catalog(spark, data_dir, measures), measures)


def pivot_single_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded cycle report inputs, one row per economy, including economies with no data."""
    cycle_inputs = reports.get_cycle_inputs(
        *load_metrics_and_catalog(spark, data_dir, indicators.CYCLE_MEASURES)
    )
    return cycle_inputs.drop("observation_date")


def require_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the pivoted measures to dates that have an unemployment rate."""
    return align.filter_by_anchor(pivot_by_date(spark, data_dir), UNEMPLOYMENT)


def real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the real rate (policy rate minus inflation) over each economy's full history."""
    measures = (POLICY_RATE, INFLATION)
    pivoted = align.pivot(
        *load_metrics_and_catalog(spark, data_dir, measures), measures
    )
    return pivoted.withColumn("real_rate", reports.real_rate())


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill GDP growth as in the monthly dashboard, keeping the original values in `reported`."""
    monthly_growth = dashboards.monthly_measures(
        *load_metrics_and_catalog(spark, data_dir), [GDP_GROWTH]
    )
    with_reported = monthly_growth.withColumn("reported", col(GDP_GROWTH.name))
    return align.carry_forward(with_reported, GDP_GROWTH, dashboards.GROWTH_FILL_ROWS)


# Correlations


def coverage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to dates with data for at least four series, as used by the correlation report."""
    return reports.filter_by_coverage(*load_metrics_and_catalog(spark, data_dir))


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each economy's three unrounded correlations in wide format."""
    return reports.correlate_relationships(coverage_filter(spark, data_dir))


def stack_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each economy's three unrounded correlations to one row per correlation."""
    return reports.unpivot_relationships(pair_correlation(spark, data_dir))


# Display


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the wide dashboard, ordered by date and economy."""
    return ordering.with_position(
        dashboard_wide(spark, data_dir), "observation_date", "economy_id"
    )


def order_by_category_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the snapshot, ordered by category and title."""
    return ordering.with_position(
        current_snapshot(spark, data_dir), *dashboards.snapshot_order()
    )


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the snapshot report's columns to their display headings."""
    return reports.rename_to_headings(report_snapshot(spark, data_dir), "snapshot")
