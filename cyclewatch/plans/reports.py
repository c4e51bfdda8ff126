"""The seven standard reports. Use `operators.reports.rename_to_headings` to apply display headings."""

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.indicators import CYCLE_MEASURES, YIELD_SPREAD
from cyclewatch.operators import reports
from cyclewatch.plans.common import load_metrics_and_catalog
from cyclewatch.plans.series import calculated_metrics
from cyclewatch.sources.inputs import Inputs


def report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' latest value, changes and status, rounded and sorted for display."""
    return reports.snapshot(
        calculated_metrics(spark, data_dir), Inputs(spark, data_dir).metadata
    )


def report_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recession signal for the latest 12 readings of each yield spread."""
    return reports.yield_curve(
        *load_metrics_and_catalog(spark, data_dir, [YIELD_SPREAD])
    )


def report_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two inflation measures with the policy rate for each economy's latest 24 dates."""
    return reports.inflation(
        *load_metrics_and_catalog(spark, data_dir, reports.INFLATION_MEASURES)
    )


def report_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unemployment, claims and payrolls, with a rating, for each economy's latest 24 dates."""
    return reports.labor(
        *load_metrics_and_catalog(spark, data_dir, reports.LABOR_MEASURES)
    )


def report_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment, retail growth and housing starts, with a rating, for each economy's latest 24 dates."""
    return reports.consumer(
        *load_metrics_and_catalog(spark, data_dir, reports.CONSUMER_MEASURES)
    )


def report_cycle_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each economy's business-cycle phase on its latest unemployment date."""
    return reports.cycle_phase(
        *load_metrics_and_catalog(spark, data_dir, CYCLE_MEASURES)
    )


def report_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three predefined correlations per economy, with strength labels, over dates with enough coverage."""
    return reports.correlations(*load_metrics_and_catalog(spark, data_dir))
