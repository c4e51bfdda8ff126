"""Jobs that build the tables for dashboard charts and KPI cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.indicators import DASHBOARD_MEASURES, GDP_GROWTH, UNEMPLOYMENT, Measure
from cyclewatch.operators import dashboards
from cyclewatch.plans.common import load_metrics_and_catalog
from cyclewatch.plans.series import calculated_metrics
from cyclewatch.sources.inputs import Inputs


def dashboard_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ten headline measures by economy and exact date."""
    return dashboards.build_wide_dashboard(*load_metrics_and_catalog(spark, data_dir))


def dashboard_monthly(
    spark: SparkSession, data_dir: str, measures: Sequence[Measure] = DASHBOARD_MEASURES
) -> DataFrame:
    """Return each economy's monthly measures from 2015 onward, with quarterly GDP growth forward-filled."""
    # The GDP growth forward fill is row-based and any series in the economy can add a row,
    # so all series must be loaded when growth is requested.
    required_measures = None if GDP_GROWTH in measures else [*measures, UNEMPLOYMENT]
    return dashboards.build_monthly_dashboard(
        *load_metrics_and_catalog(spark, data_dir, required_measures), measures
    )


def asof_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's latest reading as of every unemployment date, avoiding mixed-frequency gaps."""
    return dashboards.build_asof_dashboard(
        *load_metrics_and_catalog(spark, data_dir, DASHBOARD_MEASURES)
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build KPI cards with the latest value, previous value and trend per economy and measure."""
    return dashboards.build_kpi_cards(
        *load_metrics_and_catalog(spark, data_dir, dashboards.CARD_MEASURES)
    )


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest reading with its metadata and a status that flags unusual values."""
    return dashboards.build_snapshot(
        calculated_metrics(spark, data_dir), Inputs(spark, data_dir).metadata
    )


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series by category and status, with subtotals."""
    return dashboards.count_by_status(current_snapshot(spark, data_dir))
