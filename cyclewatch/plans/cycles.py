"""Jobs that analyze each economy's business-cycle and yield-curve history."""

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.operators import cycles
from cyclewatch.plans.dashboards import dashboard_monthly
from cyclewatch.sources.inputs import Inputs


def cycle_phase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-cycle phase and real policy rate for each economy and month."""
    return cycles.label_phases(dashboard_monthly(spark, data_dir))


def cycle_phase_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each economy's consecutive months in the same phase into spells with a start, end and next phase."""
    return cycles.find_phase_spells(cycle_phase_history(spark, data_dir))


def cycle_phase_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phase transition frequencies at one-month and one-year horizons."""
    return cycles.compute_phase_transitions(cycle_phase_history(spark, data_dir))


def turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peaks and troughs in output, industrial production and payrolls to date cycles without labels."""
    inputs = Inputs(spark, data_dir)
    return cycles.find_turning_points(inputs.observations, inputs.catalog)


def output_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drawdowns in output, industrial production and payrolls, with their trough, depth and recovery."""
    inputs = Inputs(spark, data_dir)
    return cycles.find_drawdowns(inputs.observations, inputs.catalog)


def inversion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yield-curve inversions, with their start, end and depth."""
    inputs = Inputs(spark, data_dir)
    return cycles.find_inversions(inputs.observations, inputs.catalog)


def inversion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the yield-curve inversion signal against recession dates, per economy and horizon."""
    inputs = Inputs(spark, data_dir)
    spreads = cycles.monthly_spreads(inputs.observations, inputs.catalog)
    return cycles.backtest_inversions(spreads, inputs.recessions)
