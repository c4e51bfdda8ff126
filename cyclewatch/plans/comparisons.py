"""Jobs that compare series, measures and economies."""

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.indicators import INDUSTRIAL_PRODUCTION
from cyclewatch.operators import comovement, correlation, neighbors, peers, sketches
from cyclewatch.operators.reports import RELATED_MEASURES
from cyclewatch.plans.dashboards import dashboard_monthly
from cyclewatch.plans.series import resample_monthly
from cyclewatch.sources.inputs import Inputs


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing three-year correlations for the three tracked measure pairs in each economy."""
    return correlation.rolling(dashboard_monthly(spark, data_dir, RELATED_MEASURES))


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yield spread's lead in months over growth, industrial production and unemployment per economy."""
    return correlation.lead_lag(dashboard_monthly(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of each economy's series from monthly means."""
    catalog = Inputs(spark, data_dir).catalog
    return comovement.correlate_series(resample_monthly(spark, data_dir), catalog)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the economies in each bloc whose business cycles are linked directly or transitively."""
    dashboard = dashboard_monthly(spark, data_dir, [INDUSTRIAL_PRODUCTION])
    return comovement.group_economies(dashboard, Inputs(spark, data_dir).economies)


def diffusion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly diffusion index: the share of each economy's series that increased."""
    return peers.compute_diffusion_index(
        resample_monthly(spark, data_dir), Inputs(spark, data_dir).catalog
    )


def economy_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all economies each month by growth, unemployment, inflation and policy rate."""
    return peers.rank_economies(dashboard_monthly(spark, data_dir))


def bloc_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly population-weighted averages of the headline measures for each bloc."""
    return peers.average_blocs(
        dashboard_monthly(spark, data_dir), Inputs(spark, data_dir).economies
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's yearly quantiles across all economies, for use as chart bands."""
    inputs = Inputs(spark, data_dir)
    return sketches.yearly_quantiles(inputs.observations, inputs.catalog)


def approx_pooled_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reading's percentile within its indicator's history, pooled across all economies."""
    inputs = Inputs(spark, data_dir)
    return sketches.pooled_percentiles(inputs.observations, inputs.catalog)


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five approximate nearest neighbors across all economies, based on 2022-2024 movements."""
    return neighbors.find_similar_series(resample_monthly(spark, data_dir))
