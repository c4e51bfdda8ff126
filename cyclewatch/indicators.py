"""Indicator definitions used by dashboards and reports."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.schemas import SERIES_CATALOG

# The standard United States indicators: code, title and category.
STANDARD_INDICATORS = (
    ("GDP", "Gross Domestic Product", "Output & Growth"),
    ("INDPRO", "Industrial Production Index", "Output & Growth"),
    ("UNRATE", "Unemployment Rate", "Labor Market"),
    ("ICSA", "Initial Jobless Claims", "Labor Market"),
    ("PAYEMS", "Total Nonfarm Payrolls", "Labor Market"),
    ("CPIAUCSL", "Consumer Price Index", "Inflation"),
    ("PCEPI", "PCE Price Index", "Inflation"),
    ("FEDFUNDS", "Federal Funds Rate", "Monetary Policy"),
    ("T10Y2Y", "10Y-2Y Treasury Spread", "Monetary Policy"),
    ("DGS10", "10-Year Treasury Rate", "Monetary Policy"),
    ("UMCSENT", "Consumer Sentiment Index", "Consumer"),
    ("RSXFS", "Retail Sales", "Consumer"),
    ("HOUST", "Housing Starts", "Housing"),
)


def standard_catalog(spark: SparkSession, economy_id: int = 1) -> DataFrame:
    """Build a starter catalog for one economy, using the indicator codes as series ids."""
    rows = [
        (code, title, category, economy_id, code)
        for code, title, category in STANDARD_INDICATORS
    ]
    return spark.createDataFrame(rows, SERIES_CATALOG)


class Measure(NamedTuple):
    """A wide-table column holding one metric of the series mapped to an indicator."""

    name: str
    indicator: str
    metric: str


GDP_GROWTH = Measure("gdp_growth_yoy", "GDP", "yoy_change")
UNEMPLOYMENT = Measure("unemployment_rate", "UNRATE", "value")
INFLATION = Measure("inflation_yoy", "CPIAUCSL", "yoy_change")
POLICY_RATE = Measure("fed_funds_rate", "FEDFUNDS", "value")
SENTIMENT = Measure("consumer_sentiment", "UMCSENT", "value")
HOUSING_STARTS = Measure("housing_starts", "HOUST", "value")
RETAIL_SALES = Measure("retail_sales_yoy", "RSXFS", "yoy_change")
INDUSTRIAL_PRODUCTION = Measure("industrial_prod_yoy", "INDPRO", "yoy_change")
YIELD_SPREAD = Measure("yield_curve_spread", "T10Y2Y", "value")
JOBLESS_CLAIMS = Measure("jobless_claims", "ICSA", "value")
PCE_INFLATION = Measure("pce_yoy", "PCEPI", "yoy_change")
PAYROLLS = Measure("payroll_mom", "PAYEMS", "mom_change")

DASHBOARD_MEASURES = (
    GDP_GROWTH,
    UNEMPLOYMENT,
    INFLATION,
    POLICY_RATE,
    SENTIMENT,
    HOUSING_STARTS,
    RETAIL_SALES,
    INDUSTRIAL_PRODUCTION,
    YIELD_SPREAD,
    JOBLESS_CLAIMS,
)
HEADLINE_MEASURES = (GDP_GROWTH, UNEMPLOYMENT, INFLATION, POLICY_RATE)
CYCLE_MEASURES = (GDP_GROWTH, UNEMPLOYMENT, INFLATION, YIELD_SPREAD, SENTIMENT)


def names(measures: Iterable[Measure]) -> list[str]:
    """Return the column names of the measures."""
    return [measure.name for measure in measures]
