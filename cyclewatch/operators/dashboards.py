"""Build the wide tables and snapshot used by the dashboards."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    datediff,
    grouping_id,
    lag,
    last,
    lit,
    when,
)

from cyclewatch import indicators
from cyclewatch.functions.exact import rounded_mean
from cyclewatch.functions.labels import LABOR_GRADE, SNAPSHOT_STATUS
from cyclewatch.functions.windows import date_ordered_window, cumulative_window
from cyclewatch.indicators import DASHBOARD_MEASURES, GDP_GROWTH, UNEMPLOYMENT, Measure
from cyclewatch.operators import align
from cyclewatch.operators.ordering import latest_per_group, latest_n_per_group
from cyclewatch.operators.resample import MONTHLY_START, monthly_metrics
from cyclewatch.schemas import RATIO

GROWTH_FILL_ROWS = 3
QUARTER_DAYS = 92
CARD_MEASURES = (*indicators.HEADLINE_MEASURES, indicators.YIELD_SPREAD)


def build_wide_dashboard(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pivot the ten dashboard measures by economy and exact date.

    Values are not forward-filled, and a date that appears only in other series produces a row of nulls.
    """
    return align.pivot_all_dates(metrics, catalog, DASHBOARD_MEASURES).drop("n_series")


def monthly_measures(
    metrics: DataFrame,
    catalog: DataFrame,
    measures: Sequence[Measure],
    start_date: date = MONTHLY_START,
) -> DataFrame:
    """Compute monthly means of the measures for each month in which an economy has any observation."""
    means = monthly_metrics(metrics, start_date).withColumnRenamed(
        "month_date", "observation_date"
    )
    return align.pivot_all_dates(means, catalog, measures).drop("n_series")


def build_monthly_dashboard(
    metrics: DataFrame,
    catalog: DataFrame,
    measures: Sequence[Measure] = DASHBOARD_MEASURES,
    start_date: date = MONTHLY_START,
) -> DataFrame:
    """Build the dashboard of monthly means for the months that have an unemployment rate.

    Only GDP growth is forward-filled, since it is quarterly. The fill covers up to three rows and runs
    before months without unemployment are dropped. Selecting fewer measures returns the same rows at
    lower cost.
    """
    wide_df = monthly_measures(
        metrics, catalog, [*dict.fromkeys([*measures, UNEMPLOYMENT])], start_date
    )
    if GDP_GROWTH in measures:
        wide_df = align.carry_forward(wide_df, GDP_GROWTH, GROWTH_FILL_ROWS)
    return align.filter_by_anchor(wide_df, UNEMPLOYMENT).select(
        *align.ECONOMY_DATE_KEY, *indicators.names(measures)
    )


def build_asof_dashboard(
    metrics: DataFrame, catalog: DataFrame, max_age_days: int = QUARTER_DAYS
) -> DataFrame:
    """Return each measure's latest value as of every unemployment date, or null if older than `max_age_days`.

    This lets weekly claims count towards the labor grade even when they do not fall on the first of the month.
    """
    expanding_window = cumulative_window(date_ordered_window("economy_id"))
    date_col = col("observation_date")

    def forward_fill(name: str) -> Column:
        last_date = F.max(when(col(name).isNotNull(), date_col)).over(expanding_window)
        last_value = last(name, ignorenulls=True).over(expanding_window)
        return when(datediff(date_col, last_date) <= max_age_days, last_value)

    filled_cols = {
        m.name: forward_fill(m.name) for m in DASHBOARD_MEASURES if m != UNEMPLOYMENT
    }
    wide_df = align.pivot(metrics, catalog, DASHBOARD_MEASURES).withColumns(filled_cols)
    return align.filter_by_anchor(wide_df, UNEMPLOYMENT).withColumn(
        "labor_market", LABOR_GRADE.label()
    )


def build_kpi_cards(
    metrics: DataFrame, catalog: DataFrame, measures: Sequence[Measure] = CARD_MEASURES
) -> DataFrame:
    """Return the latest value, previous value and trend for each economy and measure."""
    card_key = ["economy_id", "measure"]
    long_df = align.unpivot(align.pivot(metrics, catalog, measures), measures)
    lagged_df = latest_n_per_group(long_df, 2, *card_key).withColumns(
        {
            "previous_date": lag("observation_date").over(
                date_ordered_window(*card_key)
            ),
            "previous_value": lag("value").over(date_ordered_window(*card_key)),
        }
    )
    delta = col("value") - col("previous_value")
    trend = when(delta > 0, "up").when(delta < 0, "down").when(delta == 0, "flat")
    return (
        latest_per_group(lagged_df, *card_key)
        .withColumns({"difference": delta, "trend": trend})
        .withColumnsRenamed(
            {"observation_date": "as_of_date", "value": "current_value"}
        )
    )


def build_snapshot(
    metrics: DataFrame, metadata: DataFrame, group_cols: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Return the latest observation of each series that has metadata, with its z-score and status."""
    return (
        latest_per_group(metrics, *group_cols)
        .join(metadata, "series_id")
        .select(
            *group_cols,
            "title",
            "units",
            "category",
            col("value").alias("current_value"),
            "mom_change",
            "yoy_change",
            "z_score",
            col("observation_date").alias("as_of_date"),
            SNAPSHOT_STATUS.label().alias("status"),
        )
    )


def snapshot_order() -> list[Column]:
    """Return the sort order for series: category, title and id, compared by code point."""
    return [asc_nulls_last("category"), asc("title"), asc("series_id")]


def count_by_status(snapshot_df: DataFrame) -> DataFrame:
    """Count series by category and status, with subtotals. `level` distinguishes a subtotal from a null category."""
    levels = lit(["category_status", "category", "status", "all"])
    counts = snapshot_df.cube("category", "status").agg(
        levels[grouping_id().cast("int")].alias("level"),
        count("*").alias("n_series"),
        rounded_mean(col("z_score"), RATIO).alias("mean_z_score"),
        F.max("as_of_date").alias("latest_date"),
    )
    return counts.select(
        "level", "category", "status", "n_series", "mean_z_score", "latest_date"
    )
