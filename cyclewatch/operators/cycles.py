"""Business-cycle analysis: phases, turning points, drawdowns and yield curve inversions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from cyclewatch.functions.dates import month_number
from cyclewatch.functions.exact import percent_change, to_ticks
from cyclewatch.functions.labels import CURVE_SIGNAL, CYCLE_PHASE
from cyclewatch.functions.windows import date_ordered_window, cumulative_window, whole
from cyclewatch.indicators import YIELD_SPREAD
from cyclewatch.operators.align import ECONOMY_DATE_KEY, join_catalog
from cyclewatch.operators.ordering import top_n_per_group
from cyclewatch.operators.reports import real_rate
from cyclewatch.operators.resample import monthly_means
from cyclewatch.operators.selection import (
    filter_by_series,
    filter_by_indicators,
    drop_null_values,
)

OUTPUT_INDICATORS = ("GDP", "INDPRO", "PAYEMS")
TURN_MONTHS = 6
TRANSITION_HORIZONS = (1, 12)
BACKTEST_HORIZONS = (6, 12, 18, 24)


def label_phases(dashboard: DataFrame) -> DataFrame:
    """Return the cycle phase and real policy rate for each row of the monthly dashboard."""
    return dashboard.select(
        *ECONOMY_DATE_KEY,
        CYCLE_PHASE.label().alias("phase"),
        real_rate().alias("real_rate")
    )


def find_phase_spells(phases: DataFrame) -> DataFrame:
    """Find runs of consecutive rows with the same phase, and the next phase. Missing months do not end a run."""
    economy_window = date_ordered_window("economy_id")
    is_phase_change = ~col("phase").eqNullSafe(lag("phase").over(economy_window))
    flagged_df = phases.withColumns(
        {
            "turn": when(is_phase_change, col("observation_date")),
            "next": lead("phase").over(economy_window),
        }
    )
    return (
        flagged_df.withColumn(
            "start_month", F.max("turn").over(cumulative_window(economy_window))
        )
        .groupBy("economy_id", "start_month")
        .agg(
            F.max("observation_date").alias("end_month"),
            F.max("phase").alias("phase"),
            count("*").alias("n_months"),
            max_by("next", "observation_date").alias("next_phase"),
        )
    )


def compute_phase_transitions(
    phases: DataFrame, horizons: Sequence[int] = TRANSITION_HORIZONS
) -> DataFrame:
    """Compute phase transition counts and shares for each horizon in months, pooled across economies."""
    month_window = Window.partitionBy("economy_id").orderBy(
        month_number("observation_date")
    )
    future_phases = [
        struct(
            lit(horizon).alias("horizon_months"),
            F.max("phase")
            .over(month_window.rangeBetween(horizon, horizon))
            .alias("to_phase"),
        )
        for horizon in horizons
    ]
    counts = (
        phases.withColumn("outlook", array(*future_phases))
        .select(col("phase").alias("from_phase"), inline("outlook"))
        .filter(col("to_phase").isNotNull())
        .groupBy("horizon_months", "from_phase", "to_phase")
        .agg(count("*").alias("n_pairs"))
    )
    from_phase_total = F.sum("n_pairs").over(
        Window.partitionBy("horizon_months", "from_phase")
    )
    return counts.withColumn("share", col("n_pairs") / from_phase_total)


def find_turning_points(
    observations: DataFrame,
    catalog: DataFrame,
    indicators: Sequence[str] = OUTPUT_INDICATORS,
    months: int = TURN_MONTHS,
) -> DataFrame:
    """Find alternating peaks and troughs in monthly means, following Bry and Boschan (1971).

    A peak is greater than every value in the preceding `months` months and no less than any in the
    following `months` months, and the series must extend that far on both sides. Adjacent observations
    are always compared, however far apart they are. Troughs are defined symmetrically. Of consecutive
    peaks with no trough between them, the highest is kept, with ties broken by earliest date.
    """
    window = Window.partitionBy("series_id").orderBy("month")
    preceding_window = window.rangeBetween(-months, -1)
    following_window = window.rangeBetween(1, months)
    value, month = col("value"), col("month")
    margin_months = least(
        month - F.min(month).over(whole(window)),
        F.max(month).over(whole(window)) - month,
    )

    def is_local_max(column: Column) -> Column:
        preceding_max = greatest(
            F.max(column).over(preceding_window), lag(column).over(window)
        )
        following_max = greatest(
            F.max(column).over(following_window), lead(column).over(window)
        )
        return (
            (margin_months >= months)
            & (column > preceding_max)
            & (column >= following_max)
        )

    kind = when(is_local_max(value), "peak").when(is_local_max(-value), "trough")
    selected_series = filter_by_indicators(catalog, indicators)
    candidates = (
        monthly_means(
            filter_by_series(observations, selected_series).repartition("series_id")
        )
        .withColumn("month", month_number("month_date"))
        .withColumn("kind", kind)
        .filter(col("kind").isNotNull())
        .withColumn("switches", col("kind") != lag("kind").over(window))
        .withColumn("run", count_if("switches").over(cumulative_window(window)))
    )
    most_extreme_first = [when(col("kind") == "peak", -value).otherwise(value), month]
    extrema = top_n_per_group(candidates, ["series_id", "run"], most_extreme_first)
    turning_points = extrema.withColumn("phase_months", month - lag(month).over(window))
    return join_catalog(turning_points, selected_series).select(
        "economy_id", "series_id", "month_date", "kind", "value", "phase_months"
    )


def find_drawdowns(
    observations: DataFrame,
    catalog: DataFrame,
    indicators: Sequence[str] = OUTPUT_INDICATORS,
) -> DataFrame:
    """Find each run of observations below the series' running peak, with its trough, depth and recovery date."""
    point = struct("value", "observation_date")
    running_peak_df = join_catalog(
        drop_null_values(observations), catalog, indicators
    ).withColumns(
        {
            "peak": F.max(point).over(cumulative_window(date_ordered_window())),
            "next_date": lead("observation_date").over(date_ordered_window()),
        }
    )
    drawdowns = (
        running_peak_df.filter(col("value") < col("peak.value"))
        .groupBy(
            "economy_id",
            "series_id",
            col("peak.observation_date").alias("peak_date"),
            col("peak.value").alias("peak_value"),
        )
        .agg(
            F.min(point)["observation_date"].alias("trough_date"),
            F.min("value").alias("trough_value"),
            count("*").alias("n_rows"),
            max_by("next_date", "observation_date").alias("recovery_date"),
        )
    )
    depth_pct = -percent_change(to_ticks("trough_value"), to_ticks("peak_value"))
    return drawdowns.withColumn("depth_pct", when(col("peak_value") > 0, depth_pct))


def find_inversions(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each run of negative yield spread observations. A zero ends a run; a missing date does not."""
    spreads = join_catalog(
        drop_null_values(observations), catalog, [YIELD_SPREAD.indicator]
    ).withColumns(
        {
            "run": count_if(col("value") >= 0).over(
                cumulative_window(date_ordered_window())
            ),
            "is_last": lead("observation_date").over(date_ordered_window()).isNull(),
        }
    )
    return (
        spreads.filter(col("value") < 0)
        .groupBy("economy_id", "series_id", "run")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            count("*").alias("n_rows"),
            F.min("value").alias("min_spread"),
            F.min(struct("value", "observation_date"))["observation_date"].alias(
                "deepest_date"
            ),
            F.max("is_last").alias("ongoing"),
        )
        .drop("run")
    )


def get_current_signals(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest signal for each yield spread, with the start and length of any ongoing inversion."""
    date_col = col("observation_date")
    last_normal = F.max(when(col("value") >= 0, date_col)).over(
        whole(date_ordered_window())
    )
    spreads = join_catalog(
        drop_null_values(df), catalog, [YIELD_SPREAD.indicator]
    ).withColumn("normal", last_normal)
    inverted_date = when(col("normal").isNull() | (date_col > col("normal")), date_col)
    latest_df = spreads.groupBy("economy_id", "series_id").agg(
        F.max(date_col).alias("as_of_date"),
        max_by("value", date_col).alias("value"),
        F.min(inverted_date).alias("inverted_since"),
        count(inverted_date).alias("inverted_rows"),
    )
    return latest_df.withColumn("signal", CURVE_SIGNAL.label()).withColumnRenamed(
        "value", "spread"
    )


def monthly_spreads(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each economy's monthly mean yield `spread`, taking the maximum if it has several spread series."""
    spread_series = filter_by_indicators(catalog, [YIELD_SPREAD.indicator])
    means = join_catalog(
        monthly_means(filter_by_series(observations, spread_series)), spread_series
    )
    return means.groupBy("economy_id", "month_date").agg(F.max("value").alias("spread"))


def get_known_outcomes(recessions: DataFrame) -> DataFrame:
    """Return the months with a recession label of 0 or 1, renaming `month_date` to `outcome_date`."""
    labelled_df = recessions.filter(col("in_recession").isin(0, 1))
    return labelled_df.withColumnRenamed("month_date", "outcome_date")


def backtest_inversions(
    spreads: DataFrame,
    recessions: DataFrame,
    horizons: Sequence[int] = BACKTEST_HORIZONS,
) -> DataFrame:
    """Backtest a negative monthly spread as a recession predictor, per economy and horizon in months."""
    is_inverted = col("spread") < 0
    in_recession = col("in_recession") == 1
    confusion_counts = (
        spreads.withColumn("horizon_months", explode(lit(list(horizons))))
        .withColumn("outcome_date", add_months("month_date", "horizon_months"))
        .join(get_known_outcomes(recessions), ["economy_id", "outcome_date"])
        .groupBy("economy_id", "horizon_months")
        .agg(
            count_if(is_inverted & in_recession).alias("hits"),
            count_if(is_inverted & ~in_recession).alias("false_alarms"),
            count_if(~is_inverted & in_recession).alias("misses"),
            count_if(~is_inverted & ~in_recession).alias("quiet"),
        )
    )
    true_positives = col("hits")
    return confusion_counts.withColumns(
        {
            "signal_precision": try_divide(
                true_positives, true_positives + col("false_alarms")
            ),
            "signal_recall": try_divide(true_positives, true_positives + col("misses")),
        }
    )
