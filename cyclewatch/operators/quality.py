"""Data quality checks for stored series: gaps, staleness, frequency mismatches, spikes and decimal shifts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    log10,
    median,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from cyclewatch.functions.dates import periods_between
from cyclewatch.functions.exact import to_ticks
from cyclewatch.functions.windows import date_ordered_window
from cyclewatch.operators.selection import drop_null_values
from cyclewatch.schemas import READING_KEY, VALUE

SPIKE_DEVIATIONS = 10

# Expected range of the median interval between readings, in days, for each frequency.
FREQUENCY_GAPS = {
    "D": (1, 3),
    "W": (7, 7),
    "BW": (14, 14),
    "M": (28, 31),
    "Q": (89, 92),
    "SA": (181, 184),
    "A": (365, 366),
}

# A decimal shift correction must be within this fraction of both neighbours, or within this many median steps.
SLIP_TOLERANCE = 0.1
SLIP_STEPS = 5


def _with_previous_date(observations: DataFrame) -> DataFrame:
    return drop_null_values(observations).withColumn(
        "previous", lag("observation_date").over(date_ordered_window())
    )


def find_gaps(observations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find missing periods between consecutive non-null readings, based on the series' declared frequency."""
    missing_periods = periods_between(
        col("frequency"), col("previous"), col("observation_date")
    )
    return (
        _with_previous_date(observations)
        .join(metadata, "series_id")
        .select(
            "series_id",
            col("previous").alias("last_before"),
            col("observation_date").alias("first_after"),
            "frequency",
            missing_periods.alias("missing_periods"),
        )
        .filter(col("missing_periods") > 0)
    )


def measure_freshness(observations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Measure how far each series lags the latest non-null reading overall, in days and in median intervals."""
    series_stats_df = (
        _with_previous_date(observations)
        .groupBy("series_id")
        .agg(
            F.max("observation_date").alias("latest_date"),
            median(datediff("observation_date", "previous")).alias("usual_gap_days"),
        )
    )
    global_max_date = (
        drop_null_values(observations).agg(F.max("observation_date")).scalar()
    )
    freshness_df = metadata.join(series_stats_df, "series_id", "left").select(
        "series_id",
        "frequency",
        "latest_date",
        datediff(global_max_date, "latest_date").alias("days_behind"),
        "usual_gap_days",
    )
    return freshness_df.withColumn(
        "periods_behind", col("days_behind") / col("usual_gap_days")
    )


def audit_frequencies(observations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find series whose declared frequency is missing, unknown or inconsistent with their date intervals.

    `observed` is the inferred frequency, if any. A series with fewer than two values fits any known frequency.
    """
    median_gap = col("usual_gap_days")
    declared = col("declared")
    observed = coalesce(
        *(
            when(median_gap.between(*bounds), code)
            for code, bounds in FREQUENCY_GAPS.items()
        )
    )
    frequencies_df = measure_freshness(observations, metadata).select(
        "series_id",
        col("frequency").alias("declared"),
        observed.alias("observed"),
        median_gap,
    )
    is_valid = when(median_gap.isNull(), declared.isin(*FREQUENCY_GAPS)).otherwise(
        declared == col("observed")
    )
    return frequencies_df.filter(~coalesce(is_valid, lit(False)))


def find_spikes(
    observations: DataFrame, mad_threshold: int = SPIKE_DEVIATIONS
) -> DataFrame:
    """Find readings whose step is more than `mad_threshold` median absolute deviations from the median step."""
    series_window = Window.partitionBy("series_id")
    step = col("value") - lag("value").over(date_ordered_window())
    # In half ticks, both medians are integers below 2^53, so doubles represent them exactly.
    steps_df = (
        drop_null_values(observations)
        .withColumn("step", step)
        .withColumn("size", to_ticks("step") * 2)
    )
    deviations_df = steps_df.withColumn(
        "excess", col("size") - median("size").over(series_window).cast("long")
    )
    mad_df = deviations_df.withColumn(
        "usual", median(F.abs("excess")).over(series_window).cast("long")
    )
    spikes_df = mad_df.filter(
        (col("usual") > 0) & (F.abs("excess") > col("usual") * mad_threshold)
    )
    score = col("excess") / col("usual")
    return spikes_df.select(*READING_KEY, "value", "step", score.alias("score"))


def find_slips(observations: DataFrame) -> DataFrame:
    """Find outliers that match both neighbours once the decimal point is shifted `places` to the right.

    The first and last readings are compared with two neighbours on the same side. `usual_step` is the
    series' median step within the same order of magnitude, so decimal shifts do not inflate it.
    """
    value = col("value").cast("double")
    date_window = date_ordered_window()

    def decimal_shift_to(target: Column) -> Column:
        return rint(log10(try_divide(target, value))).cast("int")

    previous_value = lag(value).over(date_window)
    next_value = lead(value).over(date_window)
    same_magnitude_step = when(
        zeroifnull(decimal_shift_to(previous_value)) == 0, F.abs(value - previous_value)
    )
    shifted = concat(col("value").try_cast("string"), lit("e"), "places")

    def matches_after_shift(neighbour: str) -> Column:
        tolerance = greatest(
            F.abs(neighbour) * SLIP_TOLERANCE, col("usual_step") * SLIP_STEPS
        )
        is_close = F.abs(shifted.cast("double") - col(neighbour)) <= least(
            tolerance, F.abs(neighbour) / 2
        )
        return is_close & (F.abs(value - col(neighbour)) > 2 * tolerance)

    return (
        drop_null_values(observations)
        .withColumns(
            {
                "one": coalesce(previous_value, lead(value, 2).over(date_window)),
                "other": coalesce(next_value, lag(value, 2).over(date_window)),
                "step": same_magnitude_step,
            }
        )
        .withColumn("usual_step", median("step").over(Window.partitionBy("series_id")))
        .withColumn("places", decimal_shift_to(col("one")))
        .filter(
            (col("places") != 0)
            & matches_after_shift("one")
            & matches_after_shift("other")
        )
        .select(
            *READING_KEY,
            "value",
            "places",
            shifted.try_cast(VALUE).alias("suggested_value")
        )
    )
