"""Reconcile the fetch log with the rows that landed in the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    to_date,
    when,
)

from cyclewatch.functions.dates import hour_start
from cyclewatch.operators.feed import HISTORY_START, parse_feed
from cyclewatch.sources.responses import is_successful_response
from cyclewatch.sources.scratch import materialize

# Distinct sequence numbers are counted with bitmaps, 64 consecutive numbers per `word`. Rows land
# in contiguous ranges, so this shuffles up to 64 times fewer rows than a distinct count, and
# duplicates do not affect the bitwise OR.


def _bitmap_word_index() -> Column:
    return shiftright("seq", 6).alias("word")


def _bitmap_agg(condition: Column | None = None) -> Column:
    bit = expr("shiftleft(1L, CAST(seq & 63 AS INT))")
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def _bitmap_cardinality(bitmap_col: str) -> Column:
    return F.sum(bit_count(bitmap_col))


def build_landed_bitmaps(feed: DataFrame) -> DataFrame:
    """Build a `seen` bitmap of the landed sequence numbers per fetch and `word`."""
    return feed.groupBy("fetch_id", _bitmap_word_index()).agg(
        _bitmap_agg().alias("seen")
    )


def reconcile(fetch_log: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return one row per logged or landed fetch, with its `landed_rows` and `state`.

    The state is 'unlogged', 'failed', 'incomplete' (fewer rows landed than the source reported)
    or 'complete'.
    """
    logged = fetch_log.select(
        "fetch_id", "series_id", "fetched_at", "http_status", "announced_rows"
    )
    landed_counts = bitmaps.groupBy("fetch_id").agg(
        _bitmap_cardinality("seen").alias("landed_rows")
    )
    state = (
        when(col("fetched_at").isNull(), "unlogged")
        .when(~is_successful_response(), "failed")
        .when(col("landed_rows") < col("announced_rows"), "incomplete")
        .otherwise("complete")
    )
    joined = (
        logged.distinct()
        .join(landed_counts, "fetch_id", "full")
        .fillna({"landed_rows": 0})
    )
    return joined.withColumn("state", state)


def plan_refetches(
    catalog: DataFrame, fetch_log: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the tracked series that were never fetched or whose latest fetch was not complete.

    `attempts` counts the fetches since the last complete one.
    """
    logged = reconcile(fetch_log, build_landed_bitmaps(feed)).filter(
        col("fetched_at").isNotNull()
    )
    fetch_struct = struct("fetched_at", "fetch_id", "state")
    fetches = materialize(
        logged.select("series_id", fetch_struct.alias("call")), "fetches"
    )
    is_complete = col("call.state") == "complete"
    last_complete = fetches.groupBy("series_id").agg(
        F.max(when(is_complete, col("call"))).alias("good")
    )
    retries = (
        fetches.filter(~is_complete)
        .join(last_complete, "series_id")
        .filter(col("good").isNull() | (col("call") > col("good")))
        .groupBy("series_id")
        .agg(F.max("call").alias("latest"), count("*").alias("attempts"))
    )
    return (
        catalog.join(
            last_complete.withColumn("fetched", lit(True)), "series_id", "left"
        )
        .join(retries, "series_id", "left")
        .filter(col("fetched").isNull() | col("attempts").isNotNull())
        .select(
            "series_id",
            coalesce("latest.state", lit("never_fetched")).alias("reason"),
            col("latest.fetch_id").alias("last_fetch_id"),
            col("good.fetched_at").alias("last_complete_at"),
            coalesce("attempts", lit(0)).alias("attempts"),
        )
    )


def summarise_runs(fetch_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the fetch count, series counts (attempted, succeeded, failed) and duration per extraction day.

    A series succeeds if any of its fetches has a successful response, a valid row and no invalid dates.
    """
    obs_date = col("observation_date")
    fetch_quality = (
        parse_feed(feed)
        .groupBy("fetch_id")
        .agg(
            F.max((obs_date >= HISTORY_START) & col("value").isNotNull()).alias(
                "usable"
            ),
            F.max(obs_date.isNull()).alias("bad_date"),
        )
    )
    is_success = is_successful_response() & col("usable") & ~col("bad_date")
    per_series = (
        fetch_log.select("fetch_id", "series_id", "fetched_at", "http_status")
        .distinct()
        .join(fetch_quality, "fetch_id", "left")
        .groupBy(to_date("fetched_at").alias("run_date"), "series_id")
        .agg(
            count("*").alias("fetches"),
            (count_if(is_success) > 0).alias("succeeded"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    return per_series.groupBy("run_date").agg(
        F.sum("fetches").alias("fetch_count"),
        count("*").alias("series_count"),
        count_if("succeeded").alias("success_count"),
        count_if(~col("succeeded")).alias("fail_count"),
        (F.max("last") - F.min("first")).cast("long").alias("duration_seconds"),
    )


HEALTH_ERROR_TYPES = ("no_series", "bad_date", "missing", "oversized")


def build_health_bitmaps(feed: DataFrame) -> DataFrame:
    """Return the `landed` row count, the `seen` bitmap and a bitmap for each error type, per hour and word."""
    flagged = parse_feed(feed).withColumns(
        {
            "no_series": col("series_id").isNull(),
            "bad_date": col("observation_date").isNull(),
        }
    )
    return flagged.groupBy(
        hour_start("fetched_at").alias("hour_start"), _bitmap_word_index()
    ).agg(
        count("*").alias("landed"),
        _bitmap_agg().alias("seen"),
        *(
            _bitmap_agg(col(error_type)).alias(error_type)
            for error_type in HEALTH_ERROR_TYPES
        ),
    )


def hourly_health(bitmaps: DataFrame) -> DataFrame:
    """Count distinct, duplicate and invalid rows per hour. `bitmaps` must be unique by hour and word."""
    return bitmaps.groupBy("hour_start").agg(
        _bitmap_cardinality("seen").alias("n_rows"),
        (F.sum("landed") - _bitmap_cardinality("seen")).alias("n_repeats"),
        *(
            _bitmap_cardinality(error_type).alias(f"n_{error_type}")
            for error_type in HEALTH_ERROR_TYPES
        ),
    )
