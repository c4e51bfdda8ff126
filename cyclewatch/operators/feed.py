"""Parse, validate and deduplicate the raw feed of fetched readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, shiftright, when

from cyclewatch.functions.parsing import (
    pushdown_barrier,
    is_number,
    parse_date,
    parse_value,
)
from cyclewatch.operators.ordering import top_n_per_group
from cyclewatch.operators.selection import filter_by_series
from cyclewatch.schemas import READING_KEY
from cyclewatch.sources.scratch import materialize
from cyclewatch.sources.sizing import BROADCAST_BYTES, fits_broadcast

HISTORY_START = date(2000, 1, 1)

_SALT_BUCKETS = 4096


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse `observation_date` and `value`, keeping the raw strings as `date_text` and `value_text`.

    A null value is flagged as `missing` if its text is not numeric, and as `oversized` otherwise.
    """
    raw = feed.withColumnsRenamed(
        {"observation_date": "date_text", "value": "value_text"}
    )
    parsed_cols = pushdown_barrier(
        parse_date(col("date_text")).alias("observation_date"),
        parse_value(col("value_text")).alias("value"),
    )
    parsed = raw.select("*", parsed_cols)
    parse_failed = col("value").isNull()
    is_numeric = is_number(col("value_text"))
    return parsed.withColumns(
        {"missing": parse_failed & ~is_numeric, "oversized": parse_failed & is_numeric}
    )


def filter_valid_rows(
    feed: DataFrame, since: date = HISTORY_START, also: Sequence[str] = ()
) -> DataFrame:
    """Return the feed rows with a series id, a valid date on or after `since` and an in-range numeric value."""
    is_valid = (
        col("series_id").isNotNull()
        & (col("observation_date") >= since)
        & col("value").isNotNull()
    )
    return (
        parse_feed(feed)
        .filter(is_valid)
        .select(*READING_KEY, "value", "fetched_at", "seq", *also)
    )


def latest_fetch_order() -> list[Column]:
    """Return the sort order that puts the latest row first: by fetch time, then by sequence number."""
    return [desc("fetched_at"), desc("seq")]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most recently fetched row per series and date. Each task shuffles at most one row per key."""
    return top_n_per_group(readings, READING_KEY, latest_fetch_order())


def ingest(
    feed: DataFrame, catalog: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Return cleaned readings for the tracked series. An invalid row never overwrites an earlier valid one.

    The catalog is joined after deduplication, when even a frequently polled series has one row per date.
    """
    return filter_by_series(
        deduplicate_readings(filter_valid_rows(feed, since)), catalog
    )


def ingest_subset(
    feed: DataFrame, series: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Ingest a small subset of the feed's series, filtering the rows before parsing.

    The early filter broadcasts the series ids. Falls back to `ingest` if they exceed `broadcast_bytes`.
    """
    series_ids = series.select("series_id")
    if not fits_broadcast(series_ids, broadcast_bytes):
        return ingest(feed, series)
    return deduplicate_readings(
        filter_valid_rows(filter_by_series(feed, broadcast(series_ids)))
    )


def triage(
    feed: DataFrame, catalog: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Label each distinct feed row with its rejection `reason`, or null if it is accepted."""
    # Join against the few untracked ids instead of the catalog, which usually avoids a shuffle.
    # If there are too many to broadcast, salting spreads a hot series over many tasks.
    salted = feed.withColumn("salt", pmod(shiftright("seq", 12), lit(_SALT_BUCKETS)))
    unmatched_keys = (
        salted.select("series_id", "salt")
        .distinct()
        .join(catalog, "series_id", "left_anti")
    )
    untracked = materialize(unmatched_keys, "untracked").withColumn(
        "untracked", lit(True)
    )
    flagged = top_n_per_group(salted, ["seq"], ["seq"]).join(
        untracked, ["series_id", "salt"], "left"
    )
    reason = (
        when(col("series_id").isNull() | col("untracked"), "untracked_series")
        .when(col("observation_date").isNull(), "bad_date")
        .when(col("observation_date") < since, "before_start")
        .when(col("missing"), "missing_value")
        .when(col("oversized"), "oversized_value")
    )
    return parse_feed(flagged).select(
        "seq",
        "fetch_id",
        "fetched_at",
        "series_id",
        "date_text",
        "value_text",
        reason.alias("reason"),
    )
