"""Detect when the source has rebased (rescaled) a whole series, and keep its history on one base.

If only recent dates are fetched after a rebasing, an upsert leaves the older rows on the old
base, and every change across the boundary is off by the rescaling factor. Each fetch is therefore compared
with the values known immediately before it, whether stored or fetched.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    nullif,
    percentile,
    size,
    sort_array,
    struct,
    when,
)

from cyclewatch.operators.feed import deduplicate_readings, filter_valid_rows
from cyclewatch.operators.ordering import top_n_per_group
from cyclewatch.operators.selection import filter_by_series, drop_null_values
from cyclewatch.operators.versions import Versioning
from cyclewatch.schemas import READING_KEY, VALUE
from cyclewatch.sources.scratch import materialize
from cyclewatch.sources.sizing import prefilter_by_ids, small_tasks

# Minimum relative change, in either direction, for refetched values to count as rescaled.
MIN_RELATIVE_RESCALING = 0.005
# Minimum number of distinct values needed to distinguish a rescaling from a revision.
MIN_DISTINCT = 3
# A rescaling detected on fewer dates than this is reported as unconfirmed and is not applied.
MIN_CONFIRMING = 6
# Skew threshold: a series with more feed rows than this is split across tasks. Does not affect the result.
SERIES_ROWS = 1_000_000

_REBASING_CHAIN_SCHEMA = """array<struct<
    fetch: struct<fetched_at: timestamp_ntz, fetch_id: bigint>, factor: double, n_compared: bigint, confirmed: boolean
>>"""


def _fetch_key(timestamp_col: str = "fetched_at") -> Column:
    """Build a sortable key that identifies a fetch. Both fields are null for stored values, which sort first."""
    return struct(col(timestamp_col).alias("fetched_at"), "fetch_id")


def _valid_fetched_rows(feed: DataFrame) -> DataFrame:
    return filter_valid_rows(feed, also=["fetch_id"])


def _filter_comparable_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter((col("fetch") != col("earlier")) & (col("before") != 0))


def _pair_with_previous(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Pair each fetched `value` with the previous value (`before`) and that value's fetch (`earlier`)."""
    versioning = Versioning(
        key=tuple(READING_KEY), attributes=("value", "fetch_id"), record_id="seq"
    )
    versions_df = materialize(
        versioning.versions(feed, _valid_fetched_rows).drop("valid_to", "n_fetches"),
        "versions",
    )
    previous_df = versions_df.unionByName(
        drop_null_values(stored).withColumn("version", lit(0)), allowMissingColumns=True
    ).select(
        *READING_KEY,
        (col("version") + 1).alias("version"),
        col("value").cast("double").alias("before"),
        _fetch_key("valid_from").alias("earlier"),
    )
    pairs_df = versions_df.withColumn("fetch", _fetch_key("valid_from")).join(
        previous_df, [*READING_KEY, "version"]
    )
    return _filter_comparable_pairs(pairs_df).repartition("series_id", "fetch")


def _pair_with_previous_by_series(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the same pairs as `_pair_with_previous` in one shuffle, partitioned by series for all later steps."""
    fetched_df = _valid_fetched_rows(feed).withColumn("fed", lit(True))
    stored_df = drop_null_values(stored).select(*READING_KEY, "value")
    combined_df = fetched_df.unionByName(
        stored_df, allowMissingColumns=True
    ).repartition("series_id")
    order_cols = ["fed", "fetched_at", "seq"]
    attributes = struct("fed", "value", "fetch_id")
    key_window = Window.partitionBy(*READING_KEY).orderBy(*order_cols)
    is_new_version = isnull("fed") | ~attributes.eqNullSafe(
        lag(attributes).over(key_window)
    )
    versions_df = combined_df.withColumn("starts", is_new_version).filter("starts")
    # `lead` with IGNORE NULLS is only available in SQL.
    lead_sql = f"lead(news) IGNORE NULLS OVER (PARTITION BY {', '.join(READING_KEY)} ORDER BY {', '.join(order_cols)})"
    pairs_df = (
        versions_df.withColumn(
            "news", when(col("fed"), struct("value", _fetch_key().alias("fetch")))
        )
        .withColumn("next", expr(lead_sql))
        .select(
            "series_id",
            "next.*",
            col("value").cast("double").alias("before"),
            _fetch_key().alias("earlier"),
        )
    )
    return _filter_comparable_pairs(pairs_df)


def _find_rescaled_fetches(pairs_df: DataFrame) -> DataFrame:
    """Find fetches whose values are those of an earlier fetch multiplied by a common `ratio`.

    Each fetch is compared with the latest earlier fetch with enough overlap. Ordinary revisions give varied
    ratios, so the interdecile range of the ratios must be at most half the relative rescaling. Changes
    that a constant offset explains much better are excluded.
    """

    def interdecile_range(quantiles_col: str) -> Column:
        return col(quantiles_col)[2] - col(quantiles_col)[0]

    value = col("value").cast("double")
    previous_value = col("before")
    quantiles = [0.1, 0.5, 0.9]
    overlaps_df = pairs_df.groupBy("series_id", "fetch", "earlier").agg(
        count("*").alias("n_compared"),
        size(collect_set(previous_value)).alias("n_distinct"),
        avg(F.abs(previous_value)).alias("level"),
        percentile(value / previous_value, quantiles).alias("ratios"),
        percentile(value - previous_value, quantiles).alias("shifts"),
    )
    candidates_df = overlaps_df.filter(col("n_distinct") >= MIN_DISTINCT).withColumns(
        {"confirmed": col("n_compared") >= MIN_CONFIRMING, "ratio": col("ratios")[1]}
    )
    return top_n_per_group(
        candidates_df, ["series_id", "fetch"], [desc("confirmed"), desc("earlier")]
    ).filter(
        (col("ratio") > 0)
        & (
            F.abs(col("ratio") - 1)
            >= greatest(2 * interdecile_range("ratios"), lit(MIN_RELATIVE_RESCALING))
        )
        & (
            2 * interdecile_range("shifts")
            >= interdecile_range("ratios") * col("level")
        )
    )


def _build_rebasing_chains(
    stored: DataFrame, feed: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the chronological `rebasings` array for each rescaled series in the catalog.

    A ratio to an older fetch includes any rebasings since then, so those are divided out to get the new factor.
    """

    def append_rebasing(chain: Column, candidate: Column) -> Column:
        factor = candidate["ratio"] / _cumulative_factor_since(
            chain, candidate["earlier"]
        )
        entry = array(
            struct(
                candidate["fetch"],
                factor,
                candidate["n_compared"],
                candidate["confirmed"],
            )
        ).cast(_REBASING_CHAIN_SCHEMA)
        return when(
            F.abs(factor - 1) >= MIN_RELATIVE_RESCALING, concat(chain, entry)
        ).otherwise(chain)

    skewed_keys_df = materialize(
        feed.groupBy("series_id").count().filter(col("count") > SERIES_ROWS), "crowded"
    )
    if skewed_keys_df.isEmpty():
        fetches_df = _find_rescaled_fetches(_pair_with_previous_by_series(stored, feed))
    else:
        unskewed_pairs_df = _pair_with_previous_by_series(
            stored, feed.join(broadcast(skewed_keys_df), "series_id", "left_anti")
        )
        skewed_pairs_df = _pair_with_previous(
            *(filter_by_series(df, broadcast(skewed_keys_df)) for df in (stored, feed))
        )
        fetches_df = _find_rescaled_fetches(unskewed_pairs_df).unionByName(
            _find_rescaled_fetches(skewed_pairs_df)
        )
    rescaled_df = filter_by_series(materialize(fetches_df, "rescaled"), catalog)
    candidates = sort_array(
        collect_list(struct("fetch", "earlier", "ratio", "n_compared", "confirmed"))
    )
    chains_df = rescaled_df.groupBy("series_id").agg(
        aggregate(
            candidates, array().cast(_REBASING_CHAIN_SCHEMA), append_rebasing
        ).alias("rebasings")
    )
    return materialize(chains_df, "rebasings")


def _cumulative_factor_since(chain: Column | str, fetch: Column) -> Column:
    """Return the product of the confirmed rebasing factors after `fetch`."""
    later_rebasings = F.filter(
        chain, lambda rebasing: rebasing["confirmed"] & (rebasing["fetch"] > fetch)
    )
    return aggregate(
        later_rebasings, lit(1.0), lambda acc, rebasing: acc * rebasing["factor"]
    )


def _simulate_upsert(
    stored: DataFrame, feed: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the values that upserting the given series would produce, each with its source fetch as `origin`."""
    updates_df = filter_by_series(
        deduplicate_readings(_valid_fetched_rows(feed)), series
    )
    merged_df = deduplicate_readings(
        updates_df.unionByName(drop_null_values(stored), allowMissingColumns=True)
    )
    return merged_df.select(*READING_KEY, "value", _fetch_key().alias("origin"))


def find_rebasings(stored: DataFrame, feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per rebasing, summarizing the readings that an upsert would leave on an older base."""
    with small_tasks(stored, feed):
        chains_df = _build_rebasing_chains(stored, feed, catalog)
        rebased_feed_df = prefilter_by_ids(feed, chains_df.select("series_id"))
        readings_df = materialize(
            _simulate_upsert(
                filter_by_series(stored, chains_df), rebased_feed_df, chains_df
            ),
            "readings",
        )
    stale_date = when(col("origin") < col("fetch"), col("observation_date"))
    return (
        readings_df.join(
            chains_df.select("series_id", inline("rebasings")), "series_id"
        )
        .withColumn("factor", F.round("factor", 8))
        .groupBy(
            "series_id",
            "fetch.fetched_at",
            "fetch.fetch_id",
            "factor",
            "n_compared",
            "confirmed",
        )
        .agg(
            count(stale_date).alias("n_left_behind"),
            F.max(stale_date).alias("last_left_behind"),
        )
    )


def splice_series(stored: DataFrame, feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge readings onto the latest base, rescaling and flagging those fetched before a rebasing."""
    factor = nullif(_cumulative_factor_since("rebasings", col("origin")), lit(1.0))
    rescaled_value = (col("value") * factor).try_cast(VALUE)
    with small_tasks(stored, feed):
        chains_df = _build_rebasing_chains(stored, feed, catalog)
        readings_df = materialize(_simulate_upsert(stored, feed, catalog), "readings")
    return readings_df.join(chains_df, "series_id", "left").select(
        *READING_KEY,
        coalesce(rescaled_value, "value").alias("value"),
        rescaled_value.isNotNull().alias("spliced"),
    )
