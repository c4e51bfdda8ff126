"""Test revised, reverted, withdrawn and rebased observations. The blank values are synthetic test data."""

from datetime import timedelta

from cyclewatch.operators import rebasing
from cyclewatch.schemas import RAW_OBSERVATIONS
from tests.building import (
    FETCHED_AT,
    catalog,
    feed,
    make_df,
    collect_sorted,
    month,
    observations,
)


def make_single_reading_fetches(**series):
    """Build a raw feed with successive fetches of each series' January 2020 observation."""
    return feed(
        *(
            (name, "2020-01-01", raw_value)
            for name, raw_values in series.items()
            for raw_value in raw_values.split()
        )
    )


def fetch_time_at_hour(hour_offset):
    return FETCHED_AT + timedelta(hours=hour_offset)


def make_fetches(**series):
    """Build a raw feed from each series' successive (start month offset, values) fetches, duplicating every row."""
    rows = [
        (
            name,
            month(start + n).isoformat(),
            str(value),
            fetch_id,
            fetch_time_at_hour(fetch_id),
        )
        for name, fetches in series.items()
        for fetch_id, (start, values) in enumerate(fetches)
        for n, value in enumerate(values)
    ]
    return make_df(RAW_OBSERVATIONS, [(seq, *row) for seq, row in enumerate(rows)] * 2)


def test_rebasings_are_detected_per_fetch_and_chained():
    levels = list(range(10, 110, 10))

    def make_scaled_fetch(factor, start):
        return start, [value * factor for value in levels[start:]]

    fetches = {
        "after_long": [make_scaled_fetch(1, 0), make_scaled_fetch(1.5, 4)],
        "from_stored": [make_scaled_fetch(1.5, 4)],
        "refetched": [make_scaled_fetch(2, 4), make_scaled_fetch(2, 1)],
        "stale_copy": [make_scaled_fetch(2, 2), make_scaled_fetch(1, 4)],
        "twice": [make_scaled_fetch(2, 2), make_scaled_fetch(3, 4)],
    }
    input_dfs = (
        observations(**dict.fromkeys(fetches, levels)),
        make_fetches(**fetches),
        catalog(*fetches),
    )
    assert collect_sorted(
        rebasing.find_rebasings(*input_dfs),
        "series_id",
        "fetch_id",
        "factor",
        "n_left_behind",
    ) == [
        ("after_long", 1, 1.5, 4),
        ("from_stored", 0, 1.5, 4),
        ("refetched", 0, 2, 1),
        ("stale_copy", 0, 2, 2),
        ("stale_copy", 1, 0.5, 4),
        ("twice", 0, 2, 2),
        ("twice", 1, 1.5, 4),
    ]
    rebased_values = [
        value * factor for factor in (1.5, 1.5, 2, 1, 3) for value in levels
    ]
    assert collect_sorted(rebasing.splice_series(*input_dfs), "value") == rebased_values


def test_revisions_level_shifts_and_unconfirmed_rebasings_do_not_rescale_history():
    history = {
        "few": range(1, 9),
        "flat": [0.25] * 8,
        "revised": range(10, 90, 10),
        "shifted": range(100, 108),
    }
    updates = {
        "few": [8, 10, 12, 14, 16],
        "flat": [0.5] * 6,
        "revised": [31, 40, 55, 59, 77, 88],
        "shifted": range(122, 128),
    }
    feed_df = make_fetches(
        **{name: [(8 - len(values), values)] for name, values in updates.items()}
    )
    input_dfs = observations(**history), feed_df, catalog(*history)
    rebasings_df = rebasing.find_rebasings(*input_dfs)
    assert collect_sorted(
        rebasings_df, "series_id", "factor", "n_compared", "confirmed"
    ) == [("few", 2, 5, False)]
    upserted = [
        value
        for name, values in updates.items()
        for value in [*history[name][: -len(values)], *values]
    ]
    assert collect_sorted(rebasing.splice_series(*input_dfs), "value") == upserted


def test_single_shuffle_pairing_matches_distributed_pairing(configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    observations_df = observations(A=[1, 0, None, 4], C=[5]).union(observations(A=[1]))
    feed_df = make_fetches(
        A=[(0, [1, 2, 3, 4]), (1, [4, 6, 8, 10])], B=[(0, [1]), (0, [1]), (0, [2])]
    )
    columns = ["series_id", "value", "fetch", "before", "earlier"]
    single_shuffle_df = rebasing._pair_with_previous_by_series(
        observations_df, feed_df.union(feed_df)
    ).select(columns)
    single_shuffle_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    distributed_rows = (
        rebasing._pair_with_previous(observations_df, feed_df.union(feed_df))
        .select(columns)
        .collect()
    )
    assert len(distributed_rows) == 8 and sorted(
        single_shuffle_df.collect(), key=repr
    ) == sorted(distributed_rows, key=repr)


def test_rebasings_are_detected_in_skewed_and_regular_series(monkeypatch):
    monkeypatch.setattr(rebasing, "SERIES_ROWS", 10)
    levels = list(range(10, 110, 10))
    doubled_fetch = (2, [2 * value for value in levels[2:]])
    feed_df = make_fetches(
        crowded=[(0, levels), doubled_fetch], ordinary=[doubled_fetch]
    )
    rebasings_df = rebasing.find_rebasings(
        observations(crowded=levels, ordinary=levels),
        feed_df,
        catalog("crowded", "ordinary"),
    )
    assert collect_sorted(rebasings_df, "series_id", "factor", "n_left_behind") == [
        ("crowded", 2, 2),
        ("ordinary", 2, 2),
    ]
