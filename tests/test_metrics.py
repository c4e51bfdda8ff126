"""Tests for the six standard metrics and their calendar-based and point-in-time variants."""

import statistics
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cyclewatch.operators import lookback
from cyclewatch.operators.metrics import (
    derive_metrics,
    find_overflow_candidates,
    find_overflowing_rows,
    profile_series,
)
from cyclewatch.operators.ordering import latest_per_group
from cyclewatch.schemas import METRIC_TYPES, OBSERVATIONS
from tests.building import make_df, collect_sorted, observations
from tests.comparing import assert_same_rows

GOLDEN = {
    "ties": [
        (100, None, None, 100, 100, -0.9445, 33.33),
        (110, 10, None, 105, 105, -0.1463, 58.33),
        (110, 0, None, 106.6667, 106.6667, -0.1463, 58.33),
        (99, -10, None, 106.3333, 104.75, -1.0243, 16.67),
        (120, 21.2121, 20, 109.6667, 107.8, 0.6518, 83.33),
        (132, 10, 20, 117, 111.8333, 1.6096, 100),
    ],
    "zeros and negatives": [
        (2, None, None, 2, 2, 1.4142, 100),
        (0, -100, None, 1, 1, 0, 58.33),
        (0, None, None, 0.6667, 0.6667, 0, 58.33),
        (-1, None, None, -0.3333, 0.25, -0.7071, 33.33),
        (-2, 100, -200, -1, -0.2, -1.4142, 16.67),
        (1, -150, None, -0.6667, 0, 0.7071, 83.33),
    ],
    "constant": [
        (5, None, None, 5, 5, 0, 66.67),
        (5, 0, None, 5, 5, 0, 66.67),
        (5, 0, None, 5, 5, 0, 66.67),
    ],
    "one row": [(7, None, None, 7, 7, 0, 100)],
}


def make_daily_series(values):
    return make_df(
        OBSERVATIONS,
        [("A", date(1990, 1, 1) + timedelta(days=n), v) for n, v in enumerate(values)],
    )


@pytest.mark.parametrize("case", GOLDEN)
def test_golden_values(case):
    metrics_df = derive_metrics(observations(A=[row[0] for row in GOLDEN[case]]))
    assert collect_sorted(metrics_df, "value", *METRIC_TYPES) == GOLDEN[case]


@given(
    st.lists(
        st.lists(st.integers(-20, 20) | st.none(), max_size=40), min_size=8, max_size=12
    )
)
def test_metrics_match_pandas_per_series(histories):
    series = {f"S{n:02}": values for n, values in enumerate(histories)}
    expected = []
    for values in series.values():
        s = pd.Series(values, dtype=float).dropna()
        changes = [
            100 * (s / s.shift(lag).replace(0, np.nan) - 1)
            for lag in (1, 12 if len(s) > 12 else 4)
        ]
        means = [s.rolling(window_size, 1).mean() for window_size in (3, 12)]
        scores = [((s - s.mean()) / s.std()).fillna(0), 100 * s.rank() / len(s)]
        expected.append(np.column_stack(changes + means + scores))
    actual = np.array(
        collect_sorted(derive_metrics(observations(**series)), *METRIC_TYPES), float
    ).reshape(-1, 6)
    np.testing.assert_allclose(
        actual[:, :5], np.vstack(expected)[:, :5], rtol=0, atol=0.0000501
    )
    np.testing.assert_allclose(
        actual[:, 5], np.vstack(expected)[:, 5], rtol=0, atol=0.00501
    )


def test_yoy_lag_switches_from_4_to_12_at_13_rows():
    assert collect_sorted(derive_metrics(observations(A=range(1, 13))), "yoy_change")[
        4::7
    ] == [400, 50]
    assert collect_sorted(
        derive_metrics(observations(A=range(1, 14))), "yoy_change"
    ) == [None] * 12 + [1200]


def test_yoy_lag_can_be_overridden():
    assert (
        collect_sorted(
            derive_metrics(observations(A=range(1, 14)), year_rows=4), "yoy_change"
        )[4]
        == 400
    )


def test_drops_only_series_whose_rounded_change_overflows():
    observations_df = observations(
        fits=[1000, "10000999.9994"],
        rounds_up=[1000, "10000999.9995"],
        falls=[1, -9999],
        yearly=[1, 11, 121, 1331, 14641],
    )
    dropped_ids = ["falls", "rounds_up", "yearly"]
    valid_rows = collect_sorted(
        derive_metrics(observations_df), "series_id", "mom_change"
    )
    assert valid_rows == [("fits", None), ("fits", 999999.9999)]
    assert (
        collect_sorted(find_overflowing_rows(observations_df), "series_id")
        == dropped_ids
    )
    assert set(collect_sorted(find_overflow_candidates(observations_df))) >= set(
        dropped_ids
    )


def test_large_offset_does_not_reduce_precision():
    noise = [Decimal(n) / 10_000 for n in (3, 1, 4, 1, 5, 9, 2, 6)]
    shifted_df = observations(A=[99_999_999_999 + delta for delta in noise])
    base_df = observations(A=noise)
    assert collect_sorted(derive_metrics(shifted_df), "z_score") == collect_sorted(
        derive_metrics(base_df), "z_score"
    )
    expected_stddev = float(statistics.stdev(noise))
    assert collect_sorted(profile_series(shifted_df), "std_value") == [
        pytest.approx(expected_stddev, rel=1e-12)
    ]


def test_z_score_rounds_half_away_from_zero():
    scores = collect_sorted(
        derive_metrics(make_daily_series([0.3] * 1023 + [0.7])), "z_score"
    )
    assert set(scores) == {-0.0313, 31.9688}


def test_sums_do_not_overflow_on_long_series_of_max_values():
    max_value = "99999999999.9999"
    observations_df = make_daily_series([max_value] * 10_000)
    assert set(
        collect_sorted(derive_metrics(observations_df), "rolling_avg_12m", "z_score")
    ) == {(float(max_value), 0)}
    assert set(
        collect_sorted(
            lookback.compute_calendar_metrics(observations_df), "avg_12_months"
        )
    ) == {float(max_value)}
    assert collect_sorted(
        profile_series(observations_df), "mean_value", "std_value"
    ) == [(float(max_value), 0)]


@pytest.mark.parametrize(
    "base_day, change",
    [
        (date(2021, 2, 28), 100),
        (date(2021, 2, 22), 100),
        (date(2021, 2, 21), None),
        (date(2021, 3, 1), None),
    ],
)
def test_mom_change_for_march_31_uses_last_week_of_february(base_day, change):
    observations_df = make_df(
        OBSERVATIONS, [("A", base_day, 1), ("A", date(2021, 3, 31), 2)]
    )
    assert collect_sorted(
        lookback.compute_calendar_metrics(observations_df), "mom_change"
    ) == [None, change]


def test_calendar_means_exclude_window_start_date():
    days = [date(2021, 2, 28), date(2021, 3, 1), date(2021, 5, 28)]
    observations_df = make_df(
        OBSERVATIONS, [("A", day, value) for day, value in zip(days, (100, 1, 2))]
    )
    assert (
        collect_sorted(
            lookback.compute_calendar_metrics(observations_df), "avg_3_months"
        )[-1]
        == 1.5
    )


def test_latest_point_in_time_scores_match_standard_scores(inputs):
    columns = ["series_id", "z_score", "percentile_rank"]
    standard_df = latest_per_group(
        derive_metrics(inputs.observations), "series_id"
    ).select(columns)
    point_in_time_df = latest_per_group(
        lookback.without_hindsight(inputs.observations), "series_id"
    ).select(columns)
    assert_same_rows(
        point_in_time_df.join(standard_df, "series_id", "left_semi"), standard_df
    )


def make_multiple_daily_series(**series):
    start_date = date(2000, 1, 1)
    rows = [
        (series_id, start_date + timedelta(n), value)
        for series_id, values in series.items()
        for n, value in enumerate(values)
    ]
    return make_df(OBSERVATIONS, rows)


@pytest.mark.parametrize("derive", [derive_metrics, lookback.without_hindsight])
def test_z_score_rounds_half_away_from_zero_at_any_magnitude(derive):
    """One value followed by 1,023 of another gives |z| = 1/32, a rounding tie. Changing one row by 0.0001 breaks it."""
    levels = [
        Decimal(text)
        for text in "0.0002 7 1234.5678 25000.1234 987654.321 31415926.5358 99999999999".split()
    ]
    series = {
        f"tie {n}": [level / 2, *[level] * 1023]
        for n, level in enumerate([*levels, *(-x for x in levels)])
    }
    max_level, tick = levels[-1], Decimal("0.0001")
    series |= {
        "above": [-max_level, *[max_level] * 1022, max_level + tick],
        "below": [-max_level, max_level + tick, *[max_level] * 1022],
    }
    actual = dict(
        collect_sorted(
            latest_per_group(derive(make_multiple_daily_series(**series)), "series_id"),
            "series_id",
            "z_score",
        )
    )
    expected_ties = {
        f"tie {n}": 0.0313 if n < len(levels) else -0.0313
        for n in range(2 * len(levels))
    }
    assert actual == expected_ties | {"above": 0.0313, "below": 0.0312}


def test_overflowing_series_is_dropped_only_in_storable_mode():
    overflowing_df = observations(A=[0.0001, 1000])
    assert derive_metrics(overflowing_df).isEmpty()
    unfiltered_df = derive_metrics(overflowing_df, storable=False)
    assert collect_sorted(unfiltered_df, "mom_change", "rolling_avg_3m") == [
        (None, 0.0001),
        (999_999_900, 500.0001),
    ]
