"""Test smoothing, segmentation and resampling against naive reference implementations."""

from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from cyclewatch.operators import (
    cycles,
    deflation,
    level_shifts,
    quality,
    resample,
    smoothing,
)
from cyclewatch.schemas import OBSERVATIONS, SERIES_METADATA
from tests.building import catalog, make_df, collect_sorted, month, observations


def generate_random_walk(length, level=100.0, seed=0):
    return (level + np.random.default_rng(seed).normal(size=length).cumsum()).round(4)


def test_exponential_smoothing_matches_pandas_ewm_across_blocks():
    values = np.concatenate(
        [generate_random_walk(250, 1e10), generate_random_walk(650)]
    )
    actual = np.array(
        collect_sorted(
            smoothing.smooth_exponentially(observations(A=values)),
            "smooth_3",
            "smooth_12",
        )
    )
    expected = [
        pd.Series(values).ewm(span=span, adjust=False).mean() for span in (3, 12)
    ]
    np.testing.assert_allclose(actual.T, expected, rtol=1e-10)


@pytest.mark.parametrize("frequency, penalty", [("Q", 1600), ("M", 129600)])
def test_trend_matches_penalised_least_squares_solution(frequency, penalty):
    series = {
        f"S{length:03}": generate_random_walk(length, seed=length)
        for length in (1, 2, 3, 4, 5, 60, 301)
    }
    metadata_df = make_df(
        SERIES_METADATA,
        [(name, "", frequency) for name in series] + [("daily", "", "D")],
    )
    expected = []
    for values in series.values():
        second_diff = np.diff(np.eye(len(values)), 2, axis=0)
        expected.append(
            np.linalg.solve(
                np.eye(len(values)) + penalty * second_diff.T @ second_diff, values
            )
        )
    actual = collect_sorted(
        smoothing.extract_trend(observations(**series, daily=[1, 2, 3]), metadata_df),
        "trend",
    )
    np.testing.assert_allclose(actual, np.concatenate(expected), rtol=1e-8)


def test_trend_preserves_linear_series_regardless_of_gaps():
    metadata_df = make_df(SERIES_METADATA, [("A", "", "M")])
    trend_df = smoothing.extract_trend(observations(A=[1, None, 2, 3, 4]), metadata_df)
    assert collect_sorted(trend_df, "trend") == [1, 2, 3, 4]


def segment_lengths(values):
    def cost(segment):
        return sum(v * v for v in segment) - Fraction(sum(segment) ** 2, len(segment))

    candidates = [
        (cost(values[:split]) + cost(values[split:]), split)
        for split in range(12, len(values) - 11)
    ]
    if not candidates or min(candidates)[0] >= cost(values) / 5:
        return [len(values)]
    _, split = min(candidates)
    return segment_lengths(values[:split]) + segment_lengths(values[split:])


def test_level_shifts_match_exact_brute_force():
    rng = np.random.default_rng(1)
    series = {
        "constant": [5] * 40,
        "exactly one fifth": [-1, 1] * 6 + [3, 5] * 6,
        "huge level": [99_999_999_990] * 15 + [99_999_999_991] * 15,
        "short": [0] * 12 + [9] * 11,
        "tied cuts": [0] * 20 + [5] + [10] * 20,
    }
    for n in range(30):
        levels = np.repeat(4 ** rng.permutation(6)[:4], rng.integers(5, 40, size=4))
        series[f"random {n}"] = (
            levels + rng.integers(-2, 3, size=len(levels))
        ).tolist()
    expected = [
        (name, length)
        for name in sorted(series)
        for length in segment_lengths(series[name])
    ]
    assert len(expected) > len(series) + 10
    assert (
        collect_sorted(
            level_shifts.segment_series(observations(**series)), "series_id", "n_rows"
        )
        == expected
    )


def test_forward_fill_does_not_propagate_filled_values():
    grid_df = resample.monthly_grid(
        observations(A=[None, 2, None, None, None, None, 3, None])
    )
    assert collect_sorted(grid_df, "value", "source_month") == [(2, month(1))] * 4 + [
        (None, None),
        (3, month(6)),
    ]


def test_interpolation_is_day_weighted_and_never_extrapolates():
    rows = [
        ("A", date(2021, 1, 22), 0),
        ("A", date(2021, 3, 13), -50),
        ("B", month(0), 7),
    ]
    observations_df = make_df(OBSERVATIONS, rows)
    assert collect_sorted(resample.interpolate_monthly(observations_df)) == [
        ("A", date(2021, 2, 1), -10, True),
        ("A", date(2021, 3, 1), -38, True),
        ("B", month(0), 7, False),
    ]


@pytest.mark.parametrize("jump, flagged", [(10, []), (10.0001, [10.0001])])
def test_spike_must_strictly_exceed_ten_deviations(jump, flagged):
    assert (
        collect_sorted(
            quality.find_spikes(observations(A=[1, 0, 1, 0, 0, jump])), "step"
        )
        == flagged
    )


def test_decimal_errors_are_distinguished_from_level_shifts_and_sign_changes():
    observations_df = observations(
        A=[50, 5.1, 52, 5300, 54],
        B=[5, 5, 50, 50],
        C=[5, -50, 5],
        D=[0] * 3,
        E=[-2, -20, -2],
    )
    assert collect_sorted(
        quality.find_slips(observations_df), "series_id", "places", "suggested_value"
    ) == [
        ("A", 1, 51),
        ("A", -2, 53),
        ("E", -1, -2),
    ]


def test_turning_points_alternate_and_exclude_series_boundaries():
    wave = [abs(n % 20 - 10) for n in range(7, 55)]
    actual = collect_sorted(
        cycles.find_turning_points(observations(GDP=wave), catalog("GDP")),
        "month_date",
        "kind",
        "phase_months",
    )
    assert actual == [
        (month(13), "peak", None),
        (month(23), "trough", 10),
        (month(33), "peak", 10),
    ]


def test_decimal_errors_of_any_magnitude_are_detected_at_boundaries_and_in_volatile_series():
    decimal_errors_df = quality.find_slips(
        observations(
            calm=[100, 101, 102, 103],
            first=[1, 101, 102, 103],
            four_places=[100, 1_010_000, 102],
            last=[100, 101, 102, 1030],
            lively=[100, 108, 101, 1090, 120, 112],
            near_zero=[0.05, -0.03, 0.01, 0.1, 0.01, 0.07],
            new_level=[100, 101, 1020, 1030, 1040],
        )
    )
    assert collect_sorted(
        decimal_errors_df, "series_id", "places", "suggested_value"
    ) == [
        ("first", 2, 100),
        ("four_places", -4, 101),
        ("last", -1, 103),
        ("lively", -1, 109),
    ]


def test_frequency_audit_reports_missing_and_mismatched_frequencies():
    def make_series(interval_months):
        return [1, *[None] * (interval_months - 1)] * 3

    observations_df = observations(
        absent=[1],
        blank=make_series(1),
        bimonthly=make_series(2),
        fine=make_series(3),
        half=make_series(6),
        single=[1],
    )
    declared = {
        "absent": None,
        "blank": "",
        "bimonthly": "M",
        "empty": None,
        "fine": "Q",
        "half": "M",
        "single": "M",
    }
    metadata_df = make_df(
        SERIES_METADATA, [(name, "", code) for name, code in declared.items()]
    )
    actual = dict(
        collect_sorted(
            quality.audit_frequencies(observations_df, metadata_df),
            "series_id",
            "observed",
        )
    )
    assert actual == {
        "absent": None,
        "bimonthly": None,
        "blank": "M",
        "empty": None,
        "half": "SA",
    }


def test_detects_turning_points_in_annual_series():
    annual_df = observations(
        GDP=[
            value
            for level in (1, 2, 3, 9, 3, 2, 1, 2, 3)
            for value in [level, *[None] * 11]
        ]
    )
    assert collect_sorted(
        cycles.find_turning_points(annual_df, catalog("GDP")), "month_date", "kind"
    ) == [
        (month(36), "peak"),
        (month(72), "trough"),
    ]


def test_adjusts_for_inflation_by_month_and_complete_quarter():
    rest_of_year = [None] * 8
    observations_df = observations(
        CPIAUCSL=[40, 50, 60, 0, *rest_of_year, 80, 100, 120, 200],
        GDP=[10, None, None, 10, *rest_of_year, 30],
        RSXFS=[10, None, None, 10, *rest_of_year, 10, 10],
    )
    adjusted_df = deflation.adjust_for_inflation(
        observations_df, catalog("CPIAUCSL", "GDP", "RSXFS")
    )
    assert collect_sorted(
        adjusted_df, "series_id", "price", "real_value", "real_growth_yoy"
    ) == [
        ("GDP", 50, 40, None),
        ("GDP", None, None, None),
        ("GDP", 100, 60, 50),
        ("RSXFS", 40, 50, None),
        ("RSXFS", 0, None, None),
        ("RSXFS", 80, 25, -50),
        ("RSXFS", 100, 20, None),
    ]
