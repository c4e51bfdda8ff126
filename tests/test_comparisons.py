"""Tests for rolling and lead-lag correlations, phase spells, drawdowns and cross-economy statistics."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from cyclewatch.indicators import DASHBOARD_MEASURES, names
from cyclewatch.operators import comovement, correlation, cycles, peers, reports
from cyclewatch.operators.resample import monthly_means
from cyclewatch.schemas import ECONOMIES, MEAN
from tests.building import (
    catalog,
    make_df,
    collect_sorted,
    month,
    make_monthly_dashboard,
    observations,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("correlate", [correlation.rolling, correlation.lead_lag])
def test_correlations_are_invariant_to_large_offset(correlate):
    noise = np.random.default_rng(0).normal(size=(len(DASHBOARD_MEASURES), 40)) / 1000
    base_df = make_monthly_dashboard({1: dict(zip(names(DASHBOARD_MEASURES), noise))})
    shifted_df = base_df.withColumns(
        {name: (col(name) + 9 * 10**10).cast(MEAN) for name in base_df.columns[2:]}
    )
    assert_same_rows(correlate(shifted_df), correlate(base_df))


def test_rolling_correlation_requires_twelve_months_and_nonzero_variance_in_window():
    dashboard_df = make_monthly_dashboard(
        {1: {"fed_funds_rate": [0.1] + [0.7] * 39, "inflation_yoy": range(40)}}
    )
    rolling_df = correlation.rolling(dashboard_df).filter(
        col("relationship") == "Fed Rate vs Inflation"
    )
    non_null_indices = [
        n
        for n, r in enumerate(collect_sorted(rolling_df, "correlation"))
        if r is not None
    ]
    assert non_null_indices == list(range(11, 36))


def test_lead_lag_counts_calendar_months_across_gaps():
    noise = np.random.default_rng(0).normal(size=67)
    dashboard_df = make_monthly_dashboard(
        {1: {"yield_curve_spread": noise[7:], "gdp_growth_yoy": noise[:-7]}}
    )
    lead_lag_df = correlation.lead_lag(
        dashboard_df.filter(F.month("observation_date") != 3)
    )
    assert lead_lag_df.count() == 75
    correlated_df = lead_lag_df.filter(col("correlation") > 0.999)
    assert collect_sorted(correlated_df, "target", "lead_months") == [
        ("gdp_growth_yoy", 7)
    ]


def test_missing_months_do_not_split_spells_or_create_transitions():
    rows = [
        (1, month(n), phase)
        for n, phase in [(0, "UP"), (5, "UP"), (6, "DOWN"), (12, "UP")]
    ]
    phases_df = make_df("economy_id long, observation_date date, phase string", rows)
    spells = collect_sorted(
        cycles.find_phase_spells(phases_df), "phase", "n_months", "next_phase"
    )
    assert spells == [("UP", 2, "DOWN"), ("DOWN", 1, "UP"), ("UP", 1, None)]
    assert collect_sorted(cycles.compute_phase_transitions(phases_df)) == [
        (1, "UP", "DOWN", 1, 1),
        (12, "UP", "UP", 1, 1),
    ]


def test_drawdown_ends_on_return_to_peak_and_has_null_depth_for_negative_peak():
    drawdowns_df = cycles.find_drawdowns(
        observations(GDP=[8, 8, 6, 6, 8, 7], INDPRO=[-1, -2]), catalog("GDP", "INDPRO")
    )
    assert collect_sorted(
        drawdowns_df, "peak_date", "trough_date", "recovery_date", "depth_pct"
    ) == [
        (month(1), month(2), month(4), 25),
        (month(4), month(5), None, 12.5),
        (month(0), month(1), None, None),
    ]


def test_inversion_ends_on_zero_but_not_on_null():
    episodes_df = cycles.find_inversions(
        observations(T10Y2Y=[-1, None, -2, 0, -1]), catalog("T10Y2Y")
    )
    assert collect_sorted(episodes_df, "n_rows", "min_spread", "ongoing") == [
        (2, -2, False),
        (1, -1, True),
    ]


def test_tied_economies_share_ranks_and_zero_or_null_population_has_no_weight():
    dashboard_df = make_monthly_dashboard(
        {n: {"inflation_yoy": [rate]} for n, rate in enumerate([1, 5, 5, 9])}
    )
    ranks = collect_sorted(
        peers.rank_economies(dashboard_df), "rank_from_top", "percentile_rank"
    )
    assert ranks == [(4, 25), (2, 62.5), (2, 62.5), (1, 100)]
    economies_df = make_df(
        ECONOMIES,
        [(n, "", 1, population) for n, population in enumerate([300, 100, 0, None])],
    )
    assert collect_sorted(
        peers.average_blocs(dashboard_df, economies_df), "n_economies", "weighted_mean"
    ) == [(4, 2)]


def test_unpaired_outlier_does_not_reduce_correlation_precision():
    """One series has 15-digit values with tiny variance. Its unpaired first value has a misplaced decimal point."""
    ticks, other_values = np.random.default_rng(1).integers(0, 50, (2, 30))
    large_values = [
        Decimal("9876543210.9"),
        *(Decimal("98765432109") + Decimal(int(n)) / 10_000 for n in ticks),
    ]
    small_values = [None, *other_values.tolist()]
    measures = {
        "consumer_sentiment": large_values,
        "yield_curve_spread": large_values,
        "unemployment_rate": [-1, *small_values[1:]],
    }
    dashboard_df = make_monthly_dashboard({1: measures}).withColumn(
        "unemployment_rate", nullif("unemployment_rate", lit(-1))
    )
    relationship = "Unemployment vs Sentiment"
    result_dfs = [
        correlation.rolling(dashboard_df).filter(
            f"relationship = '{relationship}' AND n_months = 30"
        ),
        correlation.lead_lag(dashboard_df).filter(
            "target = 'unemployment_rate' AND lead_months = 0"
        ),
        reports.correlate_relationships(dashboard_df).withColumnRenamed(
            relationship, "correlation"
        ),
        comovement.correlate_series(
            monthly_means(observations(A=large_values, B=small_values)),
            catalog("A", "B"),
        ),
    ]
    expected = pytest.approx(np.corrcoef(ticks, other_values)[0, 1], abs=1e-12)
    assert [df.first().correlation for df in result_dfs] == [expected] * 4
