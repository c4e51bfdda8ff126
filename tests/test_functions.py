"""Tests for exact arithmetic, parsing, date, statistics and labeling functions."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cyclewatch.functions import dates, exact, labels
from cyclewatch.functions.parsing import is_number, parse_date, parse_value
from cyclewatch.functions.statistics import clip, finite_or_null, pearson
from tests.building import make_df, collect_sorted

MAX_UNSCALED_VALUE = 10**15 - 1
unscaled_values = st.integers(-MAX_UNSCALED_VALUE, MAX_UNSCALED_VALUE) | st.integers(
    -50, 50
)


def round_half_away_from_zero(number: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(number) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if number > 0 else -unscaled).scaleb(-scale)


@given(
    st.lists(st.tuples(unscaled_values, unscaled_values), min_size=100, max_size=200)
)
@example(
    [
        (MAX_UNSCALED_VALUE, 1),
        (-MAX_UNSCALED_VALUE, 1),
        (MAX_UNSCALED_VALUE, -MAX_UNSCALED_VALUE),
        (129, 128),
        (-127, -128),
        (5, 0),
    ]
)
def test_percent_change_is_the_exact_ratio_rounded_once(pairs):
    current, base = col("now"), col("base")
    change_cols = (
        exact.percent_change(current, base),
        exact.percent_change_ticks(current, base),
    )
    for a, b, change, change_ticks in (
        make_df("now long, base long", pairs).select("*", *change_cols).collect()
    ):
        assert change == (
            round_half_away_from_zero(Fraction(100 * (a - b), b), 4) if b else None
        )
        if b and abs(change) < 10**14:
            assert change_ticks == change * 10_000


@given(
    st.lists(
        st.lists(unscaled_values, min_size=1, max_size=8), min_size=20, max_size=30
    )
)
@example(
    [
        [MAX_UNSCALED_VALUE] * 366,
        [-MAX_UNSCALED_VALUE, 1 - MAX_UNSCALED_VALUE],
        [1] + [0] * 31,
        [-1] + [0] * 31,
        [1, 0],
    ]
)
def test_means_are_exact_and_rounded_once(groups):
    rows = [
        (key, Decimal(unscaled).scaleb(-4))
        for key, group in enumerate(groups)
        for unscaled in group
    ]
    grouped = make_df("key int, value decimal(15,4)", rows).groupBy("key")
    means_df = grouped.agg(exact.period_mean("value"), exact.rounded_mean(col("value")))
    for key, period_mean, rounded_mean in means_df.collect():
        exact_mean = Fraction(sum(groups[key]), len(groups[key]) * 10_000)
        assert (period_mean, rounded_mean) == (
            round_half_away_from_zero(exact_mean, 8),
            round_half_away_from_zero(exact_mean, 4),
        )


def test_numbers_are_parsed_strictly():
    # Synthetic malformed and extreme inputs.
    valid = {
        " 2.5  ": "2.5",
        "1e3": "1000",
        "45E-1": "4.5",
        "+.5": "0.5",
        "5.": "5",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "0.0000499999999999999999999999999999999999999999": "0",
        "99999999999.99994": "99999999999.9999",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-999999999": "0",
        "1e-99999999999999": "0",
    }
    oversized = ["1e11", "-99999999999.99995", "1e2147483647", "9" * 500]
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1,234",
        "7d",
        "e5",
        "1e",
        "- 1",
        "1\n",
        "\t1",
        "−1",
        "١",
        "0x1",
    ]
    expected = (
        {text: (True, Decimal(number)) for text, number in valid.items()}
        | dict.fromkeys(oversized, (True, None))
        | dict.fromkeys(invalid, (False, None))
    )
    text = col("text")
    parsed_df = make_df("text string", zip(expected)).select(
        text, is_number(text), parse_value(text)
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_dates_are_parsed_strictly():
    # Synthetic malformed inputs.
    invalid = [
        None,
        "",
        "2021-02-29",
        "2020-1-5",
        "2020",
        "2020-01-05T00",
        "2020-01-05\n",
        "0000-01-01",
    ]
    expected = {
        " 2020-02-29 ": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    } | dict.fromkeys(invalid)
    parsed_df = make_df("text string", zip(expected)).select(
        "text", parse_date(col("text"))
    )
    assert dict(parsed_df.collect()) == expected


def test_periods_between_matches_brute_force_count():
    period_key_fns = {
        "D": lambda day: day if day.weekday() < 5 else None,
        "W": lambda day: day.isocalendar()[:2],
        "M": lambda day: (day.year, day.month),
        "Q": lambda day: (day.year, (day.month - 1) // 3),
        "A": lambda day: day.year,
    }
    start_dates = [date(1969, 12, 24) + timedelta(days=n) for n in range(12)]
    durations = [timedelta(days=n) for n in (*range(1, 16), 95, 740)]
    date_ranges = [
        (freq, start, start + duration)
        for freq in period_key_fns
        for start in start_dates
        for duration in durations
    ]
    df = make_df("code string, a date, b date", date_ranges)
    for freq, start_date, end_date, count in df.select(
        "*", dates.periods_between(*map(col, df.columns))
    ).collect():
        covered_periods = {
            period_key_fns[freq](start_date + timedelta(days=n))
            for n in range((end_date - start_date).days)
        }
        assert count == len(
            covered_periods
            - {period_key_fns[freq](start_date), period_key_fns[freq](end_date), None}
        )


def test_hour_start_preserves_hour_in_dst_gap():
    df = make_df("moment timestamp_ntz", [(datetime(2025, 3, 9, 2, 30),)])
    assert collect_sorted(df.select(dates.hour_start("moment").alias("hour"))) == [
        datetime(2025, 3, 9, 2)
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 1), (2, 3), (3, 2), (5, None), (None, 9)], pytest.approx(0.5)),
        ([(0.1, n) for n in range(50)] + [(7, None)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_uses_complete_pairs_and_is_null_when_undefined(pairs, expected):
    assert (
        make_df("x double, y double", pairs)
        .repartition(7)
        .agg(pearson("x", "y"))
        .first()[0]
        == expected
    )


def test_non_finite_values_become_null_and_clip_preserves_nulls():
    df = make_df("x double", zip([None, 1.5, -8.0, math.inf, -math.inf, math.nan]))
    results = df.select(clip(finite_or_null(col("x")))).collect()
    assert [row[0] for row in results] == [None, 1.5, -3.0, None, None, None]


@pytest.mark.parametrize(
    "rules, columns, cases",
    [
        (
            labels.SNAPSHOT_STATUS,
            "z_score",
            {
                "Significantly Above Normal": [[1.5001]],
                "Above Normal": [[1.5], [0.5001]],
                "Normal Range": [[0.5], [-0.5], [None]],
                "Below Normal": [[-1.5]],
                "Significantly Below Normal": [[-1.5001]],
            },
        ),
        (
            labels.CURVE_SIGNAL,
            "value",
            {
                "🔴 INVERTED - Recession Signal": [[-0.0001]],
                "🟡 WARNING - Flat Curve": [[0]],
                "🟢 NORMAL": [[0.25]],
                "🟢 STEEP - Growth Signal": [[0.75], [None]],
            },
        ),
        (
            labels.INFLATION_STATUS,
            "inflation_yoy",
            {
                "🔴 High Inflation": [[4.004]],
                "🟡 Above Target": [[4]],
                "🟢 Near Target": [[2.5], [1.5]],
                "🔵 Low Inflation": [[1.4999]],
            },
        ),
        (
            labels.LABOR_GRADE,
            "unemployment_rate jobless_claims",
            {
                "🟢 Strong": [[3.9, 249999]],
                "🟡 Moderate": [[4, 249999], [3.9, 250000]],
                "🔴 Weak": [[5, 200000], [4, 300000], [3.5, None]],
            },
        ),
        (
            labels.CONSUMER_GRADE,
            "consumer_sentiment retail_sales_yoy",
            {
                "🟢 Confident": [[80.1, 3.1]],
                "🟡 Cautious": [[80, 3.1], [90, 3]],
                "🔴 Pessimistic": [[60, 5], [90, 0], [90, None]],
            },
        ),
        (
            labels.CYCLE_PHASE,
            "gdp_growth_yoy unemployment_rate inflation_yoy yield_curve_spread",
            {
                "EXPANSION": [[2.1, 4.4, 2.9, 1]],
                "LATE CYCLE": [[1, 7, 2, 0.4]],
                "RECESSION": [[None, 6.1, 2, 1], [3.1, 6.1, 2, 1], [-0.1, 3, 2, 1]],
                "EARLY RECOVERY": [[3.1, 6, 2, 1]],
                "MID CYCLE": [[None, 4, 2, 1], [2, 4, 2, 1], [0, 4, 2, 0]],
            },
        ),
        (
            labels.INVERSE_STRENGTH,
            "correlation",
            {
                "Strong Negative": [[-0.51]],
                "Moderate Negative": [[-0.5]],
                "Weak": [[-0.2]],
                "Positive": [[0.2], [None]],
            },
        ),
        (
            labels.DIRECT_STRENGTH,
            "correlation",
            {"Strong Positive": [[0.51]], "Moderate": [[0.5], [-0.9], [None]]},
        ),
        (
            labels.RuleSet({"it's \\ up": "x > 0"}, "down"),
            "x",
            {"it's \\ up": [[1]], "down": [[0]]},
        ),
    ],
)
def test_label_rules_at_boundary_values(rules, columns, cases):
    schema = "expected string, " + ", ".join(
        f"{name} decimal(15,4)" for name in columns.split()
    )
    df = make_df(
        schema,
        [(label, *values) for label, inputs in cases.items() for values in inputs],
    )
    assert df.filter(rules.label() != col("expected")).collect() == []
