"""Test edge cases in dashboards, reports and user-defined rules."""

from datetime import date

import pytest

from cyclewatch.operators import dashboards, reports
from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.operators.rules import apply_rules
from cyclewatch.plans.directory import discover_jobs
from cyclewatch.schemas import CALCULATED_METRICS, SERIES_CATALOG, SERIES_METADATA
from tests.building import catalog, make_df, collect_sorted, month
from tests.comparing import assert_same_rows


def metrics(*rows):
    """Build a metrics DataFrame from (series, date, value) tuples, using the value for the level and all changes."""
    return make_df(
        CALCULATED_METRICS,
        [
            (series_id, day, value, value, value, value)
            for series_id, day, value in rows
        ],
    )


def test_date_with_only_non_dashboard_series_produces_null_row():
    dashboard_df = dashboards.build_wide_dashboard(
        metrics(("DGS10", month(0), 1), ("untracked", month(1), 1)), catalog("DGS10")
    )
    assert collect_sorted(dashboard_df) == [(1, month(0), *[None] * 10)]


def test_uses_max_value_when_series_share_an_indicator():
    catalog_df = make_df(
        SERIES_CATALOG, [(series_id, "", "", 1, "UNRATE") for series_id in "ABC"]
    )
    metrics_df = metrics(("A", month(0), 4), ("B", month(0), 5), ("C", month(0), None))
    assert collect_sorted(
        dashboards.build_wide_dashboard(metrics_df, catalog_df), "unemployment_rate"
    ) == [5]


def test_growth_is_forward_filled_three_rows_and_not_across_start_date():
    gdp_rows = [
        ("GDP", month(n, 2015), value) for n, value in [(-1, 9), (1, 2), (6, 3)]
    ]
    metrics_df = metrics(
        *gdp_rows, *(("UNRATE", month(n, 2015), 4) for n in range(-1, 7))
    )
    filled = collect_sorted(
        dashboards.build_monthly_dashboard(metrics_df, catalog("GDP", "UNRATE")),
        "gdp_growth_yoy",
    )
    assert filled == [None, 2, 2, 2, 2, None, 3]


@pytest.mark.parametrize(
    "other_months, expected", [([], 2), ([1, 2], 2), ([1, 2, 3], None)]
)
def test_forward_fill_limit_counts_rows_from_any_series(other_months, expected):
    metrics_df = metrics(
        ("GDP", month(0), 2),
        ("UNRATE", month(9), 4),
        *(("X", month(n), 1) for n in other_months),
    )
    assert collect_sorted(
        dashboards.build_monthly_dashboard(metrics_df, catalog("GDP", "UNRATE", "X")),
        "gdp_growth_yoy",
    ) == [expected]


def test_as_of_alignment_looks_back_92_days_and_never_ahead():
    days = [date(2019, 12, 31), date(2020, 4, 2), date(2020, 4, 3)]
    metrics_df = metrics(
        ("ICSA", date(2020, 1, 1), 1000), *(("UNRATE", day, 3) for day in days)
    )
    aligned = collect_sorted(
        dashboards.build_asof_dashboard(metrics_df, catalog("ICSA", "UNRATE")),
        "jobless_claims",
        "labor_market",
    )
    assert aligned == [(None, "🔴 Weak"), (1000, "🟢 Strong"), (None, "🔴 Weak")]


def test_rules_and_subtraction_apply_before_display_rounding():
    metrics_df = metrics(
        ("CPIAUCSL", month(0), 4.004),
        ("FEDFUNDS", month(0), 5.008),
        ("CPIAUCSL", month(-1), 1),
    )
    report_df = reports.inflation(metrics_df, catalog("CPIAUCSL", "FEDFUNDS"))
    assert collect_sorted(report_df) == [
        (1, month(0), 4.0, None, 5.01, 1.0, "🔴 High Inflation")
    ]


def test_economy_without_unemployment_data_defaults_to_mid_cycle():
    report_df = reports.cycle_phase(metrics(("GDP", month(0), -5)), catalog("GDP"))
    assert collect_sorted(report_df) == [(1, None, "MID CYCLE", *[None] * 5)]


def test_coverage_counts_unrelated_series_and_strong_correlation_threshold_is_exclusive():
    series = {
        "FEDFUNDS": [0.1, 0.2, 0.3, 9],
        "CPIAUCSL": [0.7, 2.1, 1.4, 9],
        "X": [1] * 4,
        "Y": [1] * 3,
    }
    metrics_df = metrics(
        *(
            (name, month(n), v)
            for name, values in series.items()
            for n, v in enumerate(values)
        )
    )
    assert collect_sorted(reports.correlations(metrics_df, catalog(*series))) == [
        (1, "Fed Rate vs Inflation", 0.5, "Moderate"),
        (1, "Sentiment vs Retail Sales", None, "Moderate"),
        (1, "Unemployment vs Sentiment", None, "Positive"),
    ]


def test_snapshot_is_sorted_by_code_point_with_null_categories_last():
    sort_keys = [
        ("", "z"),
        *(("B", title) for title in (" z", "Z", "a", "￮", "😀")),
        ("a", "A"),
        (None, "A"),
    ]
    metadata_rows = [
        (f"S{9 - n}", title, "M", "", "", category)
        for n, (category, title) in enumerate(sort_keys)
    ]
    metrics_df = metrics(*((row[0], month(0), 1) for row in metadata_rows))
    report_df = reports.snapshot(metrics_df, make_df(SERIES_METADATA, metadata_rows))
    assert [row[:2] for row in report_df.collect()] == [
        (f"S{9 - n}", n + 1) for n in range(8)
    ]


@pytest.mark.parametrize("name", reports.HEADINGS)
def test_reports_support_display_headings_and_sort_by_date_descending(
    spark, data_root, name
):
    report_df = discover_jobs()[f"report_{name}"](spark, str(data_root / "sf0.001"))
    renamed_df = reports.rename_to_headings(report_df, name)
    headings = list(reports.HEADINGS[name].values())
    assert renamed_df.columns[-len(headings) :] == headings
    if "Date" in headings:
        by_key = renamed_df.toPandas().groupby(renamed_df.columns[: -len(headings)])
        assert by_key["Date"].is_monotonic_decreasing.all()


def test_rule_table_above_inline_limit_produces_same_labels(inputs):
    args = (derive_metrics(inputs.observations), inputs.catalog, inputs.label_rules)
    assert_same_rows(apply_rules(*args, inline_rules=3), apply_rules(*args))
