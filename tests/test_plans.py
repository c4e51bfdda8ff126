"""Test physical query plans with automatic broadcast joins disabled."""

import re

import pytest

from cyclewatch.operators.feed import ingest, triage
from cyclewatch.plans.directory import discover_jobs


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_metrics_prune_columns_push_down_filters_and_skip_unused_ranks(
    spark, data_dir, plan_of
):
    plan = plan_of(discover_jobs()["yoy_change"](spark, data_dir))
    assert "PushedFilters: [IsNotNull(value)]" in plan and "created_at" not in plan
    assert plan.count("Sort [") == 1


def test_reports_filter_series_before_computing_metrics(spark, data_dir, plan_of):
    plan = plan_of(discover_jobs()["report_labor"](spark, data_dir))
    assert plan.index("LeftSemi") > plan.rindex("Window [")


@pytest.mark.parametrize(
    "name, passes",
    [("latest_date", 0), ("rows_at_anchor_date", 1), ("pivot_single_row", 1)],
)
def test_anchor_date_jobs_compute_metrics_at_most_once(
    spark, data_dir, plan_of, name, passes
):
    assert (
        plan_of(discover_jobs()[name](spark, data_dir)).count("max(overflows") == passes
    )


def test_correlation_report_scans_observations_once(spark, data_dir, plan_of):
    assert (
        plan_of(discover_jobs()["report_correlations"](spark, data_dir)).count(
            "observations.parquet"
        )
        == 1
    )


@pytest.mark.parametrize("clean", [ingest, triage])
def test_feed_is_partially_deduplicated_before_first_shuffle_and_parsed_once(
    inputs, plan_of, clean
):
    plan = plan_of(clean(inputs.feed, inputs.catalog))
    before_first_shuffle = plan[: plan.index("raw_observations.parquet")].rsplit(
        "Exchange ", 1
    )[1]
    assert re.search("WindowGroupLimit.*Partial", before_first_shuffle)
    assert plan.count("[0-9]{4}-") == 1
