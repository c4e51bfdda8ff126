"""Test that observations are shuffled as little as possible, even with automatic broadcast joins disabled."""

import re
from datetime import datetime

import pytest

from cyclewatch.operators import rebasing
from cyclewatch.plans.steps import slice_series
from cyclewatch.sources import sizing
from cyclewatch.sources.inputs import Inputs
from cyclewatch.sources.scratch import materialize
from cyclewatch.warehouse.store import Warehouse
from tests.building import (
    make_catalog_rows,
    make_feed_rows,
    collect_sorted,
    make_monthly_rows,
    write_inputs,
)

RUN_TIME = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("shuffles"),
        series_catalog=make_catalog_rows("fetched", "idle"),
        observations=make_monthly_rows(fetched=[1, 2], idle=[3], untracked=[4]),
        raw_observations=make_feed_rows(
            ("fetched", "2020-02-01", "20"),
            ("fetched", "2020-03-01", "30"),
            ("untracked", "2020-01-01", "40"),
        ),
    )
    return Inputs(spark, input_dir)


@pytest.fixture
def steps_above(configure, capsys):
    """Return a function that lists the physical plan nodes from the first scan of a path up to the root."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def trace_scan_to_root(df, path):
        df.explain()
        nodes_by_depth = {}
        for line in capsys.readouterr().out.splitlines():
            depth = re.match(r"[ :+-]*", line).end()
            nodes_by_depth = {
                level: node for level, node in nodes_by_depth.items() if level < depth
            } | {depth: line[depth:]}
            if "FileScan" in line and path in line:
                return "\n".join(reversed(nodes_by_depth.values()))

    return trace_scan_to_root


def capture_materialized(module, monkeypatch):
    """Capture the intermediate DataFrames that a module materializes, keyed by name."""
    captured = {}
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df, name: materialize(captured.setdefault(name, df), name),
    )
    return captured


def test_only_rebased_series_are_reparsed(given, steps_above, monkeypatch):
    materialized = capture_materialized(rebasing, monkeypatch)
    rebasing.find_rebasings(given.observations, given.feed, given.catalog)
    plan = steps_above(materialized["readings"], "raw_observations")
    assert (
        -1
        < plan.find("BroadcastHashJoin")
        < plan.index("Generate")
        < plan.index("Exchange hash")
    )


def test_slicing_tracked_series_reuses_metrics_shuffle(spark, given, steps_above):
    sliced_df = slice_series(spark, given.folder)
    assert steps_above(sliced_df, "/observations.parquet").count("Exchange hash") == 1
    assert collect_sorted(sliced_df, "value") == [1, 2, 3]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_large_lookup_is_repartitioned_into_small_tasks(
    spark, given, tmp_path, steps_above, monkeypatch, broadcast_bytes
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create(given.metadata, given.observations)
    monkeypatch.setattr(sizing, "TASK_BYTES", 64)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    result_df = warehouse.lookup(given.catalog.union(given.catalog))
    (shuffle,) = re.findall(
        "Exchange hash.*", steps_above(result_df, "/calculated_metrics/")
    )
    assert "REPARTITION_BY_NUM" in shuffle
    assert collect_sorted(result_df, "value") == [1, 2, 3]
