"""Test that the task count scales with input size while the size of each task stays bounded."""

import math
import re
from pathlib import Path

import pytest

from cyclewatch.plans.directory import discover_jobs
from cyclewatch.sources import sizing
from cyclewatch.sources.inputs import Inputs
from tests.awkward import write_edge_case_inputs
from tests.comparing import assert_same_rows

# Lazy jobs that build a query plan without triggering an action.
PLANNED = [
    "latest_n",
    "exponential_smoothing",
    "forward_fill_monthly",
    "forward_fill",
    "calculated_metrics",
    "slice_series",
    "classify_by_rules",
    "storage_projection",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("sizing") / "with blanks")


@pytest.fixture
def task_count(spark, folder, monkeypatch):
    """Lower the target task size so the observations table counts as large, and return the expected task count."""
    size_bytes = (Path(folder) / "observations.parquet").stat().st_size
    monkeypatch.setattr(
        sizing, "TASK_BYTES", size_bytes // (spark.sparkContext.defaultParallelism + 9)
    )
    return math.ceil(size_bytes / sizing.TASK_BYTES)


def test_spark_conf_is_restored_after_nested_contexts_and_errors(
    spark, folder, task_count
):
    inputs = Inputs(spark, folder)
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sizing.small_tasks(inputs.observations):
        with sizing.small_tasks(inputs.observations, inputs.feed):
            pass
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(task_count)
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_small_tables_leave_spark_conf_unchanged(spark, folder):
    original_conf = spark.conf.getAll
    with sizing.small_tasks(Inputs(spark, folder).observations):
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", PLANNED)
def test_series_partition_count_scales_with_input_size(
    spark, folder, task_count, capsys, name
):
    discover_jobs()[name](spark, folder).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(series_id#\d+, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert partition_counts and min(map(int, partition_counts)) >= task_count


@pytest.mark.parametrize("name", ["calculated_metrics", "stream_monthly_means"])
def test_results_are_independent_of_task_size(spark, folder, request, name):
    expected = discover_jobs()[name](spark, folder).toArrow()
    request.getfixturevalue("task_count")
    assert_same_rows(discover_jobs()[name](spark, folder), expected)
