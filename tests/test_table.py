"""Tests for table upserts and table state after failed writes."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from cyclewatch.schemas import CALCULATED_METRICS, OBSERVATIONS, READING_KEY
from cyclewatch.sources import table as table_module
from cyclewatch.sources.table import Table
from tests.building import collect_sorted, month, observations

RUN_TIME = datetime(2026, 1, 1)
NAMES = "ABCDEFGHIJKL"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), OBSERVATIONS, READING_KEY)
    table.create(observations(**{name: [1, 2, None] for name in NAMES}))
    return table


def list_parquet_files(table):
    return set(Path(table.folder).glob("*/*.parquet"))


def row_count(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_upsert_writes_only_incoming_rows(table):
    files_before = list_parquet_files(table)
    table.upsert(observations(**dict.fromkeys(NAMES, [9])))
    assert files_before < list_parquet_files(table) and row_count(
        list_parquet_files(table) - files_before
    ) == len(NAMES)
    assert collect_sorted(table.read(), "value") == [9, 2, None] * len(NAMES)


def test_write_parallelism_scales_with_data_size(spark, table):
    files_before = list_parquet_files(table)
    large_df = (
        spark.range(300_000)
        .selectExpr("string(xxhash64(id)) AS series_id")
        .to(OBSERVATIONS)
    )
    table.upsert(large_df)
    assert len(files_before) == 1 and len(list_parquet_files(table) - files_before) > 4


@pytest.mark.parametrize("pushed_ids", [0, 10])
def test_read_matching_merges_requested_series_across_layers(
    table, monkeypatch, pushed_ids
):
    monkeypatch.setattr(table_module, "MAX_PUSHED_IDS", pushed_ids)
    table.upsert(observations(A=[5, 6], C=[7]))
    table.upsert(observations(A=[8]))
    assert collect_sorted(
        table.read_matching(observations(A=[0, 0], B=[0], Z=[0])), "value"
    ) == [8, 6, None, 1, 2, None]


def test_small_layers_are_compacted_without_rewriting_large_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LAYERS", 4)
    table = Table(spark, str(tmp_path), OBSERVATIONS, READING_KEY)
    table.create(observations(A=[n * n * 7919 % 10**9 for n in range(20_000)]))
    (base_layer,) = table.current().layers
    for n in range(8):
        table.upsert(observations(A=[n] * (8 - n)))
    assert table.current().layers[0] == base_layer and len(table.current().layers) <= 4
    values_before = collect_sorted(table.read(), "value")
    table.compact()
    assert (
        len(table.current().layers) == 1
        and collect_sorted(table.read(), "value") == values_before
    )
    assert (
        values_before[:8] == [7, 6, 5, 4, 3, 2, 1, 0] and len(values_before) == 20_000
    )


def test_reads_use_snapshot_isolation(table):
    snapshot_df = table.read()
    table.upsert(observations(A=[9]))
    assert (
        collect_sorted(snapshot_df, "value")[0],
        collect_sorted(table.read(), "value")[0],
    ) == (1, 9)


def test_failed_write_leaves_table_unchanged(table):
    rows_before = collect_sorted(table.read())
    with pytest.raises(Exception, match="is not true"):
        table.upsert(
            table.read().withColumn(
                "check", assert_true(col("series_id") != "L").isNull()
            )
        )
    assert collect_sorted(table.read()) == rows_before


def test_uncommitted_writes_and_partial_commits_are_ignored(table):
    rows_before = collect_sorted(table.read())
    staged = table.stage(observations(A=[9]))
    (Path(table.folder) / "_commits" / "cut-off.draft").write_text(
        '{"version": 1, "lay'
    )
    assert collect_sorted(table.read()) == rows_before
    assert table.unused_folders() == [f"{table.folder}/{staged.layers[-1]}"]


def test_commit_fails_on_concurrent_write_conflict(table):
    staged = table.stage(observations(A=[9]))
    table.upsert(observations(B=[8]))
    with pytest.raises(FileExistsError):
        table.commit(staged)


def test_upsert_keyed_by_series_id_replaces_entire_series(spark, table):
    series_keyed_table = Table(spark, table.folder, OBSERVATIONS, ["series_id"])
    series_keyed_table.upsert(observations(A=[7]))
    assert collect_sorted(series_keyed_table.read(), "value") == [7, *[1, 2, None] * 11]


def test_current_returns_latest_commit(table):
    for version in range(1, 40):
        table.create(build=str(version))
        assert (table.current().version, table.current().build) == (
            version,
            str(version),
        )


def test_read_fails_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path), OBSERVATIONS, READING_KEY).read()
