"""Test that streaming matches batch results regardless of micro-batch boundaries, arrival order or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from cyclewatch.plans.definitions import load_sql_definition
from cyclewatch.schemas import RAW_OBSERVATIONS, SERIES_METADATA
from cyclewatch.streaming.readings import InversionMonitor, LiveReadings, LiveSnapshot
from tests.awkward import write_edge_case_inputs
from tests.building import (
    catalog,
    make_feed_rows,
    make_df,
    collect_sorted,
    month,
    observations,
)
from tests.comparing import query

STREAMED_TABLES = ("raw_observations", "fetch_log")
NUM_PARTS = 3


class LandingZone:
    """An input directory where streamed tables are written on demand as part files of randomly ordered rows."""

    def __init__(self, root):
        self.whole = write_edge_case_inputs(root / "whole")
        self.folder = root / "landing [live]"
        self.folder.mkdir()
        self.tables = {
            path.stem: pq.read_table(path) for path in (root / "whole").iterdir()
        }
        for name, table in self.tables.items():
            if name in STREAMED_TABLES:
                (self.folder / f"{name}.parquet").mkdir()
            else:
                pq.write_table(table, self.folder / f"{name}.parquet")

    def land(self, part_index):
        for name in STREAMED_TABLES:
            row_indices = np.random.default_rng(0).permutation(
                self.tables[name].num_rows
            )[part_index::NUM_PARTS]
            pq.write_table(
                self.tables[name].take(row_indices),
                self.folder / f"{name}.parquet" / f"{part_index}.parquet",
            )


def collect_after_each_batch(job, readings, *columns):
    job.set_up()
    for batch_id, row in enumerate(make_feed_rows(*readings)):
        job.apply_batch(make_df(RAW_OBSERVATIONS, [row]), batch_id)
        yield collect_sorted(job.result(), *columns)


def test_snapshot_excludes_series_while_change_metric_overflows(spark, tmp_path):
    metadata_df = make_df(SERIES_METADATA, [("A", "Title")])
    job = LiveSnapshot(
        spark, str(tmp_path), catalog("A"), observations(A=[0.0001]), metadata_df
    )
    readings = [
        ("A", "2020-02-01", "."),
        ("A", "2020-02-01", "1000"),
        ("A", "2020-01-01", "999"),
    ]
    assert list(collect_after_each_batch(job, readings, "current_value")) == [
        [0.0001],
        [],
        [1000],
    ]


def test_revisions_extend_and_end_yield_curve_inversion(spark, tmp_path):
    job = InversionMonitor(spark, str(tmp_path), catalog("T10Y2Y"))
    updates = [(1, "-1"), (0, "-1"), (0, "0"), (1, "0")]
    readings = [("T10Y2Y", month(n).isoformat(), value) for n, value in updates]
    batch_results = list(
        collect_after_each_batch(job, readings, "inverted_since", "inverted_rows")
    )
    assert batch_results == [
        [(month(1), 1)],
        [(month(0), 2)],
        [(month(1), 1)],
        [(None, 0)],
    ]
