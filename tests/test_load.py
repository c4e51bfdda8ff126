"""Tests for loading the feed into the warehouse. The corrupt readings are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.plans.definitions import load_sql_definition
from cyclewatch.plans.loading import load_journal, successive_loads
from cyclewatch.sources.inputs import Inputs
from cyclewatch.warehouse.outputs import unpivot_sheets, diff_cells
from cyclewatch.warehouse.store import Warehouse
from tests.building import (
    STORED_AT,
    make_catalog_rows,
    make_feed_rows,
    collect_sorted,
    month,
    make_monthly_rows,
    write_inputs,
)
from tests.comparing import query

RUN_TIME = datetime(2026, 1, 1)
STORED_SERIES = {"good": [1, 2], "undated": [3], "jumps": [0.0001], "retired": [4]}
FAILING_READINGS = [
    ("undated", "2020-01-01", "30"),
    ("undated", "2020-02-30", "."),
    ("blank", "2020-01-01", "."),
    ("blank", "1999-01-01", "1"),
    ("untitled", "2020-01-01", "1"),
    ("huge", "2020-01-01", "1e11"),
    ("huge", "2020-01-01", "1"),
    ("jumps", "2020-02-01", "1000"),
]
VALID_READINGS = [
    ("good", "2020-02-01", "20"),
    ("good", "2020-03-01", "30"),
    ("new", "2020-01-01", "5"),
]
EXPECTED_FAILURE_COUNTS = dict.fromkeys(
    ["bad_date", "no_data", "bad_metadata", "oversized_value", "metric_overflow"], 1
)


def prepare_load(spark, base_dir, readings, database=None):
    """Return inputs with the given readings as their feed, and a warehouse seeded with STORED_SERIES."""
    write_inputs(
        base_dir,
        series_catalog=[
            *make_catalog_rows("good", "new", "undated", "blank", "huge", "jumps"),
            ("untitled", None, "", 1),
        ],
        series_metadata=[
            (series_id, "Old title", "M", "", "", "", STORED_AT)
            for series_id in STORED_SERIES
        ],
        observations=make_monthly_rows(**STORED_SERIES),
        raw_observations=make_feed_rows(*readings),
    )
    inputs = Inputs(spark, str(base_dir))
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), database)
    warehouse.create(inputs.metadata, inputs.observations)
    return inputs, warehouse


def collect_tables(warehouse):
    return {
        name: collect_sorted(table.read()) for name, table in warehouse.tables.items()
    }


def test_declare_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    database = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.series_metadata")
    warehouse = Warehouse(spark, str(tmp_path), database)
    with pytest.raises(ValueError, match="managed"):
        warehouse.declare(str(tmp_path))
    assert spark.table(f"{database}.series_metadata").count() == 3
