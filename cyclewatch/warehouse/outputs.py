"""CSV outputs for charting tools and spreadsheets."""

import logging
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)

from cyclewatch.concurrency import run_concurrently
from cyclewatch.operators import dashboards
from cyclewatch.sources.csv_files import export_csv, read_csv
from cyclewatch.sources.scratch import materialize
from cyclewatch.sources.sizing import small_tasks
from cyclewatch.warehouse.store import Warehouse

log = logging.getLogger(__name__)

EXPORT_START = date(2010, 1, 1)

# Output names, relative to the export folder.
DASHBOARD_EXPORT = "dashboard_export"
SNAPSHOT_EXPORT = "current_snapshot"
DASHBOARD_SHEET = "Dashboard Data"
SNAPSHOT_SHEET = "Current Snapshot"

_DATE_ORDER = ("observation_date", "economy_id")
_SHEET_KEYS = {
    DASHBOARD_SHEET: ("economy_id", "observation_date"),
    SNAPSHOT_SHEET: ("series_id",),
}


class Export(NamedTuple):
    """A DataFrame backed by the exported files, and the number of rows written."""

    rows: DataFrame
    row_count: int


def _replace(rows: DataFrame, folder: str, name: str) -> Export:
    row_count = export_csv(rows, folder, name)
    log.info("Wrote %d rows to %s/%s", row_count, folder, name)
    return Export(
        read_csv(rows.sparkSession, f"{folder}/{name}", rows.schema), row_count
    )


def _build_sorted_snapshot(metrics: DataFrame, metadata: DataFrame) -> DataFrame:
    # A global sort samples its input first. Shuffling beforehand avoids scanning the metrics twice.
    snapshot_df = dashboards.build_snapshot(metrics, metadata).hint("rebalance")
    return snapshot_df.orderBy(*dashboards.snapshot_order())


def format_as_text(rows: DataFrame) -> DataFrame:
    """Cast every column to a display string: ISO dates, full-scale decimals, and empty strings for nulls."""
    # Unlike `cast`, `try_cast` never formats decimals in scientific notation, regardless of ANSI mode.
    string_columns = (
        coalesce(col(name).try_cast("string"), lit("")) for name in rows.columns
    )
    return rows.select(*string_columns).toDF(*rows.columns)


def unpivot_sheets(sheets: dict[str, Export]) -> DataFrame:
    """Unpivot the published sheets to one row per cell: `sheet`, `row_key`, `column_name` and the string `cell`."""

    def unpivot_sheet(name: str, *key_columns: str) -> DataFrame:
        keyed_df = sheets[name].rows.withColumns(
            {"sheet": lit(name), "row_key": concat_ws("|", *key_columns)}
        )
        return keyed_df.unpivot(
            ["sheet", "row_key"], sheets[name].rows.columns, "column_name", "cell"
        ).fillna("")

    return reduce(
        DataFrame.union,
        (
            unpivot_sheet(name, *key_columns)
            for name, key_columns in _SHEET_KEYS.items()
        ),
    )


def diff_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells 'added', 'removed' or 'changed' between two exports, with their old and new values."""
    join_keys = ["sheet", "row_key", "column_name"]
    joined_df = old.withColumnRenamed("cell", "old_cell").join(
        new.withColumnRenamed("cell", "new_cell"), join_keys, "full"
    )
    change_type = (
        when(isnull("old_cell"), "added")
        .when(isnull("new_cell"), "removed")
        .otherwise("changed")
    )
    changed_df = joined_df.filter(~equal_null("old_cell", "new_cell"))
    return changed_df.select(
        *join_keys, change_type.alias("change"), "old_cell", "new_cell"
    )


def diff_sheets(old: dict[str, Export], new: dict[str, Export]) -> DataFrame:
    """Compare two sets of published sheets with `diff_cells`. Unchanged rows are dropped before unpivoting."""
    old_changed, new_changed = {}, {}
    for name, key_columns in _SHEET_KEYS.items():
        columns = old[name].rows.columns
        union_df = (
            old[name]
            .rows.withColumn("is_new", lit(False))
            .union(new[name].rows.withColumn("is_new", lit(True)))
        )
        row_struct = struct(*columns)
        key_window = Window.partitionBy(concat_ws("|", *key_columns))
        is_unmatched = F.min("is_new").over(key_window) == F.max("is_new").over(
            key_window
        )
        is_changed = is_unmatched | (
            F.min(row_struct).over(key_window) != F.max(row_struct).over(key_window)
        )
        changed_df = materialize(
            union_df.withColumn("differs", is_changed).filter("differs"), "changed-rows"
        )
        old_changed[name] = old[name]._replace(
            rows=changed_df.filter("NOT is_new").select(columns)
        )
        new_changed[name] = new[name]._replace(
            rows=changed_df.filter("is_new").select(columns)
        )
    return diff_cells(unpivot_sheets(old_changed), unpivot_sheets(new_changed))


def export_dashboard(
    metrics: DataFrame, catalog: DataFrame, folder: str, start_date: date = EXPORT_START
) -> DataFrame:
    """Export the wide dashboard sorted by date, and return a DataFrame over the written files."""
    dashboard_df = dashboards.build_wide_dashboard(metrics, catalog).filter(
        col("observation_date") >= start_date
    )
    return _replace(dashboard_df.orderBy(*_DATE_ORDER), folder, DASHBOARD_EXPORT).rows


def export_snapshot(metrics: DataFrame, metadata: DataFrame, folder: str) -> DataFrame:
    """Export the snapshot sorted by category and title, and return a DataFrame over the written files."""
    return _replace(
        _build_sorted_snapshot(metrics, metadata), folder, SNAPSHOT_EXPORT
    ).rows


def publish_sheets(
    warehouse: Warehouse, catalog: DataFrame, folder: str
) -> dict[str, Export]:
    """Overwrite both display sheets from the warehouse tables, and return the exports keyed by sheet name."""
    metrics = warehouse.metrics.read()
    metadata = warehouse.metadata.read()
    sheets = {
        DASHBOARD_SHEET: dashboards.build_monthly_dashboard(metrics, catalog).orderBy(
            *_DATE_ORDER
        ),
        SNAPSHOT_SHEET: _build_sorted_snapshot(metrics, metadata),
    }
    write_jobs = (
        partial(_replace, format_as_text(df), folder, name)
        for name, df in sheets.items()
    )
    with small_tasks(metrics):
        return dict(zip(sheets, run_concurrently(metrics.sparkSession, *write_jobs)))
