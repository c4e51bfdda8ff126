"""Jobs that dry-run warehouse writes against a copy of the stored tables and return the results."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cyclewatch.concurrency import run_concurrently
from cyclewatch.functions.dates import timestamp_ntz_literal
from cyclewatch.indicators import YIELD_SPREAD
from cyclewatch.operators import merge
from cyclewatch.operators.feed import ingest
from cyclewatch.operators.metadata import describe_series, refusal
from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.operators.reports import INFLATION_MEASURES, RECENT_START
from cyclewatch.operators.selection import filter_by_series, filter_by_indicators
from cyclewatch.plans.common import copy_stored_to_warehouse, scratch_warehouse
from cyclewatch.schemas import READING_KEY
from cyclewatch.sources.csv_files import export_csv
from cyclewatch.sources.inputs import Inputs
from cyclewatch.sources.scratch import materialize, create_scratch_folder
from cyclewatch.sources.sizing import small_tasks
from cyclewatch.warehouse.load import (
    Load,
    LoadSettings,
    load_by_month,
    run_load,
    run_refresh,
)
from cyclewatch.warehouse.outputs import diff_sheets, publish_sheets
from cyclewatch.warehouse.store import VIEWS, Warehouse

log = logging.getLogger(__name__)

# A fixed default run time keeps dry-run results deterministic.
RUN_TIME = datetime(2026, 1, 1)
LOOKUP_DAY = date(2025, 1, 1)


def _build_load_settings(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime
) -> LoadSettings:
    return LoadSettings(
        run_time=run_time,
        feed=inputs.path("raw_observations"),
        series_info=inputs.path("series_info"),
        catalog=inputs.path("series_catalog"),
        warehouse=warehouse.folder,
        exports=create_scratch_folder(inputs.spark, "exports"),
    )


@contextmanager
def _temporary_sql_warehouse(
    inputs: Inputs, *contents: DataFrame
) -> Iterator[Warehouse]:
    """Yield a new warehouse with its tables and views registered in a database that is dropped on exit."""
    warehouse = scratch_warehouse(inputs.spark, database=f"cyclewatch_{uuid4().hex}")
    warehouse.create(*contents)
    try:
        warehouse.declare(inputs.path("series_catalog"))
        yield warehouse
    finally:
        inputs.spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")


def full_load_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a full load and export; return the stored metrics with each series' `last_updated`."""
    inputs = Inputs(spark, data_dir)
    warehouse = copy_stored_to_warehouse(inputs)
    run_load(spark, _build_load_settings(inputs, warehouse, run_time))
    update_times = warehouse.metadata.read().select("series_id", "last_updated")
    return warehouse.metrics.read().join(update_times, "series_id", "left")


def scheduled_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the feed and republish both display sheets; return the changed cells."""
    inputs = Inputs(spark, data_dir)
    sheets_folder = create_scratch_folder(spark, "sheets")
    warehouse = copy_stored_to_warehouse(inputs)
    initial_sheets = publish_sheets(warehouse, inputs.catalog, sheets_folder)
    before = {
        name: sheet._replace(rows=materialize(sheet.rows, "sheet"))
        for name, sheet in initial_sheets.items()
    }
    _, after = run_refresh(
        spark, _build_load_settings(inputs, warehouse, run_time), sheets_folder
    )
    with small_tasks(*(sheet.rows for sheet in after.values())):
        return diff_sheets(before, after)


def first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Create an empty warehouse, backfill it from the feed and return its first snapshot."""
    inputs = Inputs(spark, data_dir)
    with _temporary_sql_warehouse(inputs) as warehouse:
        Load.prepare(
            warehouse, inputs.feed, inputs.series_info, inputs.catalog, run_time
        ).run()
        history_stats = (
            warehouse.select("observations")
            .groupBy("series_id")
            .agg(
                count("*").alias("n_observations"),
                F.min("observation_date").alias("first_date"),
            )
        )
        return materialize(
            warehouse.select("current_snapshot").join(history_stats, "series_id"),
            "snapshot",
        )


def load_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate failure recovery: interrupt a load before its metrics are committed, then rerun it.

    Returns per-series control totals for the three tables, which match those of an uninterrupted load.
    """
    inputs = Inputs(spark, data_dir)
    load_args = (inputs.feed, inputs.series_info, inputs.catalog, run_time)
    interrupted_load = Load.prepare(copy_stored_to_warehouse(inputs), *load_args)
    interrupted_load.write_metadata()
    interrupted_load.write_observations()
    interrupted_load.stage_metrics()

    warehouse = Warehouse(spark, interrupted_load.warehouse.folder)
    Load.prepare(warehouse, *load_args).run()

    observation_totals = (
        warehouse.observations.read()
        .groupBy("series_id")
        .agg(
            count("*").alias("n_observations"),
            count_if(col("created_at") == timestamp_ntz_literal(run_time)).alias(
                "n_created"
            ),
            F.sum("value").alias("value_sum"),
        )
    )
    metric_totals = (
        warehouse.metrics.read()
        .groupBy("series_id")
        .agg(count("*").alias("n_metrics"), F.sum("yoy_change").alias("yoy_sum"))
    )
    return (
        warehouse.metadata.read()
        .select("series_id", "title", "last_updated")
        .join(observation_totals, "series_id", "left")
        .join(metric_totals, "series_id", "left")
        .fillna(0, ["n_observations", "n_created", "n_metrics"])
    )


def successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally by fetch month; return the observations with `yoy_change` and `z_score`."""
    inputs = Inputs(spark, data_dir)
    warehouse = copy_stored_to_warehouse(inputs)
    load_by_month(warehouse, inputs.feed, inputs.series_info, inputs.catalog)
    metrics = warehouse.metrics.read().select(*READING_KEY, "yoy_change", "z_score")
    return warehouse.observations.read().join(metrics, READING_KEY, "left")


def load_journal(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the monthly loads and return the journal of outcomes, failure reasons and writes per run and series.

    If `folder` is given, the warehouse and its journal are persisted there.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = copy_stored_to_warehouse(inputs, folder)
    load_by_month(warehouse, inputs.feed, inputs.series_info, inputs.catalog)
    journal = warehouse.journal.read()
    return journal.select("run_time", *journal.drop("run_time").columns)


def _profile_table(rows: DataFrame, name: str, kind: str) -> DataFrame:
    null_counts = (
        count_if(col(column).isNull()).alias(column) for column in rows.columns
    )
    counts = rows.agg(count("*").alias("row_count"), *null_counts)
    return counts.unpivot(
        "row_count", rows.columns, "column_name", "null_count"
    ).select(
        lit(name).alias("object_name"),
        "column_name",
        lit(kind).alias("object_kind"),
        "row_count",
        "null_count",
    )


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three tables and two views, and query their row and null counts through SQL."""
    inputs = Inputs(spark, data_dir)
    with _temporary_sql_warehouse(
        inputs, inputs.metadata, inputs.observations
    ) as warehouse:
        object_kinds = dict.fromkeys(warehouse.tables, "table") | dict.fromkeys(
            VIEWS, "view"
        )
        profiles = (
            _profile_table(warehouse.select(name), name, kind)
            for name, kind in object_kinds.items()
        )
        return materialize(reduce(DataFrame.unionByName, profiles), "profile")


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and query its dashboard view through SQL, as a charting tool would."""
    inputs = Inputs(spark, data_dir)
    with _temporary_sql_warehouse(
        inputs, inputs.metadata, inputs.observations
    ) as warehouse:
        with small_tasks(warehouse.metrics.read()):
            return materialize(warehouse.select("dashboard_wide"), "dashboard")


def warehouse_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three typical warehouse lookups: all yield spreads, recent inflation and a single date."""
    inputs = Inputs(spark, data_dir)
    warehouse = copy_stored_to_warehouse(inputs)
    inflation_series = filter_by_indicators(
        inputs.catalog, (measure.indicator for measure in INFLATION_MEASURES)
    )
    lookups = {
        "yield_curve": warehouse.lookup(
            filter_by_indicators(inputs.catalog, [YIELD_SPREAD.indicator])
        ),
        "inflation": warehouse.lookup(inflation_series, first=RECENT_START),
        "one_day": warehouse.lookup(first=LOOKUP_DAY, last=LOOKUP_DAY),
    }
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("lookup"), "*") for name, df in lookups.items()),
    )


def _get_rows_to_write(merged: DataFrame) -> DataFrame:
    """Return the merged rows to write, excluding existing rows that are absent from the incoming batch."""
    return merged.filter(col("action") != "kept")


def upsert_metadata(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Upsert the latest series attributes into the stored metadata, rejecting invalid rows.

    If `folder` is given, rejected rows are written there as the `refused_metadata` CSV export.
    """
    inputs = Inputs(spark, data_dir)
    table = scratch_warehouse(spark).metadata
    table.create(inputs.metadata)
    incoming_metadata = describe_series(inputs.catalog, inputs.series_info)
    batch = materialize(incoming_metadata.withColumn("refusal", refusal()), "batch")
    rejected = batch.dropna(subset="refusal")
    log.info(
        "Refused metadata rows: %s",
        dict(sorted(rejected.groupBy("refusal").count().collect())),
    )
    if folder:
        export_csv(rejected, folder, "refused_metadata")
    accepted = batch.filter(col("refusal").isNull())
    table.upsert(
        _get_rows_to_write(
            merge.merge_metadata(table.read_matching(accepted), accepted, run_time)
        )
    )
    return table.read_with_actions()


def upsert_observations(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new and revised readings into the stored observations, preserving creation timestamps."""
    inputs = Inputs(spark, data_dir)
    table = scratch_warehouse(spark).observations
    table.create(inputs.observations)
    readings = ingest(inputs.feed, inputs.catalog)
    table.upsert(
        _get_rows_to_write(
            merge.merge_observations(
                table.read_matching(inputs.feed), readings, run_time
            )
        )
    )
    return table.read_with_actions()


def upsert_metrics(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Recompute and upsert metrics for the series in the feed; return the changed rows."""
    inputs = Inputs(spark, data_dir)
    table = scratch_warehouse(spark).metrics
    with small_tasks(inputs.feed, inputs.observations):
        _, readings = run_concurrently(
            spark,
            lambda: table.create(derive_metrics(inputs.observations)),
            lambda: materialize(
                ingest(inputs.feed, inputs.catalog).select(*READING_KEY, "value"),
                "batch",
            ),
        )
        histories = merge.overlay(
            filter_by_series(
                inputs.observations, readings.select("series_id").distinct()
            ),
            readings,
        )
        table.upsert(
            _get_rows_to_write(
                merge.merge_metrics(
                    table.read_matching(readings), derive_metrics(histories), run_time
                )
            )
        )
    return table.last_upsert().filter(col("action") != "unchanged")
