"""Shared helpers for loading job inputs and setting up warehouses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.indicators import Measure
from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.operators.selection import filter_by_series, filter_by_indicators
from cyclewatch.sources.inputs import Inputs
from cyclewatch.sources.scratch import create_scratch_folder
from cyclewatch.warehouse.store import Warehouse


def load_metrics_and_catalog(
    spark: SparkSession, data_dir: str, measures: Iterable[Measure] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the metrics derived from the stored observations, along with the series catalog.

    If `measures` is given, metrics are computed only for the series they require. Spark cannot push
    a later catalog join below the metric windows, so the series are filtered here, before the
    windows and their shuffle.
    """
    inputs = Inputs(spark, data_dir)
    observations = inputs.observations.drop("created_at")
    catalog = inputs.catalog
    if measures is not None:
        observations = filter_by_series(
            observations, filter_by_indicators(catalog, (m.indicator for m in measures))
        )
    return derive_metrics(observations), catalog


def scratch_warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    """Return a temporary warehouse that lasts until the application ends, without creating its tables."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"), database)


def copy_stored_to_warehouse(inputs: Inputs, folder: str | None = None) -> Warehouse:
    """Copy the stored series into a warehouse, in a scratch folder by default.

    If `folder` already contains a warehouse, it is reused.
    """
    warehouse = (
        Warehouse(inputs.spark, folder) if folder else scratch_warehouse(inputs.spark)
    )
    if not warehouse.observations.exists():
        warehouse.create(inputs.metadata, inputs.observations)
    return warehouse
