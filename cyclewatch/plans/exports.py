"""Jobs that write CSV exports, to a scratch folder by default, and return the exported data."""

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.concurrency import run_concurrently
from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.plans.common import scratch_warehouse
from cyclewatch.plans.series import calculated_metrics
from cyclewatch.sources.inputs import Inputs
from cyclewatch.sources.scratch import create_scratch_folder
from cyclewatch.sources.sizing import small_tasks
from cyclewatch.warehouse import outputs


def export_dashboard_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the wide dashboard from 2010 onward for charting tools."""
    metrics = calculated_metrics(spark, data_dir)
    catalog = Inputs(spark, data_dir).catalog
    return outputs.export_dashboard(
        metrics, catalog, folder or create_scratch_folder(spark, "exports")
    )


def export_snapshot_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the latest reading of every series for KPI cards."""
    metrics = calculated_metrics(spark, data_dir)
    metadata = Inputs(spark, data_dir).metadata
    return outputs.export_snapshot(
        metrics, metadata, folder or create_scratch_folder(spark, "exports")
    )


def publish_display_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the stored series' monthly dashboard and snapshot as text; return one row per cell."""
    inputs = Inputs(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "sheets")
    warehouse = scratch_warehouse(spark)
    with small_tasks(inputs.observations):
        run_concurrently(
            spark,
            lambda: warehouse.metadata.create(inputs.metadata),
            lambda: warehouse.metrics.create(derive_metrics(inputs.observations)),
        )
    return outputs.unpivot_sheets(
        outputs.publish_sheets(warehouse, inputs.catalog, folder)
    )
