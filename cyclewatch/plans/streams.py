"""Streaming jobs that process all available input and return their output table.

When rerun with the same `folder`, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.sources.inputs import Inputs
from cyclewatch.sources.scratch import create_scratch_folder
from cyclewatch.streaming import monitoring, readings


def _resolve_session_and_folder(
    inputs: Inputs, folder: str | None
) -> tuple[SparkSession, str]:
    return inputs.spark, folder or create_scratch_folder(inputs.spark, "stream")


def stream_upsert_observations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert observations from the streaming feed, handling late data, duplicates and restarts."""
    inputs = Inputs(spark, data_dir)
    job = readings.LiveReadings(
        *_resolve_session_and_folder(inputs, folder),
        inputs.catalog,
        inputs.observations
    )
    return job.drain(inputs.stream("raw_observations"))


def stream_snapshot_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh each series' latest reading, changes and status from the streaming feed."""
    inputs = Inputs(spark, data_dir)
    sources = (inputs.catalog, inputs.observations, inputs.metadata)
    return readings.LiveSnapshot(
        *_resolve_session_and_folder(inputs, folder), *sources
    ).drain(inputs.stream("raw_observations"))


def stream_monthly_means(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute monthly means of streaming readings, with revisions replacing earlier values."""
    inputs = Inputs(spark, data_dir)
    return readings.LiveMonthlyMeans(
        *_resolve_session_and_folder(inputs, folder)
    ).drain(inputs.stream("raw_observations"))


def stream_inversion_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the current signal of each streaming yield spread and the start of any ongoing inversion."""
    inputs = Inputs(spark, data_dir)
    job = readings.InversionMonitor(
        *_resolve_session_and_folder(inputs, folder), inputs.catalog
    )
    return job.drain(inputs.stream("raw_observations"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute hourly health metrics for the streaming feed: volume, duplicates, missing values and invalid dates."""
    inputs = Inputs(spark, data_dir)
    return monitoring.FeedHealth(*_resolve_session_and_folder(inputs, folder)).drain(
        inputs.stream("raw_observations")
    )


def stream_fetch_reconciliation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reconcile the fetch log with landed rows to detect truncated and unlogged fetches."""
    inputs = Inputs(spark, data_dir)
    job = monitoring.FetchReconciliation(*_resolve_session_and_folder(inputs, folder))
    return job.drain(inputs.stream("fetch_log"), inputs.stream("raw_observations"))
