"""Jobs that track revisions, withdrawals and metadata changes in the source data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.operators import rebasing, revisions
from cyclewatch.sources.inputs import Inputs

VINTAGES = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reading with its validity interval."""
    return revisions.reading_versions(Inputs(spark, data_dir).feed)


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and magnitude of revisions to each series' initially fetched values."""
    return revisions.measure_revisions(Inputs(spark, data_dir).feed)


def reverted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that a stale record reverted to an older value, which a load would then persist."""
    return revisions.find_reversions(revision_history(spark, data_dir))


def rebased_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each rebasing of a series by the source and report how much history must be refetched."""
    inputs = Inputs(spark, data_dir)
    return rebasing.find_rebasings(inputs.observations, inputs.feed, inputs.catalog)


def spliced_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice stored and fetched readings onto a common base to remove discontinuities caused by rebasing."""
    inputs = Inputs(spark, data_dir)
    return rebasing.splice_series(inputs.observations, inputs.feed, inputs.catalog)


def vintage_snapshot(
    spark: SparkSession, data_dir: str, vintages: Sequence[date] = VINTAGES
) -> DataFrame:
    """Reconstruct the snapshot as of each vintage date from the data fetched by then."""
    inputs = Inputs(spark, data_dir)
    readings = revisions.vintage_readings(
        inputs.feed, inputs.catalog, inputs.observations, vintages
    )
    return revisions.vintage_snapshots(readings, inputs.metadata)


def withdrawn_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that the source has since withdrawn; upserts never delete them."""
    inputs = Inputs(spark, data_dir)
    return revisions.find_withdrawn(inputs.feed, inputs.observations)


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each series' frequency, units and seasonal adjustment, which upserts overwrite."""
    return revisions.attribute_versions(Inputs(spark, data_dir).series_info)
