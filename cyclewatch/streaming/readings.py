"""Streaming jobs that incrementally update readings and their derived tables."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclewatch.indicators import YIELD_SPREAD
from cyclewatch.operators import cycles, dashboards
from cyclewatch.operators.feed import (
    ingest_subset,
    deduplicate_readings,
    filter_valid_rows,
)
from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.operators.resample import monthly_means
from cyclewatch.operators.selection import filter_by_series, filter_by_indicators
from cyclewatch.schemas import (
    BIGINT,
    DATE,
    MEAN,
    RATIO,
    READING_KEY,
    TEXT,
    TIME,
    VALUE,
    schema,
)
from cyclewatch.sources.sizing import small_tasks
from cyclewatch.sources.table import Table
from cyclewatch.streaming.job import StreamJob


class LiveReadings(StreamJob):
    """Maintains the most recently fetched valid value for each series and date.

    If `catalog` is given, only its series are ingested. Observations in `initial_df` seed the state. They
    have no fetch timestamp, so any fetched row replaces them. A late-arriving row from an older fetch never
    replaces a newer one.
    """

    state_schema = schema(
        series_id=TEXT, observation_date=DATE, value=VALUE, fetched_at=TIME, seq=BIGINT
    )
    state_key = READING_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame | None = None,
        initial_df: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.stored = initial_df

    def set_up(self) -> None:
        if self.stored is not None and not self.state.exists():
            with small_tasks(self.stored):
                self.state.create(self.stored.to(self.state_schema))
        super().set_up()

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        readings_df = deduplicate_readings(filter_valid_rows(batch_df))
        return (
            readings_df
            if self.catalog is None
            else filter_by_series(readings_df, self.catalog)
        )

    def fold(self, state_df: DataFrame) -> DataFrame:
        return deduplicate_readings(state_df)


class PerSeriesOutputJob(LiveReadings):
    """Extends `LiveReadings` with an output table, recomputed only for the series affected by each batch."""

    output_schema: StructType

    @abstractmethod
    def derive(self, readings_df: DataFrame) -> DataFrame:
        """Compute the output rows for a set of series from their full history of readings."""

    @property
    def output(self) -> Table:
        """The derived output table."""
        return Table(
            self.state.spark, f"{self.folder}/output", self.output_schema, ["series_id"]
        )

    def set_up(self) -> None:
        super().set_up()
        if not self.output.exists():
            with small_tasks(self.state.read()):
                self.output.create(
                    None if self.stored is None else self.derive(self.state.read())
                )

    def refresh(self, changes_df: DataFrame) -> None:
        changed_ids_df = changes_df.select("series_id").distinct()
        with small_tasks(self.state.read()):
            # A series with no remaining output gets a tombstone row of nulls, which replaces its previous rows.
            self.output.upsert(
                changed_ids_df.join(
                    self.derive(self.state.read_matching(changed_ids_df)),
                    "series_id",
                    "left",
                )
            )

    def result(self) -> DataFrame:
        return self.output.read().dropna(how="all", subset=self.output_schema.names[1:])


class LiveSnapshot(PerSeriesOutputJob):
    """Maintains each series' latest reading, change metrics and status. Drops a series if a change overflows."""

    output_schema = schema(
        series_id=TEXT,
        title=TEXT,
        units=TEXT,
        category=TEXT,
        current_value=VALUE,
        mom_change=RATIO,
        yoy_change=RATIO,
        z_score=RATIO,
        as_of_date=DATE,
        status=TEXT,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        initial_df: DataFrame,
        metadata_df: DataFrame,
    ):
        super().__init__(spark, folder, catalog, initial_df)
        self.metadata = metadata_df

    def derive(self, readings_df: DataFrame) -> DataFrame:
        return dashboards.build_snapshot(derive_metrics(readings_df), self.metadata)


class LiveMonthlyMeans(PerSeriesOutputJob):
    """Maintains monthly means. A revision replaces the previous value, so it is not double-counted."""

    output_schema = schema(
        series_id=TEXT, month_date=DATE, n_dates=BIGINT, mean_value=MEAN
    )

    def derive(self, readings_df: DataFrame) -> DataFrame:
        return monthly_means(readings_df).withColumnsRenamed(
            {"n_rows": "n_dates", "value": "mean_value"}
        )


class InversionMonitor(PerSeriesOutputJob):
    """Tracks the current signal and inversion duration of each yield spread."""

    output_schema = schema(
        economy_id=BIGINT,
        series_id=TEXT,
        as_of_date=DATE,
        spread=VALUE,
        signal=TEXT,
        inverted_since=DATE,
        inverted_rows=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(
            spark, folder, filter_by_indicators(catalog, [YIELD_SPREAD.indicator])
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return ingest_subset(batch_df, self.catalog)

    def derive(self, readings_df: DataFrame) -> DataFrame:
        return cycles.get_current_signals(readings_df, self.catalog)
