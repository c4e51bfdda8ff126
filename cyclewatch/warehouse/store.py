"""The three warehouse tables, their SQL catalog entries and the views over them."""

from contextlib import nullcontext
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclewatch import schemas
from cyclewatch.concurrency import run_concurrently
from cyclewatch.functions.labels import SNAPSHOT_STATUS, sql_string_literal
from cyclewatch.indicators import DASHBOARD_MEASURES
from cyclewatch.operators.metrics import derive_metrics
from cyclewatch.operators.selection import (
    SeriesSelector,
    filter_by_series_and_dates,
    filter_partitioned_by_series,
)
from cyclewatch.sources.folders import Folder
from cyclewatch.sources.sizing import is_large, prefilter_by_ids, small_tasks, spread
from cyclewatch.sources.table import Commit, Table

VIEWS = ("dashboard_wide", "current_snapshot")

_LAYERED_VIEW_SQL = """
    WITH layers AS ({layers})
    SELECT {columns} FROM layers
    LEFT JOIN (SELECT {key}, max(layer) AS newest FROM layers WHERE layer > 0 GROUP BY {key}) USING ({key})
    WHERE layer = coalesce(newest, 0)
"""
_DASHBOARD_VIEW_SQL = """
    SELECT economy_id, observation_date, {measures}
    FROM {database}.calculated_metrics JOIN parquet.{catalog} USING (series_id)
    GROUP BY economy_id, observation_date
"""
_SNAPSHOT_VIEW_SQL = """
    SELECT series_id, title, units, category,
           current_value, mom_change, yoy_change, z_score, as_of_date, {status} AS status
    FROM {database}.series_metadata
    JOIN (
        SELECT series_id,
               max(observation_date) AS as_of_date,
               max_by(value, observation_date) AS current_value,
               max_by(mom_change, observation_date) AS mom_change,
               max_by(yoy_change, observation_date) AS yoy_change,
               max_by(z_score, observation_date) AS z_score
        FROM {database}.calculated_metrics
        GROUP BY series_id
    ) USING (series_id)
"""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _filter_and_repartition(
    metrics: DataFrame, series: SeriesSelector, first: date | None, last: date | None
) -> DataFrame:
    """Filter by series and dates, repartitioning large tables to limit per-task sort size in later joins on series."""
    if not isinstance(series, DataFrame | None) or not is_large(metrics):
        return filter_by_series_and_dates(metrics, series, first, last)
    in_range_df = filter_by_series_and_dates(metrics, first=first, last=last)
    if series is None:
        return spread(in_range_df, "series_id")
    return filter_partitioned_by_series(
        spread(prefilter_by_ids(in_range_df, series.select("series_id")), "series_id"),
        series,
    )


class NamedTable(Table):
    """A table exposed in the SQL catalog as an external table, or as a view while it has multiple layers."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: list[str],
        name: str,
    ):
        super().__init__(spark, folder, schema, key)
        self.name = name

    def declare(self) -> None:
        """Drop and recreate the catalog entry without modifying the stored data."""
        self._drop()
        self._point_at(self.current().layers)

    def commit(self, staged: Commit) -> None:
        """Commit, then point the catalog entry, if any, at the complete new version."""
        super().commit(staged)
        if self._kind():
            self._point_at(staged.layers)

    def _kind(self) -> str | None:
        catalog = self.spark.catalog
        return (
            catalog.getTable(self.name).tableType
            if catalog.tableExists(self.name)
            else None
        )

    def _drop(self) -> None:
        if (table_type := self._kind()) == "MANAGED":
            raise ValueError(
                f"{self.name} is someone's managed table; dropping it would delete its data"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {self.name}"
        )

    def _point_at(self, layers: list[str]) -> None:
        paths = [f"{self.folder}/{layer}" for layer in layers or ["empty"]]
        current_type = self._kind()
        target_type = "VIEW" if len(paths) > 1 else "EXTERNAL"
        if current_type not in (None, target_type):
            self._drop()
        if target_type == "VIEW":
            columns = ", ".join(self.schema.names)
            scans = (
                f"SELECT {columns}, {n} AS layer FROM parquet.{_quote_identifier(path)}"
                for n, path in enumerate(paths)
            )
            view_sql = _LAYERED_VIEW_SQL.format(
                columns=columns,
                key=", ".join(self.key),
                layers=" UNION ALL ".join(scans),
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {view_sql}")
        elif current_type == target_type:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(paths[0])}"
            )
        else:
            columns = self.schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {self.name} ({columns}) USING parquet LOCATION {sql_string_literal(paths[0])}"
            )
        self.spark.catalog.refreshTable(self.name)


class Warehouse:
    """Series metadata, observations and metrics stored in one folder, along with a load journal.

    If `database` is set, `declare` registers the three tables in the SQL catalog, and later writes keep them in sync.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        # The SQL catalog would resolve a relative path against its own directory.
        self.folder = Folder(spark, folder).absolute()
        self.database = database
        self.metadata = self._table(
            "series_metadata", schemas.SERIES_METADATA, ["series_id"]
        )
        self.observations = self._table(
            "observations", schemas.OBSERVATIONS, schemas.READING_KEY
        )
        # A new observation changes the scores of all earlier ones, so metrics are overwritten per series.
        self.metrics = self._table(
            "calculated_metrics", schemas.CALCULATED_METRICS, ["series_id"]
        )
        self.tables = {
            "series_metadata": self.metadata,
            "observations": self.observations,
            "calculated_metrics": self.metrics,
        }
        self.journal = Table(
            spark,
            f"{self.folder}/load_journal",
            schemas.LOAD_JOURNAL,
            ["series_id", "run_time"],
            lambda df: df,
        )

    def create(
        self, metadata: DataFrame | None = None, observations: DataFrame | None = None
    ) -> None:
        """Reset the journal and recreate all three tables, either empty or from the given data and its metrics."""
        build_id = uuid4().hex
        with nullcontext() if observations is None else small_tasks(observations):
            metrics = (
                None
                if observations is None
                else derive_metrics(observations).select(self.metrics.schema.names)
            )
            run_concurrently(
                self.spark,
                lambda: self.metadata.create(metadata, build_id),
                lambda: self.observations.create(observations, build_id),
                lambda: self.metrics.create(metrics, build_id),
                lambda: self.journal.create(None, build_id),
            )

    def is_half_built(self) -> bool:
        """Return whether an interrupted `create` recreated only some of the tables."""
        return (
            len(
                {
                    table.current().build
                    for table in (*self.tables.values(), self.journal)
                }
            )
            > 1
        )

    def lookup(
        self,
        series: SeriesSelector = None,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Return stored metrics filtered by series and date range, with the series title and units where available."""
        metadata_df = filter_by_series_and_dates(self.metadata.read(), series).select(
            "series_id", "title", "units"
        )
        joined_df = _filter_and_repartition(
            self.metrics.read(), series, first, last
        ).join(metadata_df, "series_id", "left")
        return joined_df.select(
            *schemas.READING_KEY, "title", "units", *schemas.METRIC_NUMBERS
        )

    def declare(self, catalog_path: str) -> None:
        """Drop and recreate the database's three tables and two views over the stored data.

        The dashboard view reads each series' economy and indicator from the Parquet catalog at `catalog_path`.
        """
        if self.database is None:
            raise ValueError("The warehouse needs a database name to be read by SQL")
        database = _quote_identifier(self.database)
        # Dropping a database deletes its directory, so the tables must be stored outside it.
        database_location = sql_string_literal(f"{self.folder}/_database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
        )
        for view in VIEWS:
            self.spark.sql(f"DROP VIEW IF EXISTS {database}.{view}")
        for table in self.tables.values():
            table.declare()
        measures = ", ".join(
            f"max({metric}) FILTER (WHERE indicator = {sql_string_literal(indicator)}) AS {name}"
            for name, indicator, metric in DASHBOARD_MEASURES
        )
        catalog = _quote_identifier(Folder(self.spark, catalog_path).absolute())
        definitions = (
            _DASHBOARD_VIEW_SQL.format(
                database=database, measures=measures, catalog=catalog
            ),
            _SNAPSHOT_VIEW_SQL.format(database=database, status=SNAPSHOT_STATUS.sql()),
        )
        for view, definition in zip(VIEWS, definitions):
            self.spark.sql(f"CREATE VIEW {database}.{view} AS {definition}")

    def select(self, name: str) -> DataFrame:
        """Read a registered table or view through Spark SQL."""
        return self.spark.sql(
            f"SELECT * FROM {_quote_identifier(self.database)}.{_quote_identifier(name)}"
        )

    def _table(self, name: str, schema: StructType, key: list[str]) -> Table:
        folder = f"{self.folder}/{name}"
        if self.database is None:
            return Table(self.spark, folder, schema, key)
        return NamedTable(
            self.spark,
            folder,
            schema,
            key,
            f"{_quote_identifier(self.database)}.{name}",
        )
