"""Atomic merge-on-read upserts on plain Parquet, with write cost proportional to the batch, not the table.

Parquet has no MERGE, and a failed overwrite loses the existing data. Each write therefore goes to a
new folder, called a *layer*, and then adds a small commit file that lists the table's layers:

    observations/_commits/0000000002.json
    observations/write-3f9c.../part-....parquet

Readers load the latest commit and resolve each key to the latest layer that contains it, so they never
see a partial or failed write. A regular Spark job periodically compacts layers. Files are never
overwritten or deleted. Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructField, StructType

from cyclewatch.schemas import TEXT
from cyclewatch.sources.folders import Folder
from cyclewatch.sources.scratch import materialize
from cyclewatch.sources.sizing import fits_broadcast, is_large, prefilter_by_ids

MAX_LAYERS = 12
# Maximum number of IDs for predicate pushdown, which lets the Parquet reader skip non-matching pages.
MAX_PUSHED_IDS = 200


@dataclass(frozen=True)
class Commit:
    """A table snapshot listing its layers, oldest first. `build` identifies the originating `create` call."""

    version: int
    layers: list[str]
    build: str = ""
    batch_id: int = -1


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _create_encoded_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that delta-encodes numbers and dates, and dictionary-encodes only strings.

    Consecutive readings are close but rarely equal, so this makes the metrics table about 40% smaller
    than the default encoding does, and faster to write.
    """
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": False,
        **dictionary_options,
    }
    return rows.write.format("parquet").options(**options)


def _exclude_replaced_keys(rows: DataFrame, replaced_keys_df: DataFrame) -> DataFrame:
    """Drop rows with replaced keys. A large layer is shuffled only if many IDs are replaced and many retained."""
    key = replaced_keys_df.columns
    if len(key) == 1 and is_large(rows):
        replaced_keys_df = materialize(replaced_keys_df, "replaced")
        retained_keys_df = (
            materialize(rows.select(key).distinct(), "stored")
            .join(replaced_keys_df, key, "left_anti")
            .toDF("staying")
        )
        if fits_broadcast(retained_keys_df):
            return rows.join(
                broadcast(retained_keys_df),
                col(key[0]).eqNullSafe(col("staying")),
                "left_semi",
            )
        if fits_broadcast(replaced_keys_df):
            replaced_keys_df = broadcast(replaced_keys_df)
    return rows.join(replaced_keys_df, key, "left_anti")


class Table:
    """A versioned Parquet table, clustered by its first column and sorted by its first two.

    An upsert replaces all existing rows for each `key` in the batch. If `fold` is given, upserts append
    instead, and `fold` merges the rows for each key at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self._fold = fold
        self._commits = Folder(spark, f"{folder}/_commits")

    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._is_committed(0)

    def current(self) -> Commit:
        """Read the latest commit from storage."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been created at {self.folder}")
        # Versions are contiguous, so exponential search avoids listing a long-running stream's commits.
        latest_version, step = 0, 1
        while step:
            if self._is_committed(latest_version + step):
                latest_version = latest_version + step
                step = 2 * step
            else:
                step //= 2
        return Commit(
            **json.loads(self._commits.read_text(_commit_file_name(latest_version)))
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._combined([self._scan(layer) for layer in self.current().layers])

    def read_matching(self, filter_df: DataFrame) -> DataFrame:
        """Read the current rows that match `filter_df` on the first column, filtering before layers are merged."""
        layers = [self._scan(layer) for layer in self.current().layers]
        id_col = self.schema.names[0]
        ids_df = filter_df.select(id_col).distinct()
        pushdown_ids = (
            [value for (value,) in ids_df.take(MAX_PUSHED_IDS + 1)] if layers else []
        )
        if len(pushdown_ids) <= MAX_PUSHED_IDS:
            return self._combined(
                [df.filter(col(id_col).isin(pushdown_ids)) for df in layers]
            )
        return self._combined([df.join(ids_df, id_col, "left_semi") for df in layers])

    def read_stacked(self, filter_df: DataFrame) -> DataFrame:
        """Read a superset of `read_matching` without a shuffle, for callers that sort by key anyway.

        Superseded rows are included. The current rows for each key are those with the highest `layer`.
        """
        layers = [self._scan(layer) for layer in self.current().layers]
        id_col = self.schema.names[0]
        if not layers:
            return self._combined(layers).withColumn("layer", lit(0))
        union_df = reduce(
            DataFrame.union,
            (df.withColumn("layer", lit(i)) for i, df in enumerate(layers)),
        )
        ids_df = filter_df.select(id_col).distinct()
        pushdown_ids = [value for (value,) in ids_df.take(MAX_PUSHED_IDS + 1)]
        return (
            union_df.filter(col(id_col).isin(pushdown_ids))
            if len(pushdown_ids) <= MAX_PUSHED_IDS
            else prefilter_by_ids(union_df, ids_df)
        )

    def last_upsert(self, commit: Commit | None = None) -> DataFrame:
        """Read the rows of the last upsert, or of a staged one, including their `action` if one was written."""
        return self._scan(
            (commit or self.current()).layers[-1], StructField("action", TEXT)
        )

    def read_with_actions(self) -> DataFrame:
        """Read the current rows with their `action` from the last upsert, or 'kept' for rows not in it."""
        older_dfs = [
            self._scan(layer).withColumn("action", lit("kept"))
            for layer in self.current().layers[:-1]
        ]
        return self._combined([*older_dfs, self.last_upsert()])

    def create(self, rows: DataFrame | None = None, build: str = "") -> None:
        """Create or replace the table, optionally with initial rows."""
        version = self.current().version + 1 if self.exists() else 0
        self.commit(Commit(version, [] if rows is None else [self._write(rows)], build))

    def stage(self, rows: DataFrame) -> Commit:
        """Stage an upsert. Its rows are not visible to readers until it is committed."""
        current = self.current()
        layers = (
            self._tidied(current.layers)
            if len(current.layers) >= MAX_LAYERS
            else current.layers
        )
        return replace(
            current, version=current.version + 1, layers=[*layers, self._write(rows)]
        )

    def commit(self, staged: Commit) -> None:
        """Commit a staged write. Fails if a concurrent writer has already committed this version."""
        self._commits.add_text(
            _commit_file_name(staged.version), json.dumps(asdict(staged))
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Stage and commit an upsert. Streams pass `batch_id` for idempotency: committed batches are skipped."""
        if batch_id is None:
            self.commit(self.stage(rows))
        elif batch_id > self.current().batch_id:
            self.commit(replace(self.stage(rows), batch_id=batch_id))

    def compact(self) -> None:
        """Compact all layers into one, so that reads are plain scans with no merge."""
        current = self.current()
        if len(current.layers) > 1:
            self.commit(
                replace(
                    current,
                    version=current.version + 1,
                    layers=[self._folded(current.layers)],
                )
            )

    def unused_folders(self) -> list[str]:
        """List the layer folders not referenced by the current commit, for a retention job to delete."""
        active_layers = set(self.current().layers)
        names = Folder(self.spark, self.folder).names()
        return [
            f"{self.folder}/{n}"
            for n in names
            if n.startswith("write-") and n not in active_layers
        ]

    def _is_committed(self, version: int) -> bool:
        return self._commits.has(_commit_file_name(version))

    def _scan(self, layer: str, *extra_fields: StructField) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, *extra_fields])
        ).parquet(f"{self.folder}/{layer}")

    def _combined(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) < 2:
            return layers[0] if layers else self.spark.range(0).limit(0).to(self.schema)
        if self._fold:
            return self._fold(reduce(DataFrame.union, layers)).select(self.schema.names)
        base_df, *newer_dfs = (
            df.withColumn("layer", lit(i)) for i, df in enumerate(layers)
        )
        updates_df = reduce(DataFrame.union, newer_dfs)
        max_layer_df = updates_df.groupBy(self.key).agg(F.max("layer").alias("layer"))
        if len(newer_dfs) > 1:
            updates_df = updates_df.join(
                max_layer_df, [*self.key, "layer"], "left_semi"
            )
        return (
            _exclude_replaced_keys(base_df, max_layer_df.select(self.key))
            .unionByName(updates_df)
            .select(layers[0].columns)
        )

    def _tidied(self, layers: list[str]) -> list[str]:
        """Compact the most recent layers, stopping at a much larger one to limit write amplification."""
        sizes = [
            Folder(self.spark, f"{self.folder}/{layer}").size() for layer in layers
        ]
        start = len(layers) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return [*layers[:start], self._folded(layers[start:])]

    def _folded(self, layers: list[str]) -> str:
        return self._write(self._combined([self._scan(layer) for layer in layers]))

    def _write(self, rows: DataFrame) -> str:
        layer = f"write-{uuid4().hex}"
        sort_cols = self.schema.names[:2]
        _create_encoded_writer(
            rows.repartition(sort_cols[0]).sortWithinPartitions(sort_cols)
        ).save(f"{self.folder}/{layer}")
        return layer
