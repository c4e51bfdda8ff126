"""Base class for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cyclewatch.sources.sizing import use_small_splits, small_tasks
from cyclewatch.sources.table import Table


class StreamJob(ABC):
    """Merges each micro-batch into a state table with exactly-once semantics.

    The job's `folder` holds its tables and Spark's checkpoint, so a new job on the same folder
    resumes where the last one stopped. The state table records the last committed batch ID, which
    makes Spark's replay of an unfinished batch idempotent.
    """

    state_schema: StructType
    state_key: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.state = Table(
            spark, f"{folder}/state", self.state_schema, self.state_key, self.fold
        )

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into one state row per key."""

    @abstractmethod
    def fold(self, state_df: DataFrame) -> DataFrame:
        """Merge the state rows for each key. The result must not depend on row order."""

    def set_up(self) -> None:
        """Create any tables that do not exist yet."""
        if not self.state.exists():
            self.state.create()

    def refresh(self, changes_df: DataFrame) -> None:
        """Update outputs derived from the state. May be called more than once for the same batch."""

    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""
        return self.state.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Only its own rows are written; they are merged with the state on read."""
        with small_tasks(batch_df, count=batch_df.rdd.getNumPartitions()):
            self.state.upsert(
                self.summarise(batch_df).select(self.state_schema.names), batch_id
            )
        self.refresh(self.state.last_upsert())

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. It triggers every `interval` if given, or else processes available data and stops."""
        self.set_up()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        with use_small_splits(stream_df.sparkSession):
            self.start(stream_df).awaitTermination()
        return self.result()
