"""Streaming jobs that monitor hourly feed health and fetch completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, shiftright
from pyspark.sql.streaming import StreamingQuery

from cyclewatch.operators import fetches
from cyclewatch.schemas import BIGINT, INT, TEXT, TIME, schema
from cyclewatch.streaming.job import StreamJob


def _with_seq_bucket(bitmaps_df: DataFrame) -> DataFrame:
    """Bucket by ranges of 65,536 sequence numbers, so that a high-volume hour or fetch does not cause skew."""
    return bitmaps_df.withColumn("stretch", shiftright("word", 10))


class FeedHealth(StreamJob):
    """Tracks row counts, duplicates, missing values and invalid dates per fetch hour."""

    _BIT_SETS = ("seen", *fetches.HEALTH_ERROR_TYPES)

    state_schema = schema(
        stretch=BIGINT,
        word=BIGINT,
        hour_start=TIME,
        landed=BIGINT,
        **dict.fromkeys(_BIT_SETS, BIGINT),
    )
    state_key = ["stretch", "word", "hour_start"]

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return _with_seq_bucket(fetches.build_health_bitmaps(batch_df))

    def fold(self, state_df: DataFrame) -> DataFrame:
        bitmap_aggs = (bit_or(name).alias(name) for name in self._BIT_SETS)
        return state_df.groupBy(self.state_key).agg(
            F.sum("landed").alias("landed"), *bitmap_aggs
        )

    def result(self) -> DataFrame:
        return fetches.hourly_health(self.state.read())


class LandedRowTracker(StreamJob):
    """Tracks the sequence numbers received for each fetch."""

    state_schema = schema(stretch=BIGINT, word=BIGINT, fetch_id=BIGINT, seen=BIGINT)
    state_key = ["stretch", "word", "fetch_id"]

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return _with_seq_bucket(fetches.build_landed_bitmaps(batch_df))

    def fold(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(self.state_key).agg(bit_or("seen").alias("seen"))


class FetchLogTracker(StreamJob):
    """Stores deduplicated fetch log records, clustered by fetch ID range."""

    state_schema = schema(
        stretch=BIGINT,
        fetch_id=BIGINT,
        series_id=TEXT,
        fetched_at=TIME,
        http_status=INT,
        announced_rows=BIGINT,
    )
    state_key = ["stretch", "fetch_id"]

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        bucketed_df = batch_df.withColumn("stretch", shiftright("fetch_id", 16))
        return bucketed_df.select(self.state_schema.names).distinct()

    def fold(self, state_df: DataFrame) -> DataFrame:
        return state_df.distinct()


class FetchReconciliation:
    """Reconciles the fetch log stream with the stream of landed rows.

    Each side maintains its own table, and the two are joined at read time. A stream-stream outer join
    would require a watermark and would drop late-arriving data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.logged = FetchLogTracker(spark, f"{folder}/logged")
        self.landed = LandedRowTracker(spark, f"{folder}/landed")

    def start(
        self, fetch_log_df: DataFrame, feed_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start both streaming queries."""
        return [
            self.logged.start(fetch_log_df, interval),
            self.landed.start(feed_df, interval),
        ]

    def drain(self, fetch_log_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        """Process all available data from both streams and return the result."""
        queries = self.start(fetch_log_df, feed_df)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Return the announced and landed row counts and the reconciliation state of each fetch."""
        reconciled_df = fetches.reconcile(self.logged.result(), self.landed.result())
        return reconciled_df.select(
            "fetch_id", "series_id", "announced_rows", "landed_rows", "state"
        )
