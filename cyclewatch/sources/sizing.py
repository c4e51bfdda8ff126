"""Partition sizing helpers that bound the number of rows per task, regardless of table size.

Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count. A reading takes
about four bytes on disk but hundreds during a sort, so tasks exceed their memory with the default settings.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, zeroifnull

from cyclewatch.sources.folders import Folder

# Target on-disk bytes per shuffle partition, about a million readings. Does not affect results.
TASK_BYTES = 4 * 2**20
# Broadcast size threshold for a list of IDs.
BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 48
# Above this many input files in a folder, get the size of the whole folder in a single request.
_MAX_FILES_SIZED_INDIVIDUALLY = 16
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_CONF_LOCK = Lock()


def _estimate_input_bytes(rows: DataFrame) -> int:
    files_by_folder = defaultdict(list)
    for path in map(unquote, rows.inputFiles()):
        files_by_folder[path.rpartition("/")[0]].append(path)
    path_groups = (
        files if len(files) <= _MAX_FILES_SIZED_INDIVIDUALLY else [folder]
        for folder, files in files_by_folder.items()
    )
    return sum(
        Folder(rows.sparkSession, path).size()
        for paths in path_groups
        for path in paths
    )


def _estimate_task_count(*tables: DataFrame) -> int:
    return math.ceil(sum(map(_estimate_input_bytes, tables)) / TASK_BYTES)


def _has_small_tasks(spark: SparkSession) -> bool:
    return spark.conf.get(_ADVISORY_PARTITION_BYTES_CONF, None) == str(2 * TASK_BYTES)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != str(value):
            spark.conf.set(name, previous_value)


def is_large(rows: DataFrame) -> bool:
    """Return whether the task count estimated from the input files exceeds the default parallelism."""
    return (
        _estimate_task_count(rows) > rows.sparkSession.sparkContext.defaultParallelism
    )


def fits_broadcast(ids: DataFrame, broadcast_bytes: int | None = None) -> bool:
    """Return whether an ID column is small enough to broadcast. Spark learns the size of derived data too late."""
    id_bytes = octet_length(ids[0].cast("string"))
    (total_bytes,) = ids.agg(zeroifnull(F.sum(id_bytes + _ROW_OVERHEAD_BYTES))).first()
    return total_bytes <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter by ID with a broadcast semi join, or return all rows if filtering would require a shuffle."""
    return (
        rows.join(broadcast(ids), ids.columns, "left_semi")
        if fits_broadcast(ids)
        else rows
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys, choosing the partition count from the input size. Does not trigger a Spark job."""
    spark = rows.sparkSession
    count = 0 if _has_small_tasks(spark) else _estimate_task_count(rows)
    return (
        rows.repartition(count, *keys)
        if count > spark.sparkContext.defaultParallelism
        else rows.repartition(*keys)
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small input splits for both batch and streaming file reads."""
    return _temporary_conf(spark, _MAX_PARTITION_BYTES_CONF, 2 * TASK_BYTES)


@contextmanager
def small_tasks(*tables: DataFrame, count: int | None = None) -> Iterator[None]:
    """Temporarily size all scan and shuffle partitions for these tables, or for `count` tasks.

    The session configuration is restored on exit. This is a no-op for small tables or when already active.
    """
    spark = tables[0].sparkSession
    conf_stack = ExitStack()
    count = 0 if _has_small_tasks(spark) else count or _estimate_task_count(*tables)
    try:
        with _CONF_LOCK:
            if count > spark.sparkContext.defaultParallelism and not _has_small_tasks(
                spark
            ):
                conf_stack.enter_context(use_small_splits(spark))
                conf_stack.enter_context(
                    _temporary_conf(
                        spark,
                        _SHUFFLE_PARTITIONS_CONF,
                        max(count, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))),
                    )
                )
                conf_stack.enter_context(
                    _temporary_conf(
                        spark, _ADVISORY_PARTITION_BYTES_CONF, 2 * TASK_BYTES
                    )
                )
        yield
    finally:
        with _CONF_LOCK:
            conf_stack.close()
