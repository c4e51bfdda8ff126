"""Helpers for skew-resistant joins, shuffle file cleanup and broadcasting models."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from cyclewatch.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_clean_shuffles(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and have Spark delete its upstream shuffle files.

    Otherwise the files would stay on the executors until the next garbage collection, and a multi-phase
    job would need disk space for all its phases at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], id_col: str
) -> DataFrame:
    """Left-join a lookup table with one row per join key, using salting to handle key skew in `df`.

    Rows are salted by `id_col`, and each lookup row is replicated only for the salts that occur with its key.
    `df` is read twice, so it should be cheap to compute.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", pmod(xxhash64(id_col), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], "left").drop("salt")


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
