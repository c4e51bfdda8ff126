"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.sources.folders import Folder


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder accessible to all executors. It is deleted when the application exits."""
    return Folder(spark, _get_shared_root(spark)).add_temporary_folder(
        f"cyclewatch-{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    The result is computed only once, survives executor loss, and gives Spark accurate size
    statistics for deciding whether to broadcast it.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
