"""Readers for the input tables in a data folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from cyclewatch import schemas
from cyclewatch.sources.csv_files import read_landed_csv
from cyclewatch.sources.responses import responses_to_feed

INPUT_SCHEMAS = {
    "economies": schemas.ECONOMIES,
    "series_catalog": schemas.SERIES_CATALOG,
    "series_metadata": schemas.SERIES_METADATA,
    "observations": schemas.OBSERVATIONS,
    "raw_observations": schemas.RAW_OBSERVATIONS,
    "series_info": schemas.SERIES_INFO,
    "fetch_log": schemas.FETCH_LOG,
    "source_responses": schemas.SOURCE_RESPONSES,
    "recession_labels": schemas.RECESSION_LABELS,
    "label_rules": schemas.LABEL_RULES,
}
FILE_FORMATS = ("parquet", "csv", "csv-lines", "json")
FEED_FORMATS = (*FILE_FORMATS, "responses")


def read_input(
    spark: SparkSession, table_name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an input table with its declared schema.

    'csv-lines' is CSV without line breaks inside fields, so large files can be split across tasks.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {FILE_FORMATS}"
        )
    if file_format.startswith("csv"):
        return read_landed_csv(
            spark, path, INPUT_SCHEMAS[table_name], multi_line=file_format == "csv"
        )
    return spark.read.schema(INPUT_SCHEMAS[table_name]).format(file_format).load(path)


def read_feed(spark: SparkSession, path: str, feed_format: str) -> DataFrame:
    """Read the feed from landed files, or from a table of raw API responses if the format is 'responses'."""
    if feed_format == "responses":
        return responses_to_feed(read_input(spark, "source_responses", path))
    return read_input(spark, "raw_observations", path, feed_format)


def _table(table_name: str) -> property:
    return property(
        lambda inputs: read_input(inputs.spark, table_name, inputs.path(table_name))
    )


class Inputs:
    """A folder that holds each input table as `<name>.parquet`, either a file or a folder."""

    economies = _table("economies")
    catalog = _table("series_catalog")
    metadata = _table("series_metadata")
    observations = _table("observations")
    feed = _table("raw_observations")
    series_info = _table("series_info")
    fetch_log = _table("fetch_log")
    responses = _table("source_responses")
    recessions = _table("recession_labels")
    label_rules = _table("label_rules")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder)

    def path(self, table_name: str) -> str:
        """Return the table's path, with the folder's glob characters escaped for Spark readers."""
        return f"{self._pattern}/{table_name}.parquet"

    def stream(self, table_name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream, including files that arrive later."""
        # The file source rejects a literal path to a single file, but accepts a glob that matches it.
        return (
            self.spark.readStream.schema(INPUT_SCHEMAS[table_name])
            .option("maxFilesPerTrigger", files_per_batch)
            # By default, files more than a week older than the latest file are skipped.
            .option("maxFileAge", "36500d")
            .parquet(f"{self._pattern}/{{{table_name}.parquet}}")
        )
