"""Readers and column helpers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, make_valid_utf8

from cyclewatch.sources.inputs import Inputs

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, selecting `DOCUMENT_COLUMNS`."""
    return spark.read.parquet(Inputs(spark, data_dir).path("documents")).select(
        *DOCUMENT_COLUMNS
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table, selecting `vec_id`, `embedding` and `label`."""
    df = spark.read.parquet(Inputs(spark, data_dir).path("embeddings"))
    return df.select("vec_id", "embedding", "label")


def utf8_safe_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD, so tasks can decode it."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))
