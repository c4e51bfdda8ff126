"""CSV readers and writers that preserve commas, quotes, line breaks and surrounding whitespace."""

import re
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    lit,
    ltrim,
    nullif,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cyclewatch.sources.folders import Folder

# Multiline CSV files are not splittable, so each is read by one task. This many feed rows take about 70 MB.
LANDED_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def export_csv(df: DataFrame, folder: str, name: str) -> int:
    """Overwrite the export `name` in the folder and return the number of rows written.

    Sorted input keeps its order across part files, by file name. Nulls and empty strings are both written
    as empty fields. Only a previous export is overwritten: any unrelated file raises FileExistsError.
    """
    path = f"{folder}/{name}"
    if unexpected_files := [
        n
        for n in Folder(df.sparkSession, path).names()
        if not _EXPORT_FILE_PATTERN.fullmatch(n)
    ]:
        raise FileExistsError(
            f"{path} holds files that are not part of an export: {unexpected_files[:3]}"
        )
    write_metrics = Observation()
    observed_df = df.observe(write_metrics, count("*").alias("rows"))
    observed_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path, mode="overwrite")
    return write_metrics.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, validating its header against the schema. Empty fields become null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, enforceSchema=False)
    )


def land_csv(
    df: DataFrame, path: str, rows_per_file: int = LANDED_ROWS_PER_FILE
) -> None:
    """Append rows to a landing folder. Empty strings are quoted to distinguish them from nulls."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, mode="append")


def read_landed_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a landing folder, preserving strings verbatim. Only unquoted empty fields are read as null.

    Lines may end in LF or CRLF. Spark's header validation accepts both only if it can also normalise
    line breaks inside quotes, so headers are read as rows: a header matching the schema is dropped, and any
    other raises an error. With `multi_line=False`, files are splittable but fields cannot contain line breaks.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    # Spark also reads any field equal to `nullValue` as null, so use a sentinel that never occurs in the data.
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, nullValue=uuid4().hex
    )
    first_col, *_, last_col = schema.names
    raw_df = reader.csv(path, header=False, multiLine=multi_line).withColumns(
        {
            first_col: ltrim(first_col, lit("\ufeff")),
            last_col: rtrim(nullif(last_col, lit("\r")), lit("\r")),
        }
    )
    cast_fields = [field for field in schema if field.dataType != StringType()]
    is_header = reduce(
        and_,
        (
            isnotnull(f.name) & col(f.name).try_cast(f.dataType).isNull()
            for f in cast_fields
        ),
    )
    line = concat_ws(",", *schema.names)
    expected_header = ",".join(schema.names)
    error_message = format_string(
        f"The CSV header of %s does not conform to the schema: {expected_header}",
        "_metadata.file_name",
    )
    is_data = (
        when(~is_header, True)
        .when(line == expected_header, False)
        .otherwise(raise_error(error_message))
    )
    return raw_df.filter(is_data).withColumns(
        {f.name: col(f.name).try_cast(f.dataType) for f in cast_fields}
    )
