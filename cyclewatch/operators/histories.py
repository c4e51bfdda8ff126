"""Apply a NumPy function to each series, for the few results that window functions cannot express."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from cyclewatch.functions.exact import from_ticks, to_ticks
from cyclewatch.operators.selection import drop_null_values


def scan_series(
    observations: DataFrame,
    scan_fn: Callable,
    result_schema: StructType,
    *param_cols: str
) -> DataFrame:
    """Apply `scan_fn` to each series and return the non-null readings with the `result_schema` columns added.

    `scan_fn` receives one series' values as ticks in date order, followed by the `param_cols` values,
    which must be constant within a series. It returns an array of the same length, or a tuple of such
    arrays if there are several result columns. Only these inputs are sent to the Python worker, and
    their size is bounded by the number of calendar dates.
    """

    @arrow_udf(ArrayType(result_schema))
    def scan_batch(*columns: pa.Array) -> pa.Array:
        end_offsets = columns[0].value_lengths().to_numpy().cumsum()
        series_ticks = np.split(columns[0].flatten().to_numpy(), end_offsets[:-1])
        results = list(
            map(scan_fn, series_ticks, *(column.to_pylist() for column in columns[1:]))
        )
        fields = map(
            np.concatenate, zip(*results) if len(result_schema) > 1 else [results]
        )
        return pa.ListArray.from_arrays(
            [0, *end_offsets], pa.StructArray.from_arrays(fields, result_schema.names)
        )

    reading = struct("observation_date", to_ticks("value").alias("ticks"))
    value = from_ticks(col("reading.ticks")).alias("value")
    return (
        drop_null_values(observations)
        .groupBy("series_id", *param_cols)
        .agg(sort_array(collect_list(reading)).alias("reading"))
        .withColumn("scanned", scan_batch("reading.ticks", *param_cols))
        .select("series_id", inline(arrays_zip("reading", "scanned")))
        .select("series_id", "reading.observation_date", value, "scanned.*")
    )
