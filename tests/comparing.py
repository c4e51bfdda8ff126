"""Compare Spark results against DuckDB reference queries over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cyclewatch.sources.inputs import INPUT_SCHEMAS


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        # A single thread aggregates floats in one pass, so the variance of a constant is exactly zero.
        connection.execute("SET threads = 1")
        for name in (*INPUT_SCHEMAS, "documents", "embeddings"):
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats have a tolerance (1e-9)."""
    actual_table, expected_table = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for field in expected_table.schema:
        actual_col, expected_col = actual_table[field.name], expected_table[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} has different nulls"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            diff_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual_table.slice(diff_index, 1).to_pylist()
                == expected_table.slice(diff_index, 1).to_pylist()
            )
