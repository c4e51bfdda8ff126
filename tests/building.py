"""Small made-up tables for the tests."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclewatch import schemas
from cyclewatch.indicators import DASHBOARD_MEASURES, names
from cyclewatch.sources.inputs import INPUT_SCHEMAS

STORED_AT = datetime(2025, 8, 1)
FETCHED_AT = datetime(2025, 9, 1)


def month(index: int, year: int = 2020) -> date:
    """The first day of the month `index` months after January of the year."""
    return date(year + index // 12, index % 12 + 1, 1)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Rows as Arrow. Decimals may be given as any number or text; short rows end in nulls."""
    fields = to_arrow_schema(schema)

    def cell(field: pa.Field, value):
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    records = [
        {field.name: cell(field, value) for field, value in zip(fields, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(schema: StructType | str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(struct, rows), struct)


def make_monthly_rows(year: int = 2020, **series: Sequence) -> list[tuple]:
    """Stored observations, one a month from January of the year."""
    return [
        (series_id, month(index, year), value, STORED_AT)
        for series_id, values in series.items()
        for index, value in enumerate(values)
    ]


def observations(year: int = 2020, **series: Sequence) -> DataFrame:
    return make_df(schemas.OBSERVATIONS, make_monthly_rows(year, **series))


def make_catalog_rows(*indicators: str) -> list[tuple]:
    """One economy whose series are named by their indicators."""
    return [(code, f"Title of {code}", "Some category", 1, code) for code in indicators]


def catalog(*indicators: str) -> DataFrame:
    return make_df(schemas.SERIES_CATALOG, make_catalog_rows(*indicators))


def make_feed_rows(*readings: tuple) -> list[tuple]:
    """Landed rows from (series, date, value), each fetched an hour after the one before."""
    return [
        (seq, series_id, day, value, seq, FETCHED_AT + timedelta(hours=seq))
        for seq, (series_id, day, value) in enumerate(readings)
    ]


def feed(*readings: tuple) -> DataFrame:
    return make_df(schemas.RAW_OBSERVATIONS, make_feed_rows(*readings))


def make_monthly_dashboard(
    economies: dict[int, dict[str, Sequence]], year: int = 2015
) -> DataFrame:
    """A monthly dashboard from each economy's columns; other measures are null."""
    measures = names(DASHBOARD_MEASURES)
    rows = [
        (
            key,
            month(index, year),
            *(round(given[m][index], 8) if m in given else None for m in measures),
        )
        for key, given in economies.items()
        for index in range(len(next(iter(given.values()))))
    ]
    kinds = dict.fromkeys(measures, schemas.MEAN)
    return make_df(
        schemas.schema(
            economy_id=schemas.BIGINT, observation_date=schemas.DATE, **kinds
        ),
        rows,
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """A data folder with the given rows; the other tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(rows: DataFrame, *columns: str) -> list:
    """Columns of the rows, sorted by all their columns, with decimals as floats."""

    def plain(row: Sequence):
        cells = tuple(
            float(cell) if isinstance(cell, Decimal) else cell for cell in row
        )
        return cells if len(cells) > 1 else cells[0]

    in_order = sorted(
        rows.collect(), key=lambda row: [(cell is not None, cell) for cell in row]
    )
    return [plain([row[name] for name in columns or rows.columns]) for row in in_order]
