"""Helpers for building small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from tickerloom.tables import STATEMENT_FEED, TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

Rows = Iterable[Mapping | Sequence]

day = datetime.date.fromisoformat
moment = datetime.datetime.fromisoformat


def _get_column_types(table: TableSpec | str) -> dict[str, str]:
    return (TableSpec("made_up", table) if isinstance(table, str) else table).types


def _to_arrow(table: TableSpec | str, rows: Rows) -> pa.Table:
    column_types = _get_column_types(table)
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    assert all(set(record) <= set(column_types) for record in records)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table: TableSpec | str, rows: Rows = ()
) -> DataFrame:
    """Create a DataFrame from a table spec or a DDL string of ``name type`` pairs."""
    ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in _get_column_types(table).items()
    )
    return spark.createDataFrame(_to_arrow(table, rows), ddl)


def write_parquet(path: Path, table: TableSpec | str, rows: Rows) -> str:
    """Write rows to a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[TableSpec, Rows]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for table, rows in tables.items():
        write_parquet(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def statement_feed(*periods: str) -> TableSpec:
    """Return the statement feed spec extended with the given period columns."""
    ddl = ", ".join([STATEMENT_FEED.ddl, *(f"{period} string" for period in periods)])
    return TableSpec(STATEMENT_FEED.name, ddl)


def evaluate_expression(
    spark: SparkSession, expression: Column, dtype: str, values: Iterable
) -> list:
    """Evaluate the expression on a column ``x`` holding ``values`` and collect the results."""
    df = create_df(spark, f"x {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]
