"""Helpers for building test tables from Python records and for collecting and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardhouse import tables as T

INPUT_TABLES = (
    *(
        T.TXN_FEED,
        T.TERMINAL_FEED,
        T.BLACKLIST_FEED,
        T.SRC_CLIENTS,
        T.SRC_ACCOUNTS,
        T.SRC_CARDS,
    ),
    *(*T.DIMENSION_TABLES, T.DIM_CARDS_HIST, T.FACT_TRANSACTIONS),
)
ARROW_TYPES = {
    T.TEXT: pa.string(),
    T.DATE: pa.date32(),
    T.TIME: pa.timestamp("us"),
    T.FLAG: pa.bool_(),
    T.COUNT: pa.int64(),
    T.AMOUNT: pa.decimal128(18, 2),
}
TEXT_PARSERS = {
    T.DATE: date.fromisoformat,
    T.TIME: datetime.fromisoformat,
    T.AMOUNT: Decimal,
}
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": T.TIME,
    "INTEGER": "int",
}

Record = Mapping[str, object] | Sequence[object]


def to_arrow_table(table: T.Table, records: Iterable[Record]) -> pa.Table:
    """Convert named or positional records to Arrow. Missing fields are null; dates and amounts may be strings."""

    def coerce_value(name: str, value: object) -> object:
        return (
            TEXT_PARSERS.get(table.columns[name], str)(value)
            if isinstance(value, str)
            else value
        )

    named_records = (
        record if isinstance(record, Mapping) else dict(zip(table.columns, record))
        for record in records
    )
    rows = [
        {name: coerce_value(name, value) for name, value in record.items()}
        for record in named_records
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def frame(spark: SparkSession, table: T.Table, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, records), table.schema)


def write_tables(
    folder: Path, records_by_table: Mapping[T.Table, Iterable[Record]]
) -> str:
    """Write tables to `folder` as Parquet. Input tables missing from `records_by_table` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in {*INPUT_TABLES, *records_by_table}:
        pq.write_table(
            to_arrow_table(table, records_by_table.get(table, ())),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_tables(folder: str) -> dict[T.Table, list[dict]]:
    return {
        table: pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
        for table in INPUT_TABLES
    }


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last. Floats are excluded from the sort key because their last digits may differ."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order((df.select(*columns) if columns else df).collect())


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def assert_rows(df: DataFrame, expected: Iterable[Mapping[str, object]]) -> None:
    """Assert that `df` contains exactly the `expected` records, ignoring order and extra fields in `expected`."""
    columns = df.columns
    assert collect_rows(df) == in_order(
        [record[name] for name in columns] for record in expected
    )


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the input tables in `folder` and return its schema and sorted rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(query)
        dtypes = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), in_order(result.fetchall())


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    expected_dtypes, expected = run_sql(folder, query)
    assert df.dtypes == expected_dtypes
    actual = collect_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual) == len(expected)
