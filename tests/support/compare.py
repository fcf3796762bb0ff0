"""Helpers for comparing a query's result with the reference SQL file next to its module."""

import math
from collections.abc import Callable, Iterable
from inspect import getfile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from seasonstats.sources.schemas import RAW_TABLES


def sql_file_path(query: Callable) -> Path:
    return Path(getfile(query)).with_name(f"{query.__name__}.sql")


def run_sql(root: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables under ``root`` registered as views."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(root) / f"{table.name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(map(tuple, rows), key=sort_key)


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows_of(table: pa.Table | DataFrame) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_sql(df: DataFrame, statement: str, root: str) -> None:
    """Assert that ``df`` has the schema and rows of ``statement`` run on the tables in ``root``."""
    expected = run_sql(root, statement)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema.simpleString()} != {expected_schema}"
    assert_same_rows(rows_of(df), rows_of(expected))


def assert_matches_sql_file(df: DataFrame, query: Callable, root: str) -> None:
    assert_matches_sql(df, sql_file_path(query).read_text(encoding="utf-8"), root)
