"""Helpers for creating and reading small raw tables."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from seasonstats.sources.schemas import RAW_TABLES, RawTable

FIRST_LOADED_AT = datetime(2025, 11, 1)


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def _to_arrow_table(table: RawTable, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the full schema. By default, ``loaded_at`` follows row order."""
    rows_with_defaults = [
        {
            "source_file": "file",
            "loaded_at": FIRST_LOADED_AT + timedelta(seconds=row_index),
        }
        | row
        for row_index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(table.schema))


def make_dataframe(spark: SparkSession, table: RawTable, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, list(rows)), table.schema)


def write_columns(path: Path, **columns: list | pa.Array) -> None:
    """Write a Parquet file containing only the given columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_table(path: Path, table: RawTable, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_root(root: Path, **tables: list[dict]) -> str:
    for table in RAW_TABLES:
        write_table(root / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(root)


def read_rows(root: str, table: RawTable) -> list[dict]:
    return pq.read_table(f"{root}/{table.name}.parquet").to_pylist()


def latest_rows(root: str, table: RawTable) -> list[dict]:
    sorted_rows = sorted(read_rows(root, table), key=lambda row: row["loaded_at"])
    return list(
        {tuple(row[name] for name in table.key): row for row in sorted_rows}.values()
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
