"""Helpers for writing small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from loadcurve.schemas import TABLES
from loadcurve.storage.table import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_datetime(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLES[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table under ``data_dir`` and return that directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            table_dir / f"part-{len([*table_dir.iterdir()])}.parquet",
        )
    return str(data_dir)


def write_landing_file(base_dir: Path, name: str, content: bytes) -> Path:
    """Write a file under ``<base_dir>/landing``."""
    path = base_dir / "landing" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


@cache
def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as db:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            db.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return db.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)


@contextmanager
def rows_written(table: Table) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the rows of directories added to ``table``."""
    existing_dirs, rows = set(table.folders()), []
    yield rows
    for new_dir in set(table.folders()) - existing_dirs:
        rows += pq.read_table(new_dir).to_pylist()


def group_rows_by(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _sort_key(values: Iterable[object]) -> tuple:
    return tuple((value is not None, value) for value in values)


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring row and column order and comparing floats with tolerance."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert actual[0].keys() == expected[0].keys()
    # Sort by non-float columns first so floating-point error does not misalign the rows.
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in columns
        ), f"\n{actual_row}\n!=\n{expected_row}"
