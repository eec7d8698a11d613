"""Compare a job's output with the result of its reference SQL in DuckDB."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa

from natalis.plans.plain_sql import plain_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def has_sql(job: Callable) -> bool:
    return plain_sql(job) is not None


def compare_with_sql(actual: pa.Table, job: Callable, data_dir: str) -> str | None:
    """Describe the first schema or row mismatch, or return ``None`` if the results match."""
    with connect(data_dir) as connection:
        expected = connection.sql(plain_sql(job)).to_arrow_table()
    if _columns(actual) != _columns(expected):
        return f"columns {_columns(actual)} instead of {_columns(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row and not all(
            map(_values_match, actual_row, expected_row)
        ):
            return f"row {actual_row} instead of {expected_row}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows instead of {expected.num_rows}"
    return None


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
