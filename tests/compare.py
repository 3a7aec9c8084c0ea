"""Compare results ignoring row order, with a tolerance for floating-point columns."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barrelwise.sources.tables import SCHEMAS, table_path


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in naive UTC regardless of the local time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(col.to_pylist() for col in table.columns))
    ]


def assert_rows(result: DataFrame | list[tuple], expected: Iterable[tuple]) -> None:
    actual_rows = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_row_sort_key
    )
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_row_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert _values_match(got, want), f"got {got}, expected {want}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Parquet statistics exclude NaN, so by default DuckDB assumes there are none.
                source = f"read_parquet('{files}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {name} AS FROM {source}")
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_rows(collect_rows(actual), collect_rows(expected))


def _schema_signature(table: pa.Table) -> list[tuple]:
    def normalize_type(data_type: pa.DataType):
        compare_by_id = pa.types.is_timestamp(data_type) or pa.types.is_list(data_type)
        return data_type.id if compare_by_id else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    float_values = [
        math.inf if math.isnan(x) else x for x in row if isinstance(x, float)
    ]
    return (
        exact_values,
        float_values,
        [value != value for value in row],
        [value is None for value in row],
    )


def _values_match(got, want) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(want, (tuple, list)):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-8, abs_tol=1e-10)
    return got == want
