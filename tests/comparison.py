"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfgap.sources.schemas import TABLE_SPECS


def connect_duckdb_to_folder(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name, spec in TABLE_SPECS.items():
        if Path(spec.path_in(folder)).exists():
            connection.read_parquet(spec.path_in(folder)).create_view(name)
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    """Run a query and return its rows as dictionaries."""
    return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> list[str]:
    """Assert that types and rows match on the query's columns, ignoring row order. Return the unchecked columns."""
    expected = connection.sql(sql).to_arrow_table()
    for field in expected.schema:
        actual_type = actual.schema.field(field.name).type
        assert (
            pa.types.is_nested(actual_type) or actual_type == field.type
        ), f"{field.name} is {actual_type}, not {field.type}"
    _assert_same_table(actual.select(expected.column_names), expected)
    return [name for name in actual.column_names if name not in expected.column_names]


def assert_same_rows(result: DataFrame, expected: list[dict]) -> None:
    """Assert that a DataFrame has the expected rows, ignoring row order and within floating-point tolerance."""
    actual = result.toArrow()
    _assert_same_table(actual, pa.Table.from_pylist(expected, actual.schema))


def _assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, (found, wanted) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    found, wanted
                ), f"{name} is {found} in {expected.slice(row_index, 1).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float scalar columns, then by the float columns at float32 precision."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    }
    sort_keys |= {
        field.name: table[field.name].cast("float32")
        for field in scalar_fields
        if field.name not in sort_keys
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _values_match(list(found.items()), list(wanted.items()))
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
