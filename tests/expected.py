"""Helpers for comparing a DataFrame with DuckDB reference results over the same tables."""

import sys
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopline.plans.inputs import SCHEMAS, table_path


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL defined in a named query's module, if any."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def ask(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps, matching the input tables."""
    table = df.toArrow()
    column_types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, column_types)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal columns, types and rows in any order, comparing floats to nine digits."""
    actual = to_arrow(df)
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
