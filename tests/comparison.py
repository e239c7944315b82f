"""Helpers for comparing Spark results with SQL queries run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epitide.statements import build_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return conn


def run_sql_query(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB and return the result."""
    return connect(data_dir).sql(build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(
                right.value_lengths()
            ), f"lengths of {name} differ"
            assert not len(
                _find_mismatch_indices(left.flatten(), right.flatten())
            ), f"{name} differs"
            continue
        mismatches = _find_mismatch_indices(left, right)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first "
            f"{actual.take(mismatches[:1]).to_pylist()} against {expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(table.schema, key=lambda field: "double" in str(field.type))
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    return duckdb.connect().from_arrow(table).order(order_by).to_arrow_table()


def _find_mismatch_indices(left: pa.Array, right: pa.Array) -> np.ndarray:
    if pa.types.is_floating(left.type):
        arrays = (column.to_numpy(zero_copy_only=False) for column in (left, right))
        is_equal = np.isclose(*arrays, rtol=1e-9, atol=1e-12, equal_nan=True)
    else:
        is_equal = pc.equal(left, right).fill_null(True).to_numpy(zero_copy_only=False)
    is_equal &= pc.equal(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    return np.flatnonzero(~is_equal)
