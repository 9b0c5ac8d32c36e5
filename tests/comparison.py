"""Compare a Spark result with a reference SQL query that DuckDB runs over the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so without can_have_nan DuckDB would use them to optimize away range filters.
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that columns, types and rows match the query's, ignoring row order. Return the row count.

    Floating-point columns are compared with a tolerance that only allows for differences in summation order.
    """
    connection = connect_duckdb(tables_dir)
    connection.register("actual", result.toArrow())
    connection.sql(f"CREATE TABLE expected AS {sql}")
    actual, expected = connection.table("actual"), connection.table("expected")
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )

    float_columns = [
        name
        for name, dtype in zip(actual.columns, actual.types)
        if str(dtype) == "DOUBLE"
    ]
    order_by = ", ".join(
        f'"{name}"' for name in sorted(actual.columns, key=float_columns.__contains__)
    )
    actual, expected = (
        pa.table(relation.order(order_by).arrow()) for relation in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")
    return actual.num_rows
