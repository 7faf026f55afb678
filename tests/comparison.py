"""Helpers for comparing Spark results with DuckDB reference queries on the same dataset."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_mismatched_rows(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_match = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9
        )
    else:
        is_match = pc.fill_null(pc.equal(actual, expected), False).to_numpy()
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    return np.flatnonzero(~(is_match | both_null))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and float rounding."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        mismatches = _find_mismatched_rows(actual[name], expected[name])
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in {actual.take(mismatches[:1]).to_pylist()}, "
            f"which should be {expected.take(mismatches[:1]).to_pylist()}"
        )
