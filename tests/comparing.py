"""Table comparison helpers: exact for names, types, keys and nulls, approximate for floating-point values."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketloom.sources.inputs import SCHEMAS

# Per type: (relative tolerance, absolute tolerance as a fraction of the column's median magnitude).
_TOLERANCES = {pa.float64(): (1e-8, 1e-10), pa.float32(): (1e-6, 1e-6)}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 4})
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    num_key_columns: int,
    allow_empty: bool = False,
) -> None:
    assert expected.num_rows or allow_empty, "two empty tables prove nothing"
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.column_names[:num_key_columns]]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, name
    if actual.type not in _TOLERANCES:
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"
    elif actual.null_count < len(actual):
        rtol, atol_fraction = _TOLERANCES[actual.type]
        actual_np = actual.drop_null().to_numpy()
        expected_np = expected.drop_null().to_numpy()
        atol = max(
            atol_fraction * np.median(np.abs(expected_np)),
            1e-12 * min(np.abs(expected_np).max() or 1, 1),
        )
        np.testing.assert_allclose(
            actual_np, expected_np, rtol, atol, equal_nan=False, err_msg=name
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
