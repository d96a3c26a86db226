"""Assertion helpers and single-node reference implementations."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def stored(*path_parts: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without Spark."""
    return pq.read_table(Path(*path_parts)).to_pylist()


def sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, in a sort order that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    rows = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in result
    ]
    return sorted(rows, key=lambda row: [_cell_sort_key(cell) for cell in row])


def assert_rows_equal(actual, expected) -> None:
    """Assert that two results have the same rows, ignoring order, with a 1e-9 float tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that a result matches the column names, types and rows of a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, expected)


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC over all positive-negative pairs, ignoring non-finite scores."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    is_finite = np.isfinite(scores)
    diffs = np.subtract.outer(
        scores[is_finite & (labels == 1)], scores[is_finite & (labels == 0)]
    )
    return float(np.mean((np.sign(diffs) + 1) / 2)) if diffs.size else None


def _cell_sort_key(cell) -> str:
    if isinstance(cell, list):
        return str([_cell_sort_key(item) for item in cell])
    return f"{round(cell, 6) + 0.0:.6g}" if isinstance(cell, float) else repr(cell)


def _is_close(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
