"""Compare a DataFrame with expected rows, ignoring order but counting duplicates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def assert_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_normalize_row, rows))
    expected_counts = Counter(map(_normalize_row, expected))
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} lacking"


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def _normalize_row(row: Iterable) -> tuple:
    """Round floats to ten significant digits, since floating-point sums are order-dependent."""
    return tuple(
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    )
