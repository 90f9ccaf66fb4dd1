"""Test helpers for comparing results and running the SQL definitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from lakemart.sql_definitions import SqlDefinitions

Rows = DataFrame | Iterable[Sequence]


def _to_row_multiset(rows: Rows) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual: Rows, expected: Rows, context: str = "") -> None:
    """Assert row equality, ignoring order but counting duplicates. Floats match to nine significant digits, other values exactly."""
    actual = _to_row_multiset(actual)
    expected = _to_row_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"rows differ {context}\nunexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def run_sql(data_dir: str, statement: str) -> list[Row]:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(statement)
        return [Row(*result.columns)(*values) for values in result.fetchall()]


def run_sql_definition(data_dir: str, name: str) -> list[Row]:
    """Run the library's SQL definition of ``name`` and return its rows."""
    return run_sql(data_dir, SqlDefinitions().statement(name))


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]
