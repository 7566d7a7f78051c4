"""Order-insensitive DataFrame assertions against expected rows or DuckDB reference queries."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain nested tuples, sorted in a canonical order."""
    return _canonicalize_rows(df.toArrow().to_pylist())


def assert_rows(df: DataFrame, expected: Iterable) -> None:
    actual_rows = collect_sorted_rows(df)
    expected_rows = _canonicalize_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows, strict=True):
        assert got == want or _is_close(got, want), f"{got} instead of {want}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(query)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def _canonicalize_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _is_close(got, want) -> bool:
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
