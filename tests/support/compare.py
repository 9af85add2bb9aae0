"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math
from datetime import datetime

import duckdb
import pyarrow.parquet as pq

from ticketlake.sources.datasets import SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def table(data_dir, name):
    """Read a source table's rows as dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run ``sql`` over the source tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_sorted_tuples(df), expected)


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (0, 0) if value is None else (1, value)


def _values_match(got, wanted):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
