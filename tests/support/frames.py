"""Helpers for collecting and comparing DataFrame rows."""

from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from orderlake.sources.raw import SOURCE_COLUMNS


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sort_rows(tuple(map(_strip_timezone, row)) for row in rows)


def collect_single_row(df):
    """Return the DataFrame's only row as a dict keyed by column name."""
    (row,) = collect_sorted_rows(df)
    return dict(zip(df.columns, row))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing for floating-point summation error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(_with_tolerance(value) for value in expected_row)


def assert_same_frames(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_sorted_rows(actual_df), collect_sorted_rows(expected_df))


def run_in_duckdb(statement, folder):
    """Run a SQL statement on the raw exports in ``folder`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for source in SOURCE_COLUMNS:
            conn.read_parquet(f"{folder}/raw_{source}.parquet").create_view(
                f"raw_{source}"
            )
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def get_physical_plan(df, capsys):
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@contextmanager
def recorded_writes():
    """Capture the DataFrames written within the context so that their plans can be inspected."""
    written_dfs, original_write = [], DataFrame.write
    with patch.object(
        DataFrame,
        "write",
        property(lambda df: written_dfs.append(df) or original_write.fget(df)),
    ):
        yield written_dfs


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
