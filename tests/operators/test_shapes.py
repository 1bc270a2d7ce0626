"""Tests for the daily time series, reshape and hexbin operators."""

from datetime import date

import numpy as np
import pytest

from orderlake.operators.hexbin import with_hex_cell
from orderlake.operators.reshape import count_on_grid, profile_columns
from orderlake.operators.series import (
    fill_missing_days,
    with_centred_mean,
    with_trailing_sums,
)
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows


def create_daily_counts_df(spark, counts_by_day):
    return create_local_dataframe(
        spark,
        [(date(2018, 3, day), count) for day, count in counts_by_day.items()],
        "day date, n int",
    )


def test_centred_mean_of_filled_series_is_null_for_incomplete_windows(spark):
    series_df = with_centred_mean(
        fill_missing_days(
            create_daily_counts_df(spark, {1: 3, 2: 6, 5: 9}), "day", "n"
        ),
        "day",
        "n",
        "mean",
        reach=1,
    )
    assert [row[1:] for row in collect_sorted_rows(series_df)] == [
        (3, None),
        (6, 3.0),
        (0, 2.0),
        (0, 3.0),
        (9, None),
    ]


def test_trailing_sums_use_calendar_days_and_exclude_current_day(spark):
    sums_df = with_trailing_sums(
        create_daily_counts_df(spark, {1: 1, 4: 10, 5: 100, 20: 1000}),
        "day",
        {"recent": "n"},
        days=3,
    )
    assert [trailing_sum for *_, trailing_sum in collect_sorted_rows(sums_df)] == [
        0,
        1,
        10,
        0,
    ]


def test_count_on_grid_includes_empty_cells(spark):
    df = create_local_dataframe(spark, [(0, "b"), (0, "b")], "x int, y string")
    counts_df = count_on_grid(df, {"x": range(2), "y": "ab"}, "n")
    assert collect_sorted_rows(counts_df) == [
        (0, "a", 0),
        (0, "b", 2),
        (1, "a", 0),
        (1, "b", 0),
    ]


def test_profile_columns_excludes_nulls_from_statistics(spark):
    df = create_local_dataframe(
        spark, [(1, None), (4, None), (None, None), (1, None)], "some int, void int"
    )
    assert collect_sorted_rows(profile_columns(df, df.columns)) == [
        ("some", 0.25, 2.0, 1.0, 4.0),
        ("void", 1.0, None, None, None),
    ]


def test_points_are_assigned_to_nearest_hex_cell(spark):
    width, height = 7, 4
    points = [
        (0.0, 0.0),
        (7.0, 4.0),
        *(np.random.default_rng(1).random((300, 2)) * (width, height)).tolist(),
    ]
    centres = [
        (x / 2, y / 2)
        for x in range(2 * width + 1)
        for y in range(2 * height + 1)
        if x % 2 == y % 2
    ]
    cells_df = with_hex_cell(
        create_local_dataframe(spark, points, "x double, y double"),
        "x",
        "y",
        width,
        height,
    )
    for cell in cells_df.collect():
        distances = [(cell.x - x) ** 2 + 3 * (cell.y - y) ** 2 for x, y in centres]
        nearest = centres[np.argmin(distances)]
        assert (cell.hex_x / 2, cell.hex_y / 2) == nearest
        assert (cell.center_x, cell.center_y) == pytest.approx(nearest)


def test_identical_points_share_one_hex_cell(spark):
    points_df = create_local_dataframe(spark, [(3.0, -2.0)] * 2, "x double, y double")
    assert (
        collect_sorted_rows(with_hex_cell(points_df, "x", "y", 7, 4))
        == [(3.0, -2.0, 0, 0, 3.0, -2.0)] * 2
    )
