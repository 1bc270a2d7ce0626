from datetime import date
from math import log

import pytest

from orderlake.ml.drift import compute_psi
from orderlake.ml.splits import TimeSplit
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows

MARCH, JUNE = date(2018, 3, 1), date(2018, 6, 1)
FEATURES = ["items_qty", "main_category"]


def index(*proportion_pairs):
    return pytest.approx(sum((p - q) * log(p / q) for p, q in proportion_pairs))


def test_psi_uses_training_bins_and_includes_empty_bins(spark):
    train_rows = [(MARCH, 1, "books")] * 60 + [(MARCH, 9, "toys")] * 40
    drifted_rows = [
        (JUNE, 0, "kites"),
        (JUNE, 5, "toys"),
        (JUNE, 10, None),
        (JUNE, None, None),
    ]
    df = create_local_dataframe(
        spark,
        train_rows + drifted_rows,
        "date_key date, items_qty int, main_category string",
    )
    assert collect_sorted_rows(compute_psi(df, FEATURES)) == [
        (MARCH, "items_qty", 100, 0, index()),
        (MARCH, "main_category", 100, 0, index()),
        (
            JUNE,
            "items_qty",
            4,
            0.25,
            index((0.25, 0.6), (0.25, 0.4), (0.25, 0.0001), (0.25, 0.0001)),
        ),
        (
            JUNE,
            "main_category",
            4,
            0.5,
            index((0.0001, 0.6), (0.5, 0.4), (0.5, 0.0001)),
        ),
    ]
    assert (
        collect_sorted_rows(compute_psi(df, FEATURES, TimeSplit(MARCH)), "psi")
        == [(None,)] * 4
    )
