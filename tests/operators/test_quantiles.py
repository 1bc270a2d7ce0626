from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from orderlake.operators.quantiles import MEDIAN, approx_quantiles, exact_quantiles
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows

QUANTILE_LEVELS = {
    "least": Fraction(0),
    "fifth": Fraction(1, 5),
    "median": MEDIAN,
    "most": Fraction(1),
}


@pytest.mark.usefixtures("many_tasks")
@given(
    value_counts=st.lists(
        st.tuples(st.integers(-20, 20), st.integers(1, 3)), min_size=8, max_size=40
    )
)
@example(value_counts=[(7, 1)])
def test_exact_quantiles_interpolate_like_numpy(spark, value_counts):
    df = create_local_dataframe(
        spark, [*value_counts, (None, 50)], "value int, times int"
    )
    expected = np.quantile(
        np.repeat(*zip(*value_counts)),
        [float(level) for level in QUANTILE_LEVELS.values()],
    )
    assert list(
        exact_quantiles(df, "value", QUANTILE_LEVELS, weight="times").first()
    ) == pytest.approx(expected)


def test_exact_median_is_computed_per_group(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", 4), (None, 9), ("void", None)], "key string, value int"
    )
    assert collect_sorted_rows(
        exact_quantiles(df, "value", {"median": MEDIAN}, ["key"])
    ) == [(None, 9.0), ("a", 2.5)]


def test_approx_quantiles_stay_within_rank_error_bound(spark):
    row_count = 200_000
    df = spark.range(row_count).selectExpr(
        f"id * 7919 % {row_count} AS shuffled", "int(NULL) AS void"
    )
    estimates = {
        (row.feature, row.percent): row
        for row in approx_quantiles(df, df.columns, [20, 50]).collect()
    }
    for percent in (20, 50):
        assert estimates["shuffled", percent].value_count == row_count
        assert estimates["shuffled", percent].estimate == pytest.approx(
            row_count * percent / 100, abs=row_count / 1000
        )
        assert estimates["void", percent][2:] == (0, None)
