import pytest

from orderlake.jobs.training import ordered_examples
from orderlake.ml import splits
from orderlake.operators import cumulative
from tests.support.frames import collect_sorted_rows

SPLIT_CONDITIONS = [
    splits.IS_FIT,
    splits.IS_VALIDATION,
    *(
        build_condition(fold)
        for fold in splits.FOLDS
        for build_condition in (splits.trains_fold, splits.validates_fold)
    ),
]


@pytest.mark.parametrize(
    "size, days, most_sorted", [(3, 2, 3), (90, 1, 90), (3001, 300, 300)]
)
def test_holdout_and_folds_are_exact_when_sorting_only_boundary_days(
    spark, monkeypatch, size, days, most_sorted
):
    orders_df = spark.range(size).selectExpr(
        "md5(string(id)) AS order_id",
        f"date_add(DATE '2017-08-01', int(id % {days})) AS date_key",
    )
    split_exprs = [
        "order_id",
        *(f"{condition} AS role_{i}" for i, condition in enumerate(SPLIT_CONDITIONS)),
    ]
    expected_df = splits.with_chronological_position(orders_df)
    sorted_row_counts = []
    original_running_totals = cumulative.running_totals

    def record_row_count(df, *args):
        sorted_row_counts.append(df.count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(cumulative, "running_totals", record_row_count)
    assert collect_sorted_rows(
        ordered_examples(orders_df).table.selectExpr(*split_exprs)
    ) == collect_sorted_rows(expected_df.selectExpr(*split_exprs))
    assert max(sorted_row_counts) <= most_sorted
