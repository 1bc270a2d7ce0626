from datetime import date

import pytest

from orderlake.ml import preparation
from orderlake.ml.preparation import LabelledDataset, Preparation
from orderlake.ml.splits import IS_TEST, IS_TRAIN
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows


def examples(spark, column_ddl, train, test):
    rows = [
        *((date(2017, 1, 1), 0, value) for value in train),
        *((date(2018, 7, 1), 1, value) for value in test),
    ]
    df = create_local_dataframe(spark, rows, f"date_key date, label int, {column_ddl}")
    return LabelledDataset(df, df.columns[-1:])


@pytest.mark.parametrize(
    ("train", "expected"),
    [
        ([0, 0, 6, 6, *[None] * 5], [0.0, 5.0]),
        ([4, 4, None], [0.0, 9.0]),
        ([None], [None, None]),
    ],
    ids=["varied", "constant", "never seen"],
)
def test_numeric_features_are_imputed_and_scaled_with_training_statistics(
    spark, train, expected
):
    dataset = examples(spark, "items_qty int", train, test=[None, 13])
    scaled_df = dataset.preparation(IS_TRAIN).standardized(
        dataset.table.filter(IS_TEST)
    )
    assert [
        value for (value,) in collect_sorted_rows(scaled_df, "items_qty")
    ] == pytest.approx(expected)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "inline_values",
    [preparation.MAX_INLINE_VALUES, 2],
    ids=["in the plan", "as a table"],
)
def test_rare_categories_share_one_hot_index_and_unseen_categories_map_to_null(
    spark, warehouse, monkeypatch, inline_values
):
    monkeypatch.setattr(preparation, "MAX_INLINE_VALUES", inline_values)
    train = ["toys"] * 50 + ["Books 'n' maps"] * 50 + ["tools"] * 49 + ["", None]
    dataset = examples(
        spark, "main_category string", train, test=[None, "toys", "tools", "", "kites"]
    )
    restored = Preparation.restore(
        dataset.preparation(IS_TRAIN).export(warehouse), warehouse
    )
    assert collect_sorted_rows(
        restored.one_hot_positions(dataset.table.filter(IS_TEST)).drop("feature")
    ) == [
        ("", 2, 3, True),
        ("Books 'n' maps", 0, 3, False),
        ("kites", None, 3, False),
        ("tools", 2, 3, True),
        ("toys", 1, 3, False),
    ]


def test_imputed_nulls_count_towards_category_frequency(spark):
    dataset = examples(
        spark, "main_category string", ["toys"] * 2 + ["books"] + [None] * 48, test=[]
    )
    assert dataset.preparation(IS_TRAIN).encodings["main_category"].slots == {
        "toys": 0,
        "books": 1,
    }
