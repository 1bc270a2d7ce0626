import pytest

from orderlake.ml.splits import IS_TEST, sample_test_rows, assign_fold_roles
from tests.support.frames import collect_sorted_rows


def test_sample_is_unbiased_and_independent_of_partitioning(spark):
    orders_df = spark.range(60_000).selectExpr(
        "string(id) AS order_id",
        "DATE '2018-04-01' + int(id / 400) AS date_key",
        "int(id > 45000) AS label",
    )
    sample = collect_sorted_rows(sample_test_rows(orders_df))
    population = collect_sorted_rows(orders_df.filter(IS_TEST))
    assert len(set(sample) & set(population)) == 8000
    assert collect_sorted_rows(sample_test_rows(orders_df.repartition(3))) == sample

    def compute_positive_rate(rows):
        return sum(label for *_, label in rows) / len(rows)

    assert compute_positive_rate(sample) == pytest.approx(
        compute_positive_rate(population), abs=0.025
    )


@pytest.mark.parametrize(
    ("size", "validated"), [(3, []), (7, [(1, 5), (2, 6), (3, 7)])]
)
def test_remainder_rows_go_to_first_training_fold(spark, size, validated):
    orders_df = spark.range(size).selectExpr(
        "string(id) AS order_id", "DATE '2017-01-01' AS date_key"
    )
    assert (
        collect_sorted_rows(
            assign_fold_roles(orders_df).filter("role = 'validation'"),
            "fold",
            "position",
        )
        == validated
    )
