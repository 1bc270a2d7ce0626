import math
from collections import defaultdict
from statistics import fmean

import pytest

from orderlake.operators import cumulative
from orderlake.plans.feature_review import bad_rate_by_feature
from tests.support.frames import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "size, values, most_sorted", [(2, 1, 1), (60, 2, 59), (2003, 97, 100)]
)
def test_quantile_buckets_are_exact_and_only_boundary_ties_are_sorted(
    spark, monkeypatch, size, values, most_sorted
):
    orders_df = spark.range(size).selectExpr(
        f"if(id = 0, NULL, id % {values} / 100) AS rate",
        "md5(string(id)) AS order_id",
        "int(id % 3 = 0) AS label",
        "int(NULL) AS flag",
    )
    ranked_rows = collect_sorted_rows(orders_df.filter("rate IS NOT NULL"))
    labels_by_bucket = defaultdict(list)
    for rank, (_, _, label, _) in enumerate(ranked_rows):
        labels_by_bucket[
            math.ceil(5 * rank / (len(ranked_rows) - 1)) if rank else 1
        ].append(label)
    sorted_row_counts = []
    original_running_totals = cumulative.running_totals

    def spy_running_totals(df, *args):
        sorted_row_counts.append(df.count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(cumulative, "running_totals", spy_running_totals)
    actual = collect_sorted_rows(
        bad_rate_by_feature(orders_df, ["rate"], ["flag"]),
        "bucket",
        "orders",
        "bad_rate",
    )
    assert_same_rows(
        actual,
        [
            (bucket, len(labels), fmean(labels))
            for bucket, labels in labels_by_bucket.items()
        ],
    )
    assert max(sorted_row_counts) <= most_sorted
