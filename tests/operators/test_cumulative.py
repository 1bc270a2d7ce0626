from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from orderlake.operators import cumulative
from orderlake.operators.cumulative import (
    running_totals,
    compute_asof_totals,
    with_position,
)
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import (
    assert_same_frames,
    assert_same_rows,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

KEYS = st.sampled_from(["hot", "hot", "cold", None])
TIMES = st.sampled_from([None, 1, 2, 3, 4, 5])


def numbered(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@given(
    rows=st.lists(
        st.tuples(KEYS, TIMES, st.none() | st.integers(-9, 9)), min_size=20, max_size=60
    )
)
def test_running_totals_match_window_function(spark, rows):
    df = create_local_dataframe(
        spark, numbered(rows), "id int, key string, at int, amount int"
    )
    order_by = [desc("at"), "id"]
    window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "so_far": F.sum("amount").over(window.orderBy(*order_by)),
            "so_far_total": F.sum("amount").over(window),
        }
    )
    assert_same_frames(
        running_totals(df, order_by, {"so_far": "amount"}, ["key"]), expected_df
    )


@given(
    probes=st.lists(st.tuples(KEYS, TIMES), min_size=10, max_size=30),
    events=st.lists(
        st.tuples(KEYS, TIMES, st.integers(0, 9)), min_size=20, max_size=50
    ),
)
def test_asof_totals_match_brute_force(spark, probes, events):
    def compute_expected(key, asof_time):
        key_events = [
            (at, amount)
            for event_key, at, amount in events
            if key is not None and event_key == key
        ]
        prior_amounts = [
            amount
            for at, amount in key_events
            if None not in (at, asof_time) and at < asof_time
        ]
        return sum(prior_amounts), min(
            (amount for _, amount in key_events), default=None
        )

    probes_df = create_local_dataframe(
        spark, numbered(probes), "id int, key string, at int"
    )
    events_df = create_local_dataframe(
        spark, numbered(events), "id int, key string, at int, amount int"
    )
    events_df = events_df.withColumn("least", col("amount"))
    result_df = compute_asof_totals(
        probes_df, events_df, ["key"], "at", "id", ["amount"], lowest=["least"]
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*probe, *compute_expected(*probe[1:])) for probe in numbered(probes)],
    )


def test_hot_key_with_single_timestamp_is_spread_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "'hot' AS key", "1 AS at", "1 AS amount")
    result_df = compute_asof_totals(
        df.drop("amount").withColumn("at", lit(2)), df, ["key"], "at", "id", ["amount"]
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "amount").count().collect()
    )
    assert {row.amount for row in partition_counts} == {4000}
    assert max(row["count"] for row in partition_counts) < 2000


def test_decimal_running_totals_are_exact(spark):
    prices_df = spark.range(1000).withColumn("price", lit(Decimal("0.01")))
    totals_df = running_totals(prices_df, ["id"], {"spent": "price"})
    assert collect_sorted_rows(totals_df, "spent") == [
        (Decimal(count) / 100,) for count in range(1, 1001)
    ]


def test_with_position_handles_empty_input(spark):
    assert with_position(spark.range(5).filter("id < 0"), ["id"]).count() == 0


@pytest.mark.parametrize("busy_rows", [0, 200])
def test_only_hot_key_rows_are_shuffled_twice(spark, monkeypatch, busy_rows):
    rows = [
        (row_id, -1 if row_id < busy_rows else row_id % 50, row_id % 7, row_id % 11)
        for row_id in range(500)
    ]
    events_df = create_local_dataframe(
        spark, rows, "id int, key int, at int, amount int"
    ).withColumn("least", col("id"))
    row_counts = []

    def spy_running_totals(df, *args):
        row_counts.append(df.count())
        return running_totals(df, *args)

    def compute_expected(key, asof_time):
        key_rows = [row for row in rows if row[1] == key]
        return (
            sum(amount for _, _, at, amount in key_rows if at < asof_time),
            key_rows[0][0],
        )

    monkeypatch.setattr(cumulative, "running_totals", spy_running_totals)
    result_df = compute_asof_totals(
        events_df.select("id", "key", "at"),
        events_df,
        ["key"],
        "at",
        "id",
        ["amount"],
        ["least"],
    )
    assert collect_sorted_rows(result_df) == [
        (row_id, key, at, *compute_expected(key, at)) for row_id, key, at, _ in rows
    ]
    assert sum(row_counts) == 2 * busy_rows
