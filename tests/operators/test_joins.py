from pyspark.sql import functions as F

from orderlake.operators.dedup import deduplicate_by_rank
from orderlake.operators.joins import flag_orphans, lookup, combine_summaries
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import (
    collect_single_row,
    get_physical_plan,
    collect_sorted_rows,
)


def test_lookup_keeps_all_fact_rows_and_never_matches_null_keys(spark):
    fact_df = create_local_dataframe(spark, zip(["a", "a", "b", None]), "key string")
    dim_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, value int"
    )
    assert collect_sorted_rows(lookup(fact_df, dim_df, "key")) == [
        (None, None),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]


def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    versions_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS version")
    result_df = lookup(
        fact_df, deduplicate_by_rank(versions_df, ["key"], ["version"]), "key"
    ).agg(F.sum("id"), F.max("version"))
    assert tuple(result_df.collect()[0]) == (sum(range(60_000)), 981)
    assert "skew=true" in get_physical_plan(result_df, capsys)


def test_flag_orphans_flags_null_and_unmatched_keys_without_fan_out(spark):
    child_df = create_local_dataframe(spark, zip(["a", "A", None]), "key string")
    parent_df = create_local_dataframe(spark, zip(["a", "a", None]), "key string")
    assert collect_sorted_rows(flag_orphans(child_df, parent_df, "key", "missing")) == [
        (None, True),
        ("A", True),
        ("a", False),
    ]


def test_combine_summaries_handles_empty_summary(spark):
    summaries = spark.range(3).selectExpr("count(*) AS size"), spark.range(
        0
    ).selectExpr("id AS peak")
    assert collect_single_row(combine_summaries(*summaries)) == {
        "size": 3,
        "peak": None,
    }


def test_lookup_partitions_by_key_hash_without_adding_hash_column(
    spark, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = spark.range(3).selectExpr("-id AS amount", "id")
    joined_df = lookup(fact_df, spark.range(2).selectExpr("id", "7 AS value"), "id")
    assert (
        get_physical_plan(joined_df, capsys).count(
            "Exchange hashpartitioning(xxhash64("
        )
        == 2
    )
    assert collect_sorted_rows(joined_df) == [(0, 0, 7), (1, -1, 7), (2, -2, None)]
