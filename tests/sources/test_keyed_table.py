import re

import pytest
from pyspark.sql.functions import expr

from orderlake.errors import SourceError
from orderlake.sources.keyed_table import CHANGE_COLUMN, PREVIOUS_COLUMN, KeyedTable
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.versions import COMMIT_MARKER_FILE
from tests.support.frames import get_physical_plan, recorded_writes, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"], commits_per_snapshot=3)


def create_versions_df(table, versions_by_key):
    return create_local_dataframe(
        table.spark, versions_by_key.items(), "key string, version int"
    )


def merge(table, versions_by_key):
    table.merge_newer(create_versions_df(table, versions_by_key), "version")


def test_merge_newer_updates_row_only_if_version_is_newer(table):
    merge(table, {"a": 2, "b": 2, None: 2})
    merge(table, {"a": 1, "b": 2, "c": 1, None: 3})
    assert dict(collect_sorted_rows(table.read())) == {"a": 2, "b": 2, "c": 1, None: 3}
    assert collect_sorted_rows(table.changes(2), "key", CHANGE_COLUMN) == [
        (None, "updated"),
        ("c", "inserted"),
    ]
    assert collect_sorted_rows(table.read(as_of=1)) == [(None, 2), ("a", 2), ("b", 2)]


def test_recomputed_keys_are_inserted_updated_or_deleted(table):
    merge(table, {"kept": 1, "same": 1, "changed": 1, "gone": 1})
    affected_keys_df = create_local_dataframe(
        table.spark, zip(["same", "changed", "gone", "new"]), "key string"
    )
    table.merge_recomputed(
        affected_keys_df,
        create_versions_df(table, {"same": 1, "changed": None, "new": 1}),
    )
    assert collect_sorted_rows(table.read()) == [
        ("changed", None),
        ("kept", 1),
        ("new", 1),
        ("same", 1),
    ]
    changes = dict(collect_sorted_rows(table.changes(2), "key", CHANGE_COLUMN))
    assert changes == {"changed": "updated", "gone": "deleted", "new": "inserted"}


def test_failed_merge_leaves_table_readable_and_can_be_retried(table):
    merge(table, {"0": 1})
    batch_df = table.spark.range(2, numPartitions=2).selectExpr(
        "string(id) AS key", "2 AS version"
    )
    failing_df = batch_df.withColumn(
        "version", expr("if(key = '1', raise_error('disk full'), version)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.merge_newer(failing_df, "version")

    reopened_table = KeyedTable(table.spark, table.path, table.keys)
    assert collect_sorted_rows(reopened_table.read()) == [("0", 1)]
    reopened_table.merge_newer(batch_df, "version")
    assert collect_sorted_rows(reopened_table.read()) == [("0", 2), ("1", 2)]


def test_read_ignores_uncommitted_files(table, tmp_path):
    merge(table, {"a": 1})
    merge(table, {"a": 9, "b": 9})
    max(tmp_path.rglob(COMMIT_MARKER_FILE)).unlink()
    merge(table, {"a": 2})
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_read_skips_commits_before_latest_snapshot(table):
    for version in range(1, 5):
        merge(table, {"busy": version, f"new {version}": 0})
    assert collect_sorted_rows(table.read()) == [
        ("busy", 4),
        *((f"new {version}", 0) for version in range(1, 5)),
    ]
    assert len({file.split("/")[-3] for file in table.read().inputFiles()}) == 2


def test_read_raises_when_table_has_no_commits(table):
    with pytest.raises(SourceError):
        table.read()


def test_small_batch_prunes_unrelated_partitions(spark, tmp_path, capsys):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], partitions=16, remembered=["version"]
    )
    merge(table, {f"key {i}": 1 for i in range(200)})
    lookup_plan = get_physical_plan(
        table.find(create_versions_df(table, {"key 7": 2}).select("key")), capsys
    )
    (partition_id,) = re.findall(
        r"PartitionFilters: \[.*?key_partition#\d+ = (\d+)", lookup_plan
    )
    pruned_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != f"key_partition={partition_id}"
    ]
    for file in pruned_files:
        file.write_bytes(b"made unreadable for the test")

    reopened_table = KeyedTable(
        spark, table.path, table.keys, partitions=3, remembered=["version"]
    )
    merge(reopened_table, {"key 7": 2})
    assert len(pruned_files) == 15
    assert collect_sorted_rows(
        reopened_table.changes(2),
        "key",
        "version",
        f"{PREVIOUS_COLUMN}.version",
        CHANGE_COLUMN,
    ) == [("key 7", 2, 1, "updated")]


def test_commits_are_found_across_generations(table, monkeypatch):
    monkeypatch.setattr("orderlake.sources.keyed_table.COMMITS_PER_SNAPSHOT", 2)
    for version in range(1, 6):
        merge(table, {f"new {version}": version} if version != 2 else {})
    assert (table.last_commit(), collect_sorted_rows(table.read(), "version")) == (
        5,
        [(1,), (3,), (4,), (5,)],
    )


@pytest.mark.parametrize("hashes", [2, 100])
def test_large_batch_lookup_prefilters_by_key_hash(table, hashes, monkeypatch, capsys):
    monkeypatch.setattr("orderlake.sources.keyed_table.SMALL_BATCH", 0)
    monkeypatch.setattr("orderlake.sources.keyed_table.BROADCAST_HASHES", hashes)
    table.commits_per_snapshot = 10
    merge(table, {"a": 2, "b": 2, None: 2, "idle": 1})
    merge(table, {"a": 4, "c": 1})
    merge(table, {"a": 3, "b": 2, "c": 2, None: 3, "d": 1})
    assert dict(collect_sorted_rows(table.changes(3), "key", CHANGE_COLUMN)) == {
        None: "updated",
        "c": "updated",
        "d": "inserted",
    }
    matched_df = table.find(
        create_versions_df(table, {"a": 0, None: 0, "absent": 0}).select("key")
    )
    assert re.search(
        r"BroadcastHashJoin \[xxhash64", get_physical_plan(matched_df, capsys)
    )
    assert collect_sorted_rows(matched_df) == [(None, 3), ("a", 4)]


@pytest.mark.parametrize("partitions, shuffles", [(4, 0), (1000, 1)])
def test_in_place_write_shuffles_only_to_limit_file_count(
    spark, tmp_path, partitions, shuffles, capsys
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], partitions=partitions, in_place=True
    )
    with recorded_writes() as written_dfs:
        merge(table, {"a": 1, "b": 2})
    assert get_physical_plan(written_dfs[0], capsys).count("Exchange") == shuffles
    assert collect_sorted_rows(
        table.find(create_versions_df(table, {"b": 0}).select("key"))
    ) == [("b", 2)]


def test_static_table_is_indexed_without_shuffle(spark, capsys):
    with recorded_writes() as written_dfs:
        index = KeyedTable.indexing(
            spark.range(20, numPartitions=2).selectExpr("id", "-id AS value"), ["id"]
        )
    assert "Exchange" not in get_physical_plan(written_dfs[0], capsys)
    assert collect_sorted_rows(index.find(spark.range(7, 8))) == [(7, -7)]
