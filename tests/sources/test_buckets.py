import pytest

from orderlake.sources.buckets import MOST_ROWS, BucketSpec, choose_bucket_count
from orderlake.sources.warehouse import Warehouse
from tests.support.frames import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("size", [0, 20])
def test_bucketing_is_preserved_on_read_without_catalog_entry(
    spark, tmp_path, capsys, size
):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's tables"))
    initial_tables = spark.catalog.listTables()
    df = spark.range(size).selectExpr("nullif(id % 5, 0) AS key")
    warehouse.replace("table", df, buckets=BucketSpec(4, "key"))
    counts_df = warehouse.read("table").groupBy("key").count()
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        df.groupBy("key").count()
    )
    assert "Exchange" not in get_physical_plan(counts_df, capsys)
    assert warehouse.buckets("table") == (4, "key")
    assert spark.catalog.listTables() == initial_tables


@pytest.mark.parametrize("rows", [0, 1, 10**5, 10**7, 10**10])
def test_rows_per_bucket_stay_within_limit(rows):
    assert rows / choose_bucket_count(rows, cores=12) <= MOST_ROWS
