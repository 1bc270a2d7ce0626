import re
from datetime import date

import pytest

from orderlake.errors import SourceError
from orderlake.sources.versions import COMMIT_MARKER_FILE
from orderlake.sources.views import register_views
from tests.support.frames import get_physical_plan, recorded_writes


def test_replace_overwrites_and_append_adds_rows(spark, warehouse):
    for num_rows in (3, 2):
        table_df = warehouse.replace("table", spark.range(num_rows))
        log_df = warehouse.append("log", spark.range(num_rows))
    assert (table_df.count(), log_df.count()) == (2, 5)


def test_read_all_error_lists_uncommitted_and_missing_tables(
    spark, warehouse, tmp_path
):
    warehouse.replace_all({"whole": spark.range(1), "torn": spark.range(1)})
    next(tmp_path.glob(f"warehouse/torn/*/{COMMIT_MARKER_FILE}")).unlink()
    with pytest.raises(SourceError, match=": torn, absent$"):
        warehouse.read_all(["whole", "torn", "absent"])


def test_stored_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.replace_all(
        {"silver/silver_sellers": spark.range(2), "gold/dim_seller": spark.range(3)}
    )
    assert register_views(warehouse) == ["gold_dim_seller", "silver_sellers"]
    assert (
        spark.sql(
            "SELECT count(*) FROM gold_dim_seller ANTI JOIN silver_sellers USING (id)"
        ).first()[0]
        == 1
    )
    assert spark.sql("SELECT normalize_city(' São João ')").first()[0] == "sao joao"


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("table", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            "table",
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) AS id"),
        )
    assert warehouse.read("table").count() == 3
    with pytest.raises(SourceError, match="absent"):
        warehouse.read("absent")


def test_date_range_read_prunes_month_partitions(spark, warehouse, capsys):
    dates_df = spark.range(366).selectExpr(
        "date_add('2020-01-01', nullif(int(id), 0)) AS date_key", "id"
    )
    assert warehouse.replace("fact", dates_df, by_month=True).dtypes == dates_df.dtypes
    filtered_df = warehouse.read("fact", (date(2020, 3, 30), date(2020, 4, 2)))
    assert re.search(
        r"PartitionFilters: \[.*order_month#\d+ >= 2020-03-01",
        get_physical_plan(filtered_df, capsys),
    )
    assert (filtered_df.count(), warehouse.read("fact").count()) == (4, 366)
    assert (
        warehouse.replace("fact", dates_df.limit(0), by_month=True).dtypes
        == dates_df.dtypes
    )


def test_ids_are_compressed_on_disk(spark, warehouse, tmp_path):
    warehouse.replace(
        "ids",
        spark.range(5000, numPartitions=1).selectExpr("md5(string(id)) AS order_id"),
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 5000 * 32 * 0.7
    )


def test_month_partitioned_write_does_not_shuffle(spark, warehouse, capsys):
    dates_df = spark.range(60, numPartitions=2).selectExpr(
        "date_add('2020-01-01', int(id)) AS date_key"
    )
    with recorded_writes() as written_dfs:
        assert warehouse.replace("fact", dates_df, by_month=True).count() == 60
    assert "Exchange" not in get_physical_plan(written_dfs[0], capsys)
