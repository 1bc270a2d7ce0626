import csv

import pytest

from orderlake.errors import SourceError
from orderlake.jobs import bronze
from orderlake.sources.raw import SOURCE_COLUMNS
from tests.support.exports import VALID_ROWS
from tests.support.frames import collect_single_row, collect_sorted_rows


def write_rows(path, *rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)


@pytest.fixture
def landing(tmp_path):
    for source, columns in SOURCE_COLUMNS.items():
        write_rows(tmp_path / f"{source}.csv", columns, VALID_ROWS[source])
    return tmp_path


def test_load_is_idempotent_and_records_source_file(landing, warehouse):
    first_summary = collect_sorted_rows(bronze.load_bronze(str(landing), warehouse))
    assert ("category_translation", 1, 0, len("livros" + "books"), 1) in first_summary
    assert (
        collect_sorted_rows(bronze.load_bronze(str(landing), warehouse))
        == first_summary
    )
    assert collect_single_row(warehouse.area(bronze.AREA).read("orders"))[
        "_source_file"
    ].endswith("/orders.csv")
    assert (
        collect_single_row(bronze.open_bronze(warehouse).fact_orders)["order_value"]
        == 100
    )


def test_load_reports_all_missing_sources_before_writing(landing, warehouse):
    files = bronze.DEFAULT_FILES | {"sellers": "shops.csv", "products": "catalog-*.csv"}
    with pytest.raises(SourceError, match="Missing sources: sellers .*, products "):
        bronze.load_bronze(str(landing), warehouse, files)
    assert not warehouse.area(bronze.AREA).exists("orders")


def test_load_rejects_source_with_missing_column(landing, warehouse):
    write_rows(
        landing / "sellers.csv",
        SOURCE_COLUMNS["sellers"][:-1],
        VALID_ROWS["sellers"][:-1],
    )
    with pytest.raises(SourceError, match="sellers.seller_state"):
        bronze.load_bronze(str(landing), warehouse)


def test_load_rejects_source_without_rows(landing, warehouse):
    write_rows(landing / "sellers.csv", SOURCE_COLUMNS["sellers"])
    with pytest.raises(SourceError, match="Empty sources: sellers"):
        bronze.load_bronze(str(landing), warehouse)


def test_load_rejects_source_without_header(landing, warehouse):
    write_rows(landing / "sellers.csv")
    (landing / "products").mkdir()
    with pytest.raises(SourceError, match="sellers"):
        bronze.load_bronze(str(landing), warehouse)
    with pytest.raises(SourceError, match="products"):
        bronze.load_bronze(str(landing), warehouse, {"products": "products"})


def test_load_rejects_malformed_csv_and_preserves_existing_table(landing, warehouse):
    files = {"sellers": "sellers.csv"}
    bronze.load_bronze(str(landing), warehouse, files)
    write_rows(
        landing / "sellers.csv",
        SOURCE_COLUMNS["sellers"],
        (*VALID_ROWS["sellers"], "surplus"),
    )
    with pytest.raises(SourceError, match="sellers.csv"):
        bronze.load_bronze(str(landing), warehouse, files)
    assert warehouse.area(bronze.AREA).read("sellers").count() == 1
