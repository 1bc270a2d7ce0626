"""Synthetic raw exports for tests."""

from datetime import UTC, datetime
from itertools import product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.plans.tables import Tables
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.raw import LOAD_TIME_COLUMN, SOURCE_COLUMNS, get_raw_schema

FIRST_LOAD = datetime(2018, 1, 1, tzinfo=UTC)
SECOND_LOAD = datetime(2018, 2, 1, tzinfo=UTC)
THIRD_LOAD = datetime(2018, 3, 1, tzinfo=UTC)

# One valid order and its related rows in every other source.
VALID_ROWS = {
    "orders": (
        "o1",
        "c1",
        "delivered",
        "2017-06-01 10:00:00",
        "2017-06-01 11:00:00",
        "2017-06-02 09:00:00",
        "2017-06-08 18:00:00",
        "2017-06-10 00:00:00",
    ),
    "customers": ("c1", "person1", "01000", "vila nova", "AA"),
    "sellers": ("s1", "01000", "vila nova", "AA"),
    "order_items": ("o1", "1", "p1", "s1", "2017-06-03 00:00:00", "90.00", "10.00"),
    "order_payments": ("o1", "1", "credit_card", "2", "100.00"),
    "order_reviews": (
        "r1",
        "o1",
        "5",
        None,
        None,
        "2017-06-09 00:00:00",
        "2017-06-10 12:00:00",
    ),
    "products": ("p1", "livros", "20", "200", "1", "500", "10", "2", "15"),
    "geolocation": ("01000", "-20.0", "-45.0", "vila nova", "AA"),
    "category_translation": ("livros", "books"),
}

# Edge cases for the timestamp, numeric and text cleaning rules.
EDGE_CASE_VALUES = [
    *(
        "2018-05-01 00:00:00",
        "2018-04-30T23:59:59",
        "\t2018-02-10\n",
        "1500-03-01",
        "9999-12-31 23:59:59",
    ),
    *(
        "0",
        "01",
        "-1",
        "6",
        "-34",
        "-0.004",
        "-0.005",
        "2147483647",
        "-2147483648",
        "9999999999.99",
        "NaN",
    ),
    *("", " ", "É", "🙂", "unknown", "not_defined", " Delivered "),
]


def export(spark, source, *overrides):
    """Build a raw DataFrame with one row per mapping in ``overrides``, each applied to the source's valid row."""
    default_row = {
        **dict(zip(SOURCE_COLUMNS[source], VALID_ROWS[source])),
        LOAD_TIME_COLUMN: FIRST_LOAD,
    }
    rows = [tuple({**default_row, **override}.values()) for override in overrides]
    return create_local_dataframe(spark, rows, get_raw_schema(source).toDDL())


def build_marketplace_tables(spark, **overrides_by_source):
    """Build all tables from ``VALID_ROWS``, passing any per-source overrides to :func:`export`."""
    return Tables(
        spark,
        lambda source: export(spark, source, *overrides_by_source.get(source, [{}])),
    )


def write_roughened(folder, target):
    """Copy the exports, injecting duplicate rows, nulls, values from other rows and edge-case values."""
    rng = Random(7)
    for source, columns in SOURCE_COLUMNS.items():
        table = pq.read_table(f"{folder}/raw_{source}.parquet")
        original_rows = table.to_pylist()
        rows = [
            dict(row)
            for row in original_rows
            + rng.choices(original_rows, k=len(original_rows) // 3)
        ]
        for row, column in product(rows, columns):
            if rng.random() < 0.12:
                row[column] = rng.choice(
                    [
                        None,
                        rng.choice(original_rows)[column],
                        rng.choice(EDGE_CASE_VALUES),
                    ]
                )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target}/raw_{source}.parquet"
        )


def write_emptied(folder, target):
    """Write an empty copy of each export, preserving its schema."""
    for source in SOURCE_COLUMNS:
        schema = pq.read_schema(f"{folder}/raw_{source}.parquet")
        pq.write_table(schema.empty_table(), f"{target}/raw_{source}.parquet")
