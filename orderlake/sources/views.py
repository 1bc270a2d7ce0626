"""Ad-hoc SQL over a warehouse."""

from __future__ import annotations

from orderlake.functions.text import ACCENTED_LETTERS, PLAIN_LETTERS
from orderlake.session import run_concurrently, configure_session
from orderlake.sources.files import glob_paths
from orderlake.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each table as a temporary view prefixed with its area, such as ``gold_fact_orders``; return the names.

    Also registers the SQL function ``normalize_city`` for matching external city names against stored ones.
    Views of fact and feature tables expose their partition column, ``order_month``.
    """
    spark = configure_session(warehouse.spark)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalize_city(city STRING) RETURNS STRING "
        f"RETURN translate(lower(trim(city)), '{ACCENTED_LETTERS}', '{PLAIN_LETTERS}')"
    )

    def register_view(table_path: str) -> str:
        area, table = table_path.split("/")
        view_name = f"{area}_{table.removeprefix(f'{area}_')}"
        warehouse.read_as_stored(table_path).createOrReplaceTempView(f"`{view_name}`")
        return view_name

    table_paths = (
        "/".join(path.split("/")[-2:])
        for path in glob_paths(spark, warehouse.path("*/*"))
    )
    return run_concurrently(spark, register_view, filter(warehouse.exists, table_paths))
