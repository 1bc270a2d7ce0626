"""Ingest the CSV sources into the bronze layer without transformation.

Source columns stay strings, so no row is lost to a failed cast; type casting happens in the silver layer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from orderlake.errors import SourceError
from orderlake.functions.parsing import to_time
from orderlake.operators.joins import union_by_name
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently, materialize
from orderlake.sources.csv_files import (
    AUDIT_COLUMNS,
    INGEST_TIME_COLUMN,
    naming_malformed_files,
    read_csv,
)
from orderlake.sources.files import get_file_fingerprints, glob_paths
from orderlake.sources.raw import LOAD_TIME_COLUMN, SOURCE_COLUMNS
from orderlake.sources.warehouse import Warehouse

AREA = "bronze"
DEFAULT_FILES = {source: f"{source}.csv" for source in SOURCE_COLUMNS}


def load_bronze(
    landing_dir: str, warehouse: Warehouse, files: Mapping[str, str] = DEFAULT_FILES
) -> DataFrame:
    """Overwrite the bronze tables and return their :func:`control_totals`.

    ``files`` maps each source to a file, directory or glob pattern in ``landing_dir``. Raises ``SourceError`` before
    any write if sources or columns are missing, and after writing if a table is empty. A malformed file also
    raises it and leaves its table unchanged. Files already loaded by the warehouse's ``run`` are skipped as long as
    their names, sizes and modification times are unchanged.
    """
    spark = warehouse.spark
    area = warehouse.area(AREA)
    paths = {source: f"{landing_dir}/{name}" for source, name in files.items()}
    if missing_sources := [
        f"{source} ({path})"
        for source, path in paths.items()
        if not glob_paths(spark, path)
    ]:
        raise SourceError(f"Missing sources: {', '.join(missing_sources)}")

    listings = run_concurrently(
        spark,
        lambda path: get_file_fingerprints(spark, path) if area.run else [],
        paths.values(),
    )
    fingerprints = dict(zip(paths, listings))
    stale_sources = [
        source for source in paths if not area.is_current(source, fingerprints[source])
    ]
    source_dfs = dict(
        zip(
            stale_sources,
            run_concurrently(
                spark,
                lambda source: read_csv(spark, paths[source], audited=True),
                stale_sources,
            ),
        )
    )
    required_columns = (
        (source, column) for source in source_dfs for column in SOURCE_COLUMNS[source]
    )
    if missing_columns := [
        f"{source}.{column}"
        for source, column in required_columns
        if column not in source_dfs[source].columns
    ]:
        raise SourceError(f"Missing columns: {', '.join(missing_columns)}")

    with naming_malformed_files():
        run_concurrently(
            spark,
            lambda source: area.replace(
                source, source_dfs[source], inputs=fingerprints[source]
            ),
            stale_sources,
        )
    totals_df = materialize(control_totals(area.read_all(list(paths))))
    if empty_sources := [
        row.table_name for row in totals_df.filter("row_count = 0").collect()
    ]:
        raise SourceError(f"Empty sources: {', '.join(empty_sources)}")
    return totals_df


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null cells, characters, and rows with both audit columns populated for each bronze table."""
    return union_by_name(_compute_table_totals(name, df) for name, df in tables.items())


def _compute_table_totals(table_name: str, df: DataFrame) -> DataFrame:
    quoted_columns = [
        "`{}`".format(column.replace("`", "``"))
        for column in df.columns
        if column not in AUDIT_COLUMNS
    ]
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        "count(*) AS row_count",
        " + ".join(f"count_if({column} IS NULL)" for column in quoted_columns)
        + " AS null_cells",
        " + ".join(f"coalesce(sum(length({column})), 0)" for column in quoted_columns)
        + " AS text_chars",
        f"count({', '.join(AUDIT_COLUMNS)}) AS audited_rows",
    )


def open_bronze(warehouse: Warehouse) -> Tables:
    """Return ``Tables`` backed by the bronze layer. A missing load time falls back to the ingestion time."""
    bronze_dfs = warehouse.area(AREA).read_all(list(SOURCE_COLUMNS))

    def read_source(source: str) -> DataFrame:
        load_time_exprs = (
            [to_time(LOAD_TIME_COLUMN)]
            if LOAD_TIME_COLUMN in bronze_dfs[source].columns
            else []
        )
        return bronze_dfs[source].withColumn(
            LOAD_TIME_COLUMN, coalesce(*load_time_exprs, INGEST_TIME_COLUMN)
        )

    return Tables(warehouse.spark, read_source)
