"""Bucketed Parquet tables, which can be joined and aggregated on the bucket key without a shuffle.

Spark supports bucketing only through its catalog. Each call registers an external table and drops it afterwards,
so only the data directory persists.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.files import resolve_uri

# Target rows per bucket: small enough for one task to sort in memory, large enough to justify a core.
MOST_ROWS = 500_000
MIN_ROWS_PER_BUCKET = 10_000


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on the ``key`` column into ``number`` buckets."""

    number: int
    key: str


def choose_bucket_count(rows: int, cores: int) -> int:
    """Return a bucket count for a table, rounded up to a power of two so it rarely changes with table size."""
    min_buckets = max(
        math.ceil(rows / MOST_ROWS), min(cores, rows // MIN_ROWS_PER_BUCKET), 1
    )
    return 1 << (min_buckets - 1).bit_length()


def write_buckets(
    rows: DataFrame, folder: str, buckets: BucketSpec, compression: str
) -> None:
    """Write buckets to a new directory. Repartition by the key first: each task writes one file per bucket it holds."""
    spark = rows.sparkSession
    with _temporary_table(spark) as table_name:
        location = unquote(resolve_uri(spark, folder))
        rows.write.bucketBy(*buckets).saveAsTable(
            table_name, "parquet", path=location, compression=compression
        )


def read_buckets(
    spark: SparkSession, folder: str, buckets: BucketSpec, schema: StructType
) -> DataFrame:
    """Read a directory written by :func:`write_buckets`. ``buckets`` must match the spec used to write it."""
    location = (
        unquote(resolve_uri(spark, folder)).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({buckets.key}) INTO {buckets.number} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"orderlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
