"""Atomic commits for Parquet folders.

A folder's schema file is written last and serves as its commit marker. It also lets an empty or partitioned
folder be read back with its original column order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.buckets import BucketSpec, read_buckets, write_buckets
from orderlake.sources.files import (
    glob_paths,
    write_text_atomically,
    read_text,
    write_text,
)

COMMIT_MARKER_FILE = "_schema.json"
BUCKETS_FILE = "_buckets.json"
# IDs make up most of a table's size, and the default codec, Snappy, cannot compress them.
COMPRESSION = "zstd"


def write_and_commit(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> None:
    """Write ``df`` to a new folder and commit it. ``partition_by`` takes precedence over ``buckets``."""
    if buckets and not partition_by:
        write_buckets(df, folder, buckets, COMPRESSION)
        write_text(
            df.sparkSession, f"{folder}/{BUCKETS_FILE}", json.dumps(buckets._asdict())
        )
    else:
        df.write.parquet(
            folder, partitionBy=list(partition_by), compression=COMPRESSION
        )
    write_text_atomically(
        df.sparkSession, f"{folder}/{COMMIT_MARKER_FILE}", df.schema.json()
    )


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the committed folders that match a glob ``pattern``, in sorted order."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/{COMMIT_MARKER_FILE}")
    ]


def read_committed_folders(
    spark: SparkSession, folders: Sequence[str], base_path: str | None = None
) -> DataFrame:
    """Read committed folders that share a schema. Multiple partitioned folders require a common ``base_path``."""
    schema = _read_schema(spark, folders[-1])
    df = (
        spark.read.schema(schema)
        .option("basePath", base_path or folders[0])
        .parquet(*folders)
    )
    return df if df.columns == schema.names else df.select(*schema.names)


def read_version(spark: SparkSession, folder: str) -> DataFrame:
    """Read a single committed folder, preserving any bucketing."""
    if buckets := read_bucket_spec(spark, folder):
        return read_buckets(spark, folder, buckets, _read_schema(spark, folder))
    return read_committed_folders(spark, [folder])


def read_bucket_spec(spark: SparkSession, folder: str) -> BucketSpec | None:
    """Return a committed folder's bucket spec, or ``None`` if it is not bucketed."""
    path = f"{folder}/{BUCKETS_FILE}"
    return (
        BucketSpec(**json.loads(read_text(spark, path)))
        if glob_paths(spark, path)
        else None
    )


def _read_schema(spark: SparkSession, folder: str) -> StructType:
    return StructType.fromJson(
        json.loads(read_text(spark, f"{folder}/{COMMIT_MARKER_FILE}"))
    )
