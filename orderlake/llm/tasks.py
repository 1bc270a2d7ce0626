"""Run vectorized code in Spark tasks, slicing Arrow batches to bound worker memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.arrays import flat_bytes
from orderlake.session import new_scratch_dir
from orderlake.sources.files import write_bytes

Columns = Sequence[pa.Array | np.ndarray | Sequence]

BATCH_BYTES = 8 << 20
SLICE_BYTES = 2 << 20
ROW_BYTES = 256
ARCHIVE = "orderlake-code.zip"
_BYTE_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def add_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns defined in ``ddl``, computed row-wise by ``func`` from one Arrow array per input column.

    Only ``input_cols`` are serialized to Python. Existing columns with the same name as a new column are replaced.
    """
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield record_batch(func(*batch.columns), arrow_schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    passthrough_cols = [
        col(_quote_identifier(name))
        for name in df.columns
        if name.lower() not in schema.names
    ]
    # Expand the struct with a generator so that Spark does not re-evaluate the UDF for a downstream filter.
    return df.select(
        *passthrough_cols, inline(array(compute_columns(struct(*input_cols))))
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the sliced batches of each partition. It must yield columns in the order of ``ddl``."""
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches, slice_bytes)):
            yield record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    for batch in batches:
        byte_offsets = ROW_BYTES * np.arange(len(batch) + 1)
        byte_offsets += sum(
            flat_bytes(column)[1]
            for column in batch.columns
            if column.type in _BYTE_TYPES
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes and ship this package to the executors once, via shared scratch storage."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if package_dir.is_dir() and not any(
        path.endswith(ARCHIVE) for path in sc.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = f"{new_scratch_dir(spark, 'code')}/{ARCHIVE}"
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
