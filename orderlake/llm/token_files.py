"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

Each shard in the directory consists of three headerless, little-endian files:

- ``<name>.tokens``: the token ids of the shard's documents, as unsigned integers of ``token_bytes`` bytes;
- ``<name>.offsets``: unsigned 64-bit token offsets into that file, one per document plus a final end offset;
- ``<name>.documents``: the signed 64-bit ``doc_id`` of each document.

The Parquet table ``manifest`` lists the shards in corpus order. A document's global offset is its offset within the
shard plus the shard's ``base``. The manifest is written last, and unlisted files, such as orphans from failed or
retried tasks, are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from orderlake.llm.arrays import binary_array
from orderlake.llm.corpus import materialize, sanitize_text
from orderlake.llm.tasks import Columns, map_slices
from orderlake.llm.tokenizing import TOKEN_DTYPE, encoder_for, broadcast_tokenizer
from orderlake.operators.cumulative import running_totals
from orderlake.sources.files import resolve_uri, glob_paths

SHARD_TOKENS = 1 << 28
TOKENS_PER_READ = 1 << 20
OFFSET, DOC_ID = np.dtype("<u8"), np.dtype("<i8")
_FILE_EXTENSIONS = ("tokens", "offsets", "documents")

EncodedSlice = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write the token ids of each ``text``, followed by ``end_id``, in ``doc_id`` order and return the manifest.

    ``output_dir`` must be shared by all executors and must not already contain a manifest. A null text is encoded
    as just ``end_id``. Rows with a null ``doc_id`` sort first and are counted in the manifest as ``n_unnamed``; ties
    on ``doc_id`` are broken by a hash of the text. Shards roll over soon after reaching ``shard_tokens``, always at
    a document boundary.
    """
    spark = docs_df.sparkSession
    if glob_paths(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds a tokenized corpus.")
    uri = resolve_uri(spark, output_dir)
    definition = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(definition.value).get_vocab().values()
    )
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (
                batch["doc_id"],
                *encoder_for(definition.value).encode(batch["text"], end_id),
            )
            for batch in batches
        )
        for shard_index, first_slice in enumerate(encoded):
            name = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}"
            counts = _write_shard(
                uri, name, chain([first_slice], encoded), token_dtype, shard_tokens
            )
            yield [[value] for value in (name, *counts)]

    sort_cols = ["doc_id", "tie"]
    df = docs_df.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        xxhash64("text").alias("tie"),
    )
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    shards_df = map_slices(
        sorted_df,
        write_partition,
        "name string, n_documents long, n_unnamed long, n_tokens long",
    )
    totals_df = running_totals(
        materialize(shards_df, "shards"),
        ["name"],
        {"shards": lit(1), "tokens": "n_tokens"},
    )
    totals_df.select(
        (col("shards") - 1).cast("int").alias("shard"),
        *shards_df.columns,
        (col("tokens") - col("n_tokens")).alias("base"),
        lit(token_dtype.itemsize).alias("token_bytes"),
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    uri = resolve_uri(spark, input_dir)
    manifest_df = spark.read.parquet(f"{input_dir}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard)

    partitioned_df = manifest_df.repartitionById(max(manifest_df.count(), 1), "shard")
    return map_slices(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    uri: str,
    name: str,
    encoded: Iterable[EncodedSlice],
    token_dtype: np.dtype,
    shard_tokens: int,
) -> tuple[int, int, int]:
    """Write slices until the shard is full and return its document, null ``doc_id`` and token counts."""
    file_system, root = _resolve_file_system(uri)
    file_system.create_dir(root)
    n_documents = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(file_system.open_output_stream(f"{root}/{name}.{ext}"))
            for ext in _FILE_EXTENSIONS
        )
        offsets_file.write(np.zeros(1, OFFSET))
        for doc_ids, ids, offsets in encoded:
            tokens_file.write(ids.astype(token_dtype))
            offsets_file.write((n_tokens + offsets[1:]).astype(OFFSET))
            documents_file.write(doc_ids.fill_null(0).to_numpy().astype(DOC_ID))
            n_documents += len(doc_ids)
            n_null_ids += doc_ids.null_count
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                break
    return n_documents, n_null_ids, n_tokens


def _read_shard(uri: str, shard: dict) -> Iterator[Columns]:
    file_system, root = _resolve_file_system(uri)
    token_dtype = np.dtype(f"<u{shard['token_bytes']}")
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(
                file_system.open_input_file(f"{root}/{shard['name']}.{ext}")
            )
            for ext in _FILE_EXTENSIONS
        )
        offsets = np.frombuffer(offsets_file.read_buffer(), OFFSET).view("<i8")
        doc_ids = np.frombuffer(documents_file.read_buffer(), DOC_ID)
        start = 0
        while start < len(doc_ids):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + TOKENS_PER_READ, "right") - 1,
            )
            rel_offsets = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                tokens_file.read_buffer(rel_offsets[-1] * token_dtype.itemsize),
                token_dtype,
                rel_offsets[-1],
            )
            doc_id_col = pa.array(
                doc_ids[start:end], mask=np.arange(start, end) < shard["n_unnamed"]
            )
            yield doc_id_col, shard["base"] + offsets[start:end], np.diff(
                rel_offsets
            ), binary_array(ids.astype(TOKEN_DTYPE), rel_offsets)
            start = end


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and root path for ``uri``. Local files are memory-mapped; remote ones use range reads."""
    file_system, root = fs.FileSystem.from_uri(uri)
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system
    ), root
