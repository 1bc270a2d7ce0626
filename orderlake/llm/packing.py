"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence capacity.

Bin packing is planned once for the whole corpus from the histogram of chunk lengths. Each chunk is then assigned by
its rank among chunks of the same length, so each task only needs to process a range of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from orderlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from orderlake.llm.bin_packing import BinPattern, plan_bins
from orderlake.llm.corpus import materialize, sanitize_text
from orderlake.llm.tasks import Columns, map_slices
from orderlake.llm.tokenizing import encoder_for, broadcast_tokenizer
from orderlake.operators.cumulative import with_position
from orderlake.sources.literals import create_local_dataframe

SEQUENCE_TOKENS = 2048
_SLOT_SCHEMA = "size long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the chunks with ``assign_chunks_to_sequences``."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_path, end_id, capacity), capacity
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document),
    ``length`` and ``ids``. ``end_id`` is appended to each tokenized ``text``, so a null or empty document has
    length 1. When a document is split, the first chunk holds the remainder and the rest are full. Rows are
    processed independently, even if they share an id.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            lengths = np.diff(offsets)
            chunk_offsets = lengths_to_offsets((lengths + capacity - 1) // capacity)
            doc_idx = parent_indices(chunk_offsets)
            chunk_idx = local_indices(chunk_offsets)
            starts = np.maximum(
                chunk_idx * capacity - (-lengths % capacity)[doc_idx], 0
            )
            bounds = np.append(offsets[doc_idx] + starts, len(ids))
            yield batch["doc_id"].take(doc_idx), chunk_idx, starts, np.diff(
                bounds
            ), binary_array(ids, bounds)

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_slices(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` (the chunk's token offset in that sequence).

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Chunks of equal length are assigned in
    ``doc_id``, ``piece`` order. The packing plan is broadcast and has only a few rows per possible length.
    """
    sort_keys = ["doc_id", "piece", "number"]
    row_id = monotonically_increasing_id().alias("number")
    materialized = materialize(
        chunks.select("doc_id", "piece", "length", row_id, struct("*").alias("row")),
        "pieces",
    )
    patterns = plan_bins(
        dict(materialized.groupBy("length").count().collect()), capacity
    )
    slots = create_local_dataframe(
        chunks.sparkSession, _generate_slots(patterns), _SLOT_SCHEMA
    )

    ranked = with_position(
        materialized.select("length", *sort_keys), sort_keys, ["length"]
    )
    join_condition = expr(
        "length = size AND first_rank < position AND position <= end_rank"
    )
    assignments = (
        ranked.join(broadcast(slots), join_condition)
        .withColumn("turn", expr("position - first_rank - 1"))
        .selectExpr(
            "number",
            "first_sequence + turn DIV copies AS sequence_id",
            "first_offset + turn % copies * size AS offset",
        )
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized.join(assignments, "number")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens``, and the ``offsets`` and ``doc_ids`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )


def _generate_slots(patterns: Iterable[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row per pattern and chunk size, with its rank range and its first sequence and offset."""
    assigned_counts, sequence_id = Counter(), 0
    for contents, n_bins in patterns:
        offset = 0
        for size, copies in contents:
            yield size, assigned_counts[size], assigned_counts[
                size
            ] + n_bins * copies, copies, sequence_id, offset
            assigned_counts[size] += n_bins * copies
            offset += size * copies
        sequence_id += n_bins
