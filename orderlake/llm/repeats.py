"""Exact substring deduplication across a corpus, using a depth-limited radix sort of its suffixes.

A window's most significant digit is the hash of its core (the bytes at its anchor). Spark partitions the windows
into buckets by that digit and skips singleton buckets, so most text is never sorted. The remaining buckets are
sorted bytewise within tasks (see ``suffix_sort``) to find groups of identical windows. Hashes are used only for
partitioning: every match is confirmed by comparing bytes.

A bucket too large for one task is salted and sorted in chunks. Each chunk forwards one copy of each distinct window
to the next pass, which splits the bucket using a longer core, until the core covers the whole window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from orderlake.llm.arrays import flat_bytes, find_true_runs
from orderlake.llm.corpus import (
    ROW_KEY,
    row_key,
    materialize,
    sanitize_text,
    deduplicate_by_row_key,
)
from orderlake.llm.suffix_sort import Runs, anchored_runs, group_windows
from orderlake.llm.tasks import (
    Columns,
    add_columns,
    map_slices,
    align_batches_to_groups,
)
from orderlake.operators.joins import lookup, union_by_name

WINDOW_BYTES = 400
BUCKET_PIECES = 20_000
FAN_OUT = 8
_SCAN_BYTES = 256 << 10
_SORT_BYTES = 8 << 20


class _Segment(NamedTuple):
    """The bytes of a run of windows and their start offsets in one text. ``lead`` is the anchor's offset in the run."""

    key_id: int
    key_hash: int
    digit: int
    starts: list[int]
    lead: int
    content: bytes


_SEGMENT_SCHEMA = "key_id long, key_hash long, digit long, starts array<int>, lead int, content binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``window_bytes`` bytes that also occurs at another position.

    All occurrences are removed, including those within one document, and matches never cross document boundaries.
    Duplicate rows lose their whole text, unless it is shorter than a window. Adds ``n_bytes``; ``removed`` (the
    merged byte spans) with ``n_spans`` and ``n_removed``; ``kept_bytes``; and ``kept_text``, which also drops any
    partially removed UTF-8 character. ``bucket_pieces`` bounds memory use and does not affect the result.
    """
    spans = find_repeated_spans(docs, window_bytes, bucket_pieces)
    joined = docs.select(*row_key(), struct("*").alias("row")).join(
        spans.hint("merge"), ROW_KEY, "left"
    )
    text = sanitize_text("row.text")
    has_repeats = col("spans").isNotNull()
    schema = f"removed {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    deduplicated = add_columns(
        joined,
        _remove_spans,
        schema,
        when(has_repeats, text).otherwise("").cast("binary"),
        col("spans"),
    )
    kept_bytes = when(has_repeats, col("kept_bytes")).otherwise(text.cast("binary"))
    new_columns = {
        "n_bytes": octet_length(text).cast("long"),
        "n_removed": (octet_length(text) - length(kept_bytes)).cast("long"),
        "n_spans": size("removed").cast("long"),
        "removed": col("removed"),
        "kept_bytes": kept_bytes,
        "kept_text": when(has_repeats, col("kept_text")).otherwise(text),
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return deduplicated.select(row.alias("row")).select("row.*")


def find_repeated_spans(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """Return the row key of each document with repeats and the byte ``spans`` covering them, which may overlap."""
    if window_bytes < 1 or bucket_pieces < 2:
        raise ValueError(
            "A window needs at least one byte, and a bucket room for two pieces."
        )
    core = max(window_bytes // 4, 1)
    texts = docs.select(*row_key(), sanitize_text().cast("binary").alias("text"))
    n_chunks = ceil(count("*") / bucket_pieces).cast("int").alias("chunks")
    candidates = deduplicate_by_row_key(texts).join(
        _find_shared_digits(texts, window_bytes, core, n_chunks).hint("merge"), ROW_KEY
    )
    build_segments = partial(_build_initial_segments, depth=window_bytes, core=core)
    segments = map_slices(
        candidates,
        build_segments,
        f"{_SEGMENT_SCHEMA}, is_copy boolean, chunks int",
        _SCAN_BYTES,
    )

    span_dfs, stride = [], window_bytes - core + 1
    while True:
        stride = -(-stride // FAN_OUT)
        pass_result = materialize(
            _sort_buckets(segments, window_bytes, stride), "repeats"
        )
        span_dfs.append(
            pass_result.filter("content IS NULL").select(
                *ROW_KEY, explode("spans").alias("span")
            )
        )
        pending = pass_result.filter("content IS NOT NULL").select(
            *_Segment._fields, lit(False).alias("is_copy")
        )
        if pending.isEmpty():
            return (
                union_by_name(span_dfs)
                .groupBy(*ROW_KEY)
                .agg(collect_set("span").alias("spans"))
            )
        buckets = pending.groupBy("digit").agg(n_chunks, count("*").alias("members"))
        segments = lookup(
            pending, buckets.filter("members > 1").drop("members"), "digit", "inner"
        )


def _find_shared_digits(
    texts: DataFrame, depth: int, core: int, n_chunks: Column
) -> DataFrame:
    """Return each row key's digits that occur more than once in the corpus. This first pass shuffles no text."""

    def extract_digits(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in parts:
            if rows := [
                (*segment[:3], len(segment.starts))
                for _, segment in _extract_segments(batch, depth, core)
            ]:
                yield list(zip(*rows))

    digits = materialize(
        map_slices(
            texts,
            extract_digits,
            "key_id long, key_hash long, digit long, n int",
            _SCAN_BYTES,
        ),
        "digits",
    )
    shared_digits = (
        digits.groupBy("digit")
        .agg(F.sum("n").alias("total"), n_chunks)
        .filter("total > 1")
        .drop("total")
    )
    by_row_key = lookup(digits, shared_digits, "digit", "inner").groupBy(*ROW_KEY)
    buckets = collect_set(struct("digit", "chunks")).alias("buckets")
    return materialize(
        by_row_key.agg(buckets, count("*").alias("n_pieces")), "shared-digits"
    )


def _sort_buckets(segments: DataFrame, depth: int, next_stride: int) -> DataFrame:
    """Run one sort pass. Each output row holds a text's repeated ``spans`` or the ``content`` of a next-pass segment."""
    salt = pmod(xxhash64(*ROW_KEY, "starts"), "chunks")
    partitioned = (
        segments.withColumn("bucket", xxhash64("digit", salt))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )

    def sort_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_to_groups(parts, "bucket"):
            if rows := list(_sort_segments(batch, depth, next_stride)):
                yield list(zip(*rows))

    return map_slices(
        partitioned,
        sort_partition,
        f"{_SEGMENT_SCHEMA}, spans {_SPANS_TYPE}",
        _SORT_BYTES,
    )


def _extract_segments(
    texts: pa.RecordBatch, depth: int, core: int
) -> Iterator[tuple[int, _Segment]]:
    """Yield (row index, segment) pairs. Identical runs in a text share one segment to keep periodic text compact."""
    data, offsets = flat_bytes(texts["text"])
    runs = anchored_runs(data, offsets, depth, core)
    rows = np.searchsorted(offsets, runs.start, "right") - 1
    buffer = data.tobytes()
    starts_by_segment = defaultdict(list)
    for row, base, start, n_windows, anchor in zip(
        *map(memoryview, (rows, offsets[rows], *runs))
    ):
        starts_by_segment[
            row, anchor - start, buffer[start : start + n_windows + depth - 1]
        ].append(start - base)
    keys = list(zip(*(texts[name].to_pylist() for name in ROW_KEY)))
    for (row, lead, content), starts in starts_by_segment.items():
        yield row, _Segment(
            *keys[row],
            _hash_digit(content[lead : lead + core], 0),
            starts,
            lead,
            content,
        )


def _build_initial_segments(
    parts: Iterator[pa.RecordBatch], depth: int, core: int
) -> Iterator[Columns]:
    for batch in parts:
        chunk_counts = [
            {bucket["digit"]: bucket["chunks"] for bucket in buckets}
            for buckets in batch["buckets"].to_pylist()
        ]
        candidates = [
            (row, segment)
            for row, segment in _extract_segments(batch, depth, core)
            if segment.digit in chunk_counts[row]
        ]
        # The first pass counted segments across all rows with this key, so a higher count means the row is duplicated.
        count_by_key, count_by_row = batch["n_pieces"].to_pylist(), Counter(
            row for row, _ in candidates
        )
        rows = [
            (
                *segment,
                len(segment.starts) > 1 or count_by_key[row] > count_by_row[row],
                chunk_counts[row][segment.digit],
            )
            for row, segment in candidates
        ]
        yield list(zip(*rows))


def _sort_segments(
    batch: pa.RecordBatch, depth: int, next_stride: int
) -> Iterator[tuple]:
    data, offsets = flat_bytes(batch["content"])
    runs = Runs(
        offsets[:-1],
        np.diff(offsets) - depth + 1,
        offsets[:-1] + batch["lead"].to_numpy(),
    )
    is_repeated, is_first_occurrence = group_windows(
        data, runs, batch["bucket"].to_numpy(), depth
    )

    spans_by_key = defaultdict(list)
    segments = map(_Segment, *(batch[name].to_pylist() for name in _Segment._fields))
    is_duplicate = batch["is_copy"].to_pylist()
    chunk_counts = batch["chunks"].to_pylist()
    n_repeated = np.add.reduceat(is_repeated, runs.start).tolist()
    for row, (segment, base, n_windows) in enumerate(
        zip(segments, runs.start.tolist(), runs.windows.tolist())
    ):
        if is_duplicate[row] or n_repeated[row]:
            all_repeated = is_duplicate[row] or n_repeated[row] == n_windows
            for first, end in (
                [(0, n_windows)]
                if all_repeated
                else zip(*find_true_runs(is_repeated[base : base + n_windows]))
            ):
                spans_by_key[segment[:2]] += _merge_spans(
                    (start + first, start + end + depth - 1) for start in segment.starts
                )
        if chunk_counts[row] > 1:
            for first, end in zip(
                *find_true_runs(is_first_occurrence[base : base + n_windows])
            ):
                yield from (
                    (*subsegment, None)
                    for subsegment in _split_segment(
                        segment, int(first), int(end), depth, next_stride
                    )
                )
    for key, spans in spans_by_key.items():
        yield *key, None, None, None, None, _merge_spans(sorted(spans))


def _split_segment(
    segment: _Segment, first: int, end: int, depth: int, stride: int
) -> Iterator[_Segment]:
    """Split a segment's windows ``[first, end)`` wherever the anchor offset crosses a multiple of ``stride``.

    The new core is the byte range shared by all windows between two consecutive multiples.
    """
    while first < end:
        anchor_offset = (segment.lead - first) // stride * stride
        core_start = segment.lead - anchor_offset
        stop = min(end, core_start + 1)
        yield segment._replace(
            digit=_hash_digit(
                segment.content[core_start : core_start + depth - stride + 1],
                anchor_offset,
            ),
            starts=[segment.starts[0] + first],
            lead=segment.lead - first,
            content=segment.content[first : stop + depth - 1],
        )
        first = stop


def _hash_digit(core: bytes, anchor_offset: int) -> int:
    return xxh3_64_intdigest(core, anchor_offset) >> 1


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    rows = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        removed = _merge_spans(
            sorted((span["start"], span["end"]) for span in text_spans or ())
        )
        bounds = [0, *(offset for span in removed for offset in span), len(text)]
        kept_parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        rows.append(
            (
                removed,
                b"".join(kept_parts),
                "".join(part.decode(errors="ignore") for part in kept_parts),
            )
        )
    return list(zip(*rows))
