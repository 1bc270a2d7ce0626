import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlake.llm import queries
from orderlake.llm.bin_packing import best_fit, plan_bins, reduce_by_dominance
from orderlake.llm.packing import assemble_sequences, pack_documents
from orderlake.llm.tokenizing import TOKEN_DTYPE, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_records,
)

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 24
small_size_lists = st.lists(st.integers(1, CAPACITY), max_size=9)


def count_sizes(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


def brute_force_min_bins(sizes, free_capacities=()):
    """Return the minimum number of bins by trying every bin for every item."""
    if not sizes:
        return len(free_capacities)
    size, remaining_sizes = sizes[-1], sizes[:-1]
    candidates = {
        (*free_capacities[:i], free - size, *free_capacities[i + 1 :])
        for i, free in enumerate(free_capacities)
        if free >= size
    }
    return min(
        brute_force_min_bins(remaining_sizes, candidate)
        for candidate in [*candidates, (*free_capacities, CAPACITY - size)]
    )


def build_expected_pieces(doc_id, token_ids, capacity):
    bounds = [
        0,
        *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
    ]
    return [
        (
            doc_id,
            piece,
            start,
            end - start,
            np.array(token_ids[start:end], TOKEN_DTYPE).tobytes(),
        )
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


def filled_sequences(rows, capacity):
    """Return the token count per sequence, asserting that pieces are contiguous and fit within ``capacity``."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["length"]
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return token_counts


@settings(max_examples=400)
@given(small_size_lists)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(count_sizes(sizes))
    remaining_sizes = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sum(pattern.bins for pattern in fixed_patterns) + brute_force_min_bins(
        remaining_sizes
    ) == brute_force_min_bins(sorted(sizes))


def test_dominance_reduction_packs_exact_pairs_and_dominant_triples():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        count_sizes([20, 4] * 1000 + [10, 7, 6])
    )
    assert (
        fixed_patterns == [(((20, 1), (4, 1)), 1000), (((10, 1), (7, 1), (6, 1)), 1)]
        and not remaining_counts.any()
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    packed_bins = [
        contents
        for contents, n_bins in best_fit(count_sizes(sizes))
        for _ in range(n_bins)
    ]
    assert sorted(
        sum(size * count for size, count in contents) for contents in packed_bins
    ) == sorted(loads)


def test_plan_for_trillion_pieces_has_few_patterns_and_high_utilization():
    histogram = {size: 10**13 // (size + 100) ** 2 for size in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for contents, n_bins in patterns:
        for size, count in contents:
            packed_counts[size] += count * n_bins
    assert packed_counts == histogram and len(patterns) < 4 * 2048
    assert 2048 * sum(n_bins for _, n_bins in patterns) < 1.001 * sum(
        size * n for size, n in histogram.items()
    )


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError):
        plan_bins({25: 1}, CAPACITY)


def test_packs_every_token_of_edge_case_rows_exactly_once(
    spark, library_ids, many_tasks
):
    texts = [
        *EDGE_CASE_TEXTS,
        " one" * 31,
        " one" * 63,
        generate_text(1, 2000),
        "same",
        "same",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    docs_df = create_documents_df(spark, texts, doc_ids).withColumns(
        {"offset": lit(-1), "length": lit(-1)}
    )
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(VOCABULARY), end_id=0, capacity=32
    )
    rows = collect_records(packed_df, "sequence_id", "offset")
    encoded_texts = library_ids(VOCABULARY, texts)
    expected = [
        piece
        for doc_id, token_ids in zip(doc_ids, encoded_texts)
        for piece in build_expected_pieces(doc_id, token_ids + [0], 32)
    ]
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(expected)

    sequences = collect_records(assemble_sequences(packed_df), "sequence_id")
    assert {
        row["sequence_id"]: row["n_tokens"] for row in sequences
    } == filled_sequences(rows, 32)
    assert b"".join(row["ids"] for row in sequences) == b"".join(
        row["ids"] for row in rows
    )


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(VOCABULARY), end_id=0
        ).collect()
        == []
    )


def test_sample_packs_within_one_sequence_of_lower_bound(
    spark, sample_folder, sample_texts, library_ids
):
    rows = collect_records(
        queries.packed_piece_digests(spark, sample_folder), "doc_id", "piece"
    )
    encoded_texts = library_ids(VOCABULARY, sample_texts)
    expected = [
        piece
        for doc_id, token_ids in enumerate(encoded_texts)
        for piece in build_expected_pieces(doc_id, token_ids + [0], 2048)
    ]
    assert [tuple(row.values())[:5] for row in rows] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    token_counts = filled_sequences(rows, 2048)
    assert len(token_counts) <= -(-sum(token_counts.values()) // 2048) + 1
