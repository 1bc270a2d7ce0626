import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlake.llm import queries
from orderlake.llm.arrays import lengths_to_offsets, find_true_runs
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.suffix_sort import anchored_runs, group_windows, radix_sort
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_documents_df,
    generate_text,
    collect_records,
)
from tests.support.frames import collect_sorted_rows

small_alphabet_strings = st.lists(
    st.text("\0ab", max_size=40).map(str.encode), min_size=1, max_size=8
)


def concat_with_offsets(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        np.array([len(string) for string in strings])
    )


def brute_force_remove_repeats(texts, window_size):
    """Yield the byte count, removed byte count, removed span count and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[pos : pos + window_size]
        for content in contents
        for pos in range(len(content) - window_size + 1)
    )
    for content in contents:
        removed_mask = np.zeros(len(content), bool)
        for pos in range(len(content) - window_size + 1):
            if window_counts[content[pos : pos + window_size]] > 1:
                removed_mask[pos : pos + window_size] = True
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield len(content), int(removed_mask.sum()), len(
            find_true_runs(removed_mask)[0]
        ), kept_bytes


def assert_matches_brute_force(spark, texts, window_size, doc_ids=None, **options):
    doc_ids = doc_ids or list(range(len(texts)))
    docs_df = create_documents_df(spark, texts, doc_ids).withColumns(
        {name: lit("own") for name in ("spans", "row", "n_bytes")}
    )
    deduplicated_df = remove_repeats(docs_df, window_size, **options)
    actual = collect_sorted_rows(
        deduplicated_df,
        "doc_id",
        "spans",
        "row",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_bytes",
    )
    expected = [
        (doc_id, "own", "own", *row)
        for doc_id, row in zip(doc_ids, brute_force_remove_repeats(texts, window_size))
    ]
    assert Counter(actual) == Counter(expected)


@settings(max_examples=300)
@given(small_alphabet_strings)
def test_radix_sort_returns_sort_order_and_common_prefix_lengths(strings):
    data, offsets = concat_with_offsets(strings)
    order, prefix_lengths = radix_sort(
        data, offsets[:-1], np.diff(offsets), np.zeros(len(strings))
    )
    sorted_strings = sorted(strings)
    assert [strings[index] for index in order] == sorted_strings
    assert prefix_lengths.tolist() == [
        -1,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(sorted_strings, sorted_strings[1:])
        ),
    ]


@settings(max_examples=300)
@given(small_alphabet_strings, st.integers(1, 12))
def test_group_windows_flags_exactly_the_repeated_windows(strings, window_size):
    data, offsets = concat_with_offsets(strings)
    starts = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window_size + 1)
    ]
    windows = {pos: data[pos : pos + window_size].tobytes() for pos in starts}
    runs = anchored_runs(data, offsets, window_size, max(window_size // 4, 1))
    assert [
        start + offset
        for start, n in zip(runs.start, runs.windows)
        for offset in range(n)
    ] == list(windows)
    if windows:
        is_repeated, is_representative = group_windows(
            data, runs, np.zeros(len(runs.start)), window_size
        )
        window_counts = Counter(windows.values())
        assert np.flatnonzero(is_repeated).tolist() == [
            pos for pos, window in windows.items() if window_counts[window] > 1
        ]
        assert sorted(
            windows[pos] for pos in np.flatnonzero(is_representative)
        ) == sorted(window_counts)


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, many_tasks
):
    passage = generate_text("passage", 90)
    base_text = generate_text("base", 400)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 80)} {passage} {generate_text(2, 80)}",
        passage + generate_text(3, 30),
        "<" + passage[:399] + ">",
        base_text,
        replace_words(base_text, 100),
        long_text + long_text[1000:1400],
        "The " * 500,
        *[generate_text("same row", 100)] * 2,
        *["short row"] * 2,
    ]
    assert_matches_brute_force(
        spark, texts, 400, [None, None, *range(len(texts) - 6), 7, 7, None, None]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(spark, ["0123", "4567", "01234567"], 8)


def test_oversized_buckets_do_not_change_result(spark):
    rng = random.Random(1)
    passage = generate_text("passage", 7)
    padding = ["".join(rng.choices("abc", k=30)) for _ in range(120)]
    texts = [
        left + passage[: rng.randint(20, 50)] + right
        for left, right in zip(padding[::2], padding[1::2])
    ]
    assert_matches_brute_force(
        spark, [*texts, *[generate_text("copy", 20)] * 40], 40, bucket_pieces=6
    )


def test_removing_part_of_multibyte_character_leaves_valid_text(spark):
    first_row, _ = collect_records(
        remove_repeats(
            create_documents_df(spark, ["a: 0123456789é!", "b- 0123456789è?"]), 8
        )
    )
    assert first_row["removed"] == [{"start": 2, "end": 14}]
    assert (first_row["kept_bytes"], first_row["kept_text"]) == (b"a:\xa9!", "a:!")


def test_handles_empty_table_and_rejects_invalid_window_size(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(create_documents_df(spark, []), 0)


def test_sample_digests_match_brute_force(spark, sample_folder, sample_texts):
    expected = [
        (doc_id, *counts, hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in enumerate(
            brute_force_remove_repeats(sample_texts, 400)
        )
    ]
    assert (
        collect_sorted_rows(queries.repeat_removal_digests(spark, sample_folder))
        == expected
    )
