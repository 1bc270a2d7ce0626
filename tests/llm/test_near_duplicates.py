import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlake.llm import near_duplicates, queries
from orderlake.llm.components import connected_components
from orderlake.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from orderlake.llm.prob_minhash import Shingles, probability_jaccard, compute_signatures
from orderlake.sources.literals import create_local_dataframe
from tests.llm.support import replace_words, create_documents_df, generate_text
from tests.support.frames import collect_sorted_rows


def count_shingles(text, width=5):
    words = (text or "").encode().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def compute_probability_jaccard(x, y):
    if (
        2 * sum(x[shingle] for shingle in x.keys() & y.keys()) < x.total()
        and len(x) > 30
    ):
        return 0.0
    a, b = np.array([(x[shingle], y[shingle]) for shingle in x | y], float).T
    is_shared = a * b > 0
    return (
        1 / np.maximum(a / a[is_shared, None], b / b[is_shared, None]).sum(axis=1)
    ).sum()


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts):
    counts = [count_shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if compute_probability_jaccard(counts[a], counts[b]) > 0.8 - 1e-9
    ]
    labels = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, label, Counter(labels.values())[label])
        for doc_id, label in labels.items()
    ]


@settings(max_examples=200)
@given(st.lists(st.text("ab ", max_size=40), min_size=2, max_size=2))
def test_probability_jaccard_matches_reference_implementation(texts):
    shingles = Shingles.of(pa.array(texts), 2)
    expected = compute_probability_jaccard(*(count_shingles(text, 2) for text in texts))
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)


@pytest.mark.parametrize(
    "texts",
    [
        (generate_text(1, 500), replace_words(generate_text(1, 500), 40)),
        ("a b " * 30 + generate_text(2, 40), "a b " * 5 + generate_text(2, 40)),
    ],
)
def test_signature_match_rate_approximates_similarity(texts):
    shingles = Shingles.of(pa.array(texts), 5)
    left, right = compute_signatures(shingles, 8192)
    assert (left == right).mean() == pytest.approx(
        probability_jaccard(shingles[0], shingles[1]), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", generate_text(1, 9), generate_text(2, 3000)]
    batch_signatures = compute_signatures(Shingles.of(pa.array(texts), 5), 160)
    assert batch_signatures.tolist() == [
        compute_signatures(Shingles.of(pa.array([text]), 5), 160)[0].tolist()
        for text in texts
    ]


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 500) for leaf in range(100, 400)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    nodes = {node for edge in edges for node in edge}
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node long, parent long"),
        len(nodes),
        nodes_per_home=80,
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, label)
        for node, label in find_connected_components(nodes, edges).items()
        if node != label
    )


def test_clusters_match_brute_force_with_skewed_buckets(spark, many_tasks):
    base_text = generate_text("base", 200)
    shared_prefix = generate_text("passage", 100)
    edit_chain = [generate_text("chain", 300)]
    for step in range(8):
        edit_chain.append(replace_words(edit_chain[-1], 60, 7 * step))
    exactly_at_threshold = [
        " ".join(generate_text("edge", 14).split()[:n]) for n in (14, 12, 10)
    ]
    texts = [
        *(
            replace_words(base_text, interval, seed)
            for interval in (40, 70, 200)
            for seed in range(15)
        ),
        *(f"{shared_prefix} {generate_text(n, n)}" for n in range(4, 60, 2)),
        *[generate_text("copy", 60)] * 50,
        *edit_chain,
        *exactly_at_threshold,
        *(generate_text(seed, 80) for seed in range(100, 110)),
    ]
    clusters_df = near_duplicate_groups(
        create_documents_df(spark, texts), SimilaritySettings(block_shingles=2000)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts)


def test_skips_pairwise_comparison_of_overlapping_clusters_below_threshold(spark):
    originals = [
        f"{generate_text('template', 340)} {generate_text(suffix_seed, 60)}"
        for suffix_seed in ("one", "other")
    ]
    texts = [f"{original} {i}" for original in originals for i in range(30)]
    with patch.object(
        near_duplicates, "_remaining_links", wraps=near_duplicates._remaining_links
    ) as remaining_links_spy:
        clusters_df = near_duplicate_groups(create_documents_df(spark, texts))
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, doc_id // 30 * 30, 30) for doc_id in range(60)
    ]
    assert remaining_links_spy.call_args.args[0].isEmpty()


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    long_text = generate_text("long", 100_000)
    other_text = generate_text("other", 50)
    rows = [
        (5, long_text),
        (None, long_text),
        (3, replace_words(long_text, 500)),
        (7, other_text),
        (7, other_text),
        (7, "two words"),
    ]
    rows += [(9, None), (8, ""), (10, " "), (None, "alone")]
    docs_df = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = docs_df.withColumns({name: lit(1) for name in ("node", "row", "key_id")})
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        rows[i] for i in (2, 3, 5, 7, 9)
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, sample_folder, sample_texts):
    expected = [
        (doc_id, cluster_id)
        for doc_id, cluster_id, _ in brute_force_clusters(sample_texts)
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, sample_folder))
        == expected
    )
