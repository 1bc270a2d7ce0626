import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from orderlake.llm import queries
from orderlake.llm.neighbours import (
    SearchSettings,
    VectorIndex,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from orderlake.llm.projection_forest import Forest
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import assert_same_rows, collect_sorted_rows


def create_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_neighbours(matrix, query_stride):
    for query_id in range(0, len(matrix), query_stride):
        similarities = (unit(matrix) * unit(matrix)[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable").tolist()
            if vec_id != query_id
        ][:5]
        yield from (
            (query_id, rank, vec_id, float(similarities[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        )


def test_search_starts_with_query_leaves_and_visits_all_leaves():
    vectors = unit(np.random.default_rng(1).standard_normal((512, 8), np.float32))
    forest = Forest.grow(vectors, trees=3, depth=4, seed=1)
    visited = list(forest.nearest_leaves(vectors[0]))
    assert visited[:3] == forest.leaves_of(vectors[:1])[0].tolist() and sorted(
        visited
    ) == list(range(48))
    assert np.bincount(forest.leaves_of(vectors).ravel()).tolist() == [32] * 48


def test_clustered_vectors_need_few_leaves():
    rng = np.random.default_rng(1)
    vectors = unit(
        np.repeat(rng.standard_normal((200, 32)), 20, axis=0)
        + 0.2 * rng.standard_normal((4000, 32))
    )
    neighbour_ids = np.argsort(-vectors[::20] @ vectors.T, axis=1)[:, 1:6]
    assert (
        Forest.grow(vectors, trees=8, depth=6, seed=1).leaves_needed(
            vectors[::20], vectors[neighbour_ids], 0.97
        )
        <= 8
    )


def test_search_handles_many_duplicate_vectors_with_small_blocks(spark, many_tasks):
    matrix = np.random.default_rng(2).standard_normal((600, 6))
    matrix[::3] = matrix[0]
    vectors_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    exact_df = exact_neighbours(vectors_df, queries_df)
    assert_same_rows(
        collect_sorted_rows(exact_df), list(brute_force_neighbours(matrix, 10))
    )
    approximate_df = nearest_neighbours(
        vectors_df,
        queries_df,
        settings=SearchSettings(trees=2, leaf_rows=40, block_rows=16),
    )
    assert recall(approximate_df, exact_df) >= 0.9


def test_query_in_singleton_leaf_returns_five_neighbours(spark):
    collinear_rows = [(vec_id, [float(vec_id), 0.0]) for vec_id in range(1, 200)]
    vectors_df = create_embeddings_df(
        spark,
        [*collinear_rows, (200, [0.0, 1.0]), (201, [0.0, -1.0]), (202, [-1.0, 0.0])],
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id >= 200"),
        settings=SearchSettings(leaf_rows=8),
    )
    assert collect_sorted_rows(neighbours_df.groupBy("query_id").count()) == [
        (200, 5),
        (201, 5),
        (202, 5),
    ]


def test_reloaded_index_returns_same_results_for_new_queries(spark, tmp_path):
    matrix = np.random.default_rng(3).standard_normal((300, 4))
    index = VectorIndex.build(
        create_embeddings_df(spark, enumerate(matrix.tolist())),
        2,
        SearchSettings(leaf_rows=16),
    )
    index.save(str(tmp_path))
    queries_df = create_embeddings_df(
        spark, [(1000, matrix[7].tolist()), (1001, [*matrix[9].tolist(), 0.01])]
    )
    actual = collect_sorted_rows(
        VectorIndex.load(spark, str(tmp_path)).search(queries_df)
    )
    assert actual == collect_sorted_rows(index.search(queries_df))
    assert [row[:3] for row in actual[::2]] == [(1000, 1, 7), (1001, 1, 9)]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (4, [1e300]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)]
    ).withColumns({"leaf": lit(1), "rank": lit(1)})
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            create_embeddings_df(spark, rows), create_embeddings_df(spark, rows)
        ).collect()
        == []
    )


def test_recall_and_scores_on_the_sample(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(matrix, 50)
    }
    assert (
        len(actual) == len(exact_pairs)
        and np.mean(
            [(query_id, vec_id) in exact_pairs for query_id, _, vec_id, _ in actual]
        )
        >= 0.9
    )
    similarities = [
        unit(matrix)[query_id] @ unit(matrix)[vec_id]
        for query_id, _, vec_id, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(similarities, abs=1e-14)
