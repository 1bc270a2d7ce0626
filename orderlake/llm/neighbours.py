"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The forest's hyperplanes are fitted on a bounded sample. Each vector is then indexed by its leaf in every tree, and
each query selects leaves to probe. Spark groups vectors and queries by leaf, where candidates are ranked exactly.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
)

from orderlake.llm.arrays import list_array
from orderlake.llm.corpus import bounded_sample, materialize
from orderlake.llm.projection_forest import Forest
from orderlake.llm.tasks import Columns, add_columns
from orderlake.operators.joins import union_by_name
from orderlake.sources.literals import create_local_dataframe

_LEAVES_SCHEMA = "leaves array<int>"
_QUERY_BATCH_SIZE = 128
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for building and searching a vector index.

    ``sample_rows`` caps the sample used to fit the hyperplanes, and therefore the size of the broadcast forest. Tree
    depth targets about ``leaf_rows`` rows per leaf, provided each leaf keeps a few sample rows. A search probes as
    many leaves as ``trial_queries`` sample rows need to reach the target ``recall`` within the sample: few for
    clustered data, many for uniform data. A task ranks at most about ``block_rows`` candidates against as many
    queries, regardless of leaf size.
    """

    trees: int = 8
    leaf_rows: int = 256
    sample_rows: int = 32_768
    trial_queries: int = 256
    recall: float = 0.97
    block_rows: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """A reusable ``k``-nearest-neighbour index. ``rows`` holds the materialized vectors and their leaf in each tree.

    ``sampled`` is the number of sample rows in each leaf, which is a lower bound on the leaf's size.
    """

    rows: DataFrame
    forest: Forest
    sampled: np.ndarray
    n_visits: int
    k: int

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int = 5, settings: SearchSettings = SearchSettings()
    ) -> VectorIndex:
        candidates_df = materialize(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors), k), "vectors"
        )
        forest, leaf_sample_counts, n_visits = _fit_forest(candidates_df, k, settings)
        broadcast_forest = vectors.sparkSession.sparkContext.broadcast(forest)

        def assign_leaves(embeddings: pa.Array) -> Columns:
            leaves = broadcast_forest.value.leaves_of(
                _to_unit_vectors(embeddings, broadcast_forest.value.dimension)
            )
            return [
                list_array(leaves.ravel(), leaves.shape[1] * np.arange(len(leaves) + 1))
            ]

        indexed_df = materialize(
            add_columns(candidates_df, assign_leaves, _LEAVES_SCHEMA, col("embedding")),
            "index",
        )
        return cls(indexed_df, forest, leaf_sample_counts, n_visits, k)

    def search(
        self, queries: DataFrame, block_rows: int = SearchSettings.block_rows
    ) -> DataFrame:
        """See ``nearest_neighbours``. A query in a sparse region probes more leaves until it has ``k`` candidates."""
        broadcast_state = queries.sparkSession.sparkContext.broadcast(
            (self.forest, self.sampled)
        )
        n_visits = self.n_visits
        k = self.k
        dimension = self.forest.dimension

        def select_probe_leaves(embeddings: pa.Array) -> Columns:
            forest, leaf_sample_counts = broadcast_state.value
            return [
                [
                    forest.search(query, n_visits, leaf_sample_counts, k + 1)
                    for query in _to_unit_vectors(embeddings, dimension)
                ]
            ]

        probes_df = materialize(
            add_columns(
                _filter_valid_vectors(queries),
                select_probe_leaves,
                _LEAVES_SCHEMA,
                col("embedding"),
            ),
            "probes",
        )
        tiles = _build_tiles(self.rows, probes_df, block_rows).groupBy(
            "leaf", "row_block", "query_block"
        )
        scored_df = tiles.applyInArrow(
            lambda tile: _rerank(tile, dimension, k),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        deduplicated_df = scored_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return deduplicated_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def save(self, path: str) -> None:
        """Write the index to a new directory. The forest is written last, so a partial index cannot be loaded."""
        self.rows.write.parquet(f"{path}/rows")
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self.forest), sampled=self.sampled)
        row = buffer.getvalue(), self.n_visits, self.k
        metadata_df = create_local_dataframe(
            self.rows.sparkSession, [row], "arrays binary, n_visits int, k int"
        )
        metadata_df.write.parquet(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        metadata = spark.read.parquet(f"{path}/forest").first()
        with np.load(io.BytesIO(metadata.arrays)) as arrays:
            forest = Forest(arrays["normals"], arrays["thresholds"])
            leaf_sample_counts = arrays["sampled"]
        return cls(
            spark.read.parquet(f"{path}/rows"),
            forest,
            leaf_sample_counts,
            metadata.n_visits,
            metadata.k,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``. The score is the exact cosine similarity in double precision.
    Ranks start at 1 and ties go to the smaller id. A query never matches its own id. Rows are ignored if the id is
    null, or if the vector is null, zero or has a null or non-finite component. Short vectors are zero-padded. Rows
    with the same id count as one query or candidate, using their best score.
    """
    return VectorIndex.build(vectors, k, settings).search(queries, settings.block_rows)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Compute brute-force ground truth for a subset of queries, using a single leaf split into blocks."""
    return nearest_neighbours(
        vectors, queries, k, SearchSettings(trees=1, sample_rows=1)
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of the exact neighbours that the search found, or 1 if there are no exact neighbours."""
    missed_df = exact_df.join(approximate_df, ["query_id", "vec_id"], "left_anti")
    return 1 - missed_df.count() / max(exact_df.count(), 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, since no other duplicate can appear in a result."""
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("turn", id_rank)
        .filter(col("turn") <= k + 1)
        .drop("turn")
        .distinct()
    )


def _fit_forest(
    candidates_df: DataFrame, k: int, settings: SearchSettings
) -> tuple[Forest, np.ndarray, int]:
    """Fit the forest and return it with the sample count per leaf and the number of leaves to probe per query."""
    n_rows, dimension = candidates_df.agg(count("*"), F.max(size("embedding"))).first()
    sample_df = bounded_sample(candidates_df, settings.sample_rows)
    sample = _to_unit_vectors(
        sample_df.toArrow()["embedding"].combine_chunks(), dimension or 1
    )
    depth = max(min(n_rows // settings.leaf_rows, len(sample) // 4), 1).bit_length() - 1
    forest = Forest.grow(sample, settings.trees if depth else 1, depth, settings.seed)
    leaf_sample_counts = np.bincount(
        forest.leaves_of(sample).ravel(), minlength=forest.thresholds.size
    )
    trial_queries = sample[: settings.trial_queries]
    true_neighbours = [
        sample[np.argsort(-(sample @ query))[1 : k + 1]] for query in trial_queries
    ]
    return (
        forest,
        leaf_sample_counts,
        forest.leaves_needed(trial_queries, true_neighbours, settings.recall),
    )


def _build_tiles(
    indexed_df: DataFrame, probes_df: DataFrame, block_rows: int
) -> DataFrame:
    """Split each leaf's candidates and queries into blocks, and pair every candidate block with every query block."""
    combined_df = union_by_name(
        [
            indexed_df.withColumn("asks", lit(False)),
            probes_df.withColumn("asks", lit(True)),
        ]
    )
    members_df = combined_df.select(
        "vec_id", "embedding", "asks", explode("leaves").alias("leaf")
    )
    block_counts_df = members_df.groupBy("leaf").agg(
        ceil(count_if(~col("asks")) / block_rows).alias("row_blocks"),
        ceil(count_if("asks") / block_rows).alias("query_blocks"),
    )
    return (
        members_df.join(
            broadcast(block_counts_df.filter("row_blocks > 0 AND query_blocks > 0")),
            "leaf",
        )
        .withColumn(
            "own",
            expr(
                "pmod(xxhash64(vec_id, embedding), if(asks, query_blocks, row_blocks))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, if(asks, row_blocks, query_blocks) - 1))"),
        )
        .selectExpr(
            *members_df.columns,
            "if(asks, other, own) AS row_block",
            "if(asks, own, other) AS query_block",
        )
    )


def _rerank(tile: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query in a tile.

    A matrix product selects a shortlist. Its rounding depends on the tile, so final scores are recomputed per pair.
    """
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks(), dimension)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    candidate_rows = np.flatnonzero(~is_query)
    query_rows = np.flatnonzero(is_query)
    unit_vectors = vectors[candidate_rows] / norms[candidate_rows, None]
    results = []
    for batch in np.array_split(query_rows, -(-len(query_rows) // _QUERY_BATCH_SIZE)):
        cosines = np.where(
            ids[batch, None] == ids[candidate_rows],
            -np.inf,
            vectors[batch] / norms[batch, None] @ unit_vectors.T,
        )
        effective_k = min(k, len(candidate_rows))
        cutoff = (
            np.partition(cosines, -effective_k, axis=1)[:, -effective_k, None]
            - _FLOAT_TOLERANCE
        )
        query_idx, candidate_idx = (
            rows[positions]
            for rows, positions in zip(
                (batch, candidate_rows), np.nonzero(cosines > cutoff)
            )
        )
        scores = (vectors[query_idx] * vectors[candidate_idx]).sum(axis=1) / (
            norms[query_idx] * norms[candidate_idx]
        )
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": ids[query_idx[top_k]],
                    "vec_id": ids[candidate_idx[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _to_scaled_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """L2-normalize the embeddings, then truncate them to the ``dimension`` components that the hyperplanes use."""
    matrix = _to_scaled_matrix(embeddings, dimension)
    return (
        matrix[:, :dimension] / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).astype(np.float32)
