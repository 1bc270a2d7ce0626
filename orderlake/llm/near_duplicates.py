"""Group near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Buckets are never capped or expanded into all pairs:

1. Exact duplicates collapse into one node, which is assigned to LSH buckets by the bands of its signature.
2. The most central node of a bucket is its head. Each node is verified against at most two leaders: the most
   central and the most frequent of its bucket heads. This resolves a near-duplicate group of any size into one
   cluster in linear time, even if it overlaps a larger group.
3. A bucket that still spans multiple clusters is unresolved. A member is pruned if the shingles it shares with
   other clusters cannot reach the threshold. In linear time, this eliminates documents that only share a passage,
   heavily edited copies, and large groups that overlap without matching.
4. The remaining candidates are compared exactly, in tiles of bounded size. Only edges that merge clusters are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from orderlake.llm.arrays import list_array, parent_indices
from orderlake.llm.components import connected_components
from orderlake.llm.corpus import (
    ROW_KEY,
    row_key,
    materialize,
    sanitize_text,
    deduplicate_by_row_key,
)
from orderlake.llm.prob_minhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    compute_signatures,
)
from orderlake.llm.tasks import Columns, add_columns, map_slices
from orderlake.operators.joins import lookup, union_by_name

FLOAT_TOLERANCE = 1e-9
# Each node counts as at least this many shingles when sizing blocks, which bounds the number of pairs per tile.
_MIN_WEIGHT = 200
_MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no bucket with probability ``(1 - threshold ** band_slots) ** bands``, or three in
    a million with the defaults. ``block_shingles`` bounds the memory used per tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_shingles: int = 200_000

    @property
    def least(self) -> float:
        """The threshold minus a tolerance for floating-point summation error."""
        return self.threshold - FLOAT_TOLERANCE


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and its duplicate group's ``class_id`` and ``class_size``.

    A group is a connected component of documents whose probability Jaccard similarity reaches the threshold. Its id
    is its smallest ``doc_id`` (null only if all its ids are null). Texts with no words, including null texts, are
    treated as duplicates of each other.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per duplicate group, the one with the smallest ``doc_id``, preserving all columns."""
    canonical_keys_df = materialize(
        _assign_duplicate_groups(docs, similarity)
        .select(*(f"keeper.{name}" for name in ROW_KEY))
        .distinct(),
        "keepers",
    )
    deduplicated_df = deduplicate_by_row_key(
        docs.select(*row_key(), struct("*").alias("row"))
    )
    return deduplicated_df.join(
        canonical_keys_df.hint("merge"), ROW_KEY, "left_semi"
    ).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each document's ``doc_id`` with its group's canonical record (``keeper``) and ``class_size``."""
    texts_df = docs.select("doc_id", *row_key(), sanitize_text().alias("text"))
    sketches_df = materialize(_with_lsh_buckets(texts_df, similarity), "sketches")
    distinct_texts_df = sketches_df.groupBy("digest").agg(
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)).alias(
            "first"
        ),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
        first("n_shingles").alias("n_shingles"),
    )
    nodes_df = materialize(
        distinct_texts_df.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    n_nodes = nodes_df.count()

    candidates_df = _with_leaders(nodes_df, texts_df)
    clusters_df = connected_components(
        _match_leaders(candidates_df, similarity), n_nodes
    )
    clustered_df = candidates_df.join(clusters_df, "node", "left").select(
        "node",
        coalesce("component", "node").alias("cluster"),
        "buckets",
        "n_shingles",
        "text",
    )
    cross_cluster_edges_df = _remaining_links(
        _find_cross_cluster_candidates(clustered_df, similarity), n_nodes, similarity
    )
    components_df = connected_components(
        union_by_name([clusters_df.toDF("node", "parent"), cross_cluster_edges_df]),
        n_nodes,
    )

    assigned_df = nodes_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups_df = assigned_df.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    digest_groups_df = lookup(
        assigned_df.select("digest", "component"), groups_df, "component"
    )
    return lookup(sketches_df.select("doc_id", "digest"), digest_groups_df, "digest")


def _with_lsh_buckets(texts_df: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def compute_buckets(texts: pa.Array) -> Columns:
        shingles = Shingles.of(texts, similarity.shingle_words)
        keys = band_keys(
            compute_signatures(shingles, similarity.bands * similarity.band_slots),
            similarity.bands,
        )
        return list_array(
            keys.ravel(), similarity.bands * np.arange(len(keys) + 1)
        ), np.diff(shingles.offsets)

    hashed_df = texts_df.withColumn(
        "digest", unhex(substring(sha2("text", 256), 1, 32))
    )
    return add_columns(
        hashed_df, compute_buckets, "buckets array<long>, n_shingles long", col("text")
    ).drop("text")


def _with_leaders(nodes_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another node, with their shared ``buckets``, ``leaders`` and ``text``."""
    members_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    bucket_sizes_df = members_df.groupBy("bucket").count().filter("count > 1")
    # The original of a near-duplicate group is in all the group's large buckets, so it has the most collisions.
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    collisions_df = materialize(
        lookup(members_df, bucket_sizes_df, "bucket", "inner").select(
            "node", "bucket", centrality
        ),
        "buckets",
    )
    heads_df = collisions_df.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("head")
    )
    node_heads_df = (
        lookup(collisions_df, heads_df, "bucket")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"),
            collect_list("head.node").alias("heads"),
            F.max("head")["node"].alias("most_central"),
        )
    )
    leaders = array_distinct(array("most_central", _array_mode(col("heads"))))
    node_leaders_df = node_heads_df.select("node", "buckets", leaders.alias("leaders"))
    keyed_df = node_leaders_df.join(
        nodes_df.select("node", "n_shingles", *(f"first.{name}" for name in ROW_KEY)),
        "node",
    )
    return materialize(
        deduplicate_by_row_key(texts_df.drop("doc_id"))
        .join(keyed_df, ROW_KEY)
        .drop(*ROW_KEY),
        "candidates",
    )


def _array_mode(values: Column) -> Column:
    """Return the most frequent value in a short array, breaking ties by the smallest value."""

    def sort_key(value: Column) -> Column:
        return struct(
            size(array_remove(values, value)).alias("others"), value.alias("value")
        )

    return array_min(transform(array_distinct(values), sort_key))["value"]


def _match_leaders(
    candidates_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return a (``node``, ``parent``) edge from each node to each of its leaders that is a verified near duplicate."""

    def compute_similarities(node_texts: pa.Array, leader_texts: pa.Array) -> Columns:
        encoded_leaders = leader_texts.dictionary_encode()
        left, right = (
            Shingles.of(texts, similarity.shingle_words)
            for texts in (node_texts, encoded_leaders.dictionary)
        )
        return [
            [
                probability_jaccard(left[row], right[code])
                for row, code in enumerate(encoded_leaders.indices.to_pylist())
            ]
        ]

    candidate_edges_df = candidates_df.select(
        "node", "text", explode("leaders").alias("parent")
    ).filter("node <> parent")
    pairs_df = lookup(
        candidate_edges_df,
        candidates_df.selectExpr("node AS parent", "text AS leader_text"),
        "parent",
    )
    scored_df = add_columns(
        pairs_df,
        compute_similarities,
        "similarity double",
        col("text"),
        col("leader_text"),
    )
    return materialize(
        scored_df.filter(col("similarity") >= similarity.least).select(
            "node", "parent"
        ),
        "leader-links",
    )


def _find_unresolved_buckets(clustered_df: DataFrame) -> DataFrame:
    """Return every ``node`` of each bucket spanning multiple clusters, with the bucket's smallest node as ``parent``."""
    members_df = clustered_df.select(
        "node", "cluster", explode("buckets").alias("bucket")
    )
    spans_clusters = (F.min("cluster") < F.max("cluster")).alias("is_open")
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(F.min("node").alias("parent"), spans_clusters)
        .filter("is_open")
    )
    return lookup(members_df, buckets_df, "bucket", "inner").select("node", "parent")


def _find_cross_cluster_candidates(
    clustered_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the members of unresolved buckets that could match a node in another cluster.

    Each member's similarity is bounded with the formula from ``_similarity_upper_bounds``, assuming the best possible
    match: a text containing all the member's shared shingles, each at its maximum weight across texts.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles = Shingles.of(batch["text"], similarity.shingle_words)
            text_indices = parent_indices(shingles.offsets)
            yield batch["node"].take(text_indices), batch["cluster"].take(
                text_indices
            ), shingles.hashes.view(np.int64), _normalize_weights(shingles)

    members_df = materialize(
        clustered_df.join(_find_unresolved_buckets(clustered_df), "node", "left_semi"),
        "open",
    )
    shingles_df = map_slices(
        members_df,
        explode_shingles,
        "node long, cluster long, shingle long, share double",
    )
    is_shared = (F.min("cluster") < F.max("cluster")).alias("is_shared")
    shared_shingles_df = (
        shingles_df.groupBy("shingle")
        .agg(is_shared, F.max("share").alias("top_share"))
        .filter("is_shared")
    )
    upper_bound = expr(
        "1 / (1 / sum(share) + 1 / least(sum(top_share), 1) - 1) AS bound"
    )
    bounds_df = (
        lookup(shingles_df, shared_shingles_df, "shingle", "inner")
        .groupBy("node")
        .agg(upper_bound)
    )
    return materialize(
        members_df.join(
            bounds_df.filter(col("bound") >= similarity.least), "node", "left_semi"
        ),
        "contenders",
    )


def _remaining_links(
    contenders: DataFrame, n_nodes: int, similarity: SimilaritySettings
) -> DataFrame:
    """Return enough verified edges to give ``contenders`` the same connected components as the full edge set.

    Overlapping unresolved buckets are merged into a ``family``, so a pair is compared once however many bands it
    shares. Each family is split into blocks. Its largest cluster gets separate blocks, because members of that
    cluster do not need to be compared with each other.
    """
    families_df = connected_components(_find_unresolved_buckets(contenders), n_nodes)
    members_df = contenders.join(families_df, "node", "left").withColumn(
        "family", coalesce("component", "node")
    )
    weight = F.sum(
        greatest("n_shingles", lit(_MIN_WEIGHT)) / similarity.block_shingles
    ).alias("weight")
    block_counts_df = (
        members_df.groupBy("family", "cluster")
        .agg(weight)
        .groupBy("family")
        .agg(
            F.max(struct("weight", "cluster"))["cluster"].alias("largest"),
            ceil(F.max("weight")).alias("inner_blocks"),
            ceil(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
        )
    )
    in_largest_cluster = col("cluster") == col("largest")
    blocked_df = lookup(
        members_df, block_counts_df.filter("outer_blocks > 0"), "family", "inner"
    ).withColumns(
        {
            "block": when(
                in_largest_cluster,
                expr("outer_blocks + pmod(xxhash64(node), inner_blocks)"),
            ).otherwise(expr("pmod(xxhash64(node), outer_blocks)")),
            "partners": col("outer_blocks")
            + when(in_largest_cluster, 0).otherwise(col("inner_blocks")),
        }
    )
    tiled_df = blocked_df.withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    ).selectExpr(
        "family",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "cluster",
        "text",
    )

    def build_edge_table(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_edges(tile, similarity)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"node": edges[:, 0], "parent": edges[:, 1]})

    return materialize(
        tiled_df.groupBy("family", "low", "high").applyInArrow(
            build_edge_table, "node long, parent long"
        ),
        "tile-links",
    )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilaritySettings
) -> Iterator[tuple[int, int]]:
    """Yield pairs of clusters linked by a near duplicate, skipping those already connected by earlier edges."""
    shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
    rows, columns = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    cluster_ids = tile["cluster"].to_numpy().copy()
    for row, bounds in zip(rows, _similarity_upper_bounds(shingles, rows, columns)):
        candidates = columns[bounds >= similarity.least]
        while len(
            candidates := candidates[cluster_ids[candidates] != cluster_ids[row]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            if (
                probability_jaccard(shingles[row], shingles[candidate])
                >= similarity.least
            ):
                yield cluster_ids[row], cluster_ids[candidate]
                cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[row]


def _similarity_upper_bounds(
    shingles: Shingles, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the similarity upper bound ``1 / (1 / a + 1 / b - 1)`` for each pair of texts.

    ``a`` and ``b`` are the fractions of each text's weight in shared shingles. The bound is exact if no shingle repeats.
    """
    unique_hashes = np.unique_all(shingles.hashes)
    shared_indices = np.flatnonzero(
        unique_hashes.counts[unique_hashes.inverse_indices] > 1
    )
    batch_ids, column_indices = np.divmod(
        (np.cumsum(unique_hashes.counts > 1) - 1)[
            unique_hashes.inverse_indices[shared_indices]
        ],
        _MATRIX_COLUMNS,
    )
    text_indices = parent_indices(shingles.offsets)[shared_indices]
    weights = _normalize_weights(shingles)[shared_indices]
    a, b = np.zeros((2, len(rows), len(columns)))
    for batch_id in np.unique(batch_ids):
        matrix = np.zeros((len(shingles), _MATRIX_COLUMNS))
        in_batch = batch_ids == batch_id
        matrix[text_indices[in_batch], column_indices[in_batch]] = weights[in_batch]
        a += matrix[rows] @ np.sign(matrix[columns]).T
        b += np.sign(matrix[rows]) @ matrix[columns].T
    return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)


def _normalize_weights(shingles: Shingles) -> np.ndarray:
    """Normalize shingle weights so that they sum to 1 within each text."""
    return (
        shingles.weights
        / np.add.reduceat(shingles.weights, shingles.offsets[:-1])[
            parent_indices(shingles.offsets)
        ]
    )
