"""Distributed connected components over a Spark DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode

from orderlake.llm.arrays import mix64
from orderlake.llm.corpus import materialize
from orderlake.llm.tasks import Columns, map_slices

NODES_PER_PARTITION = 250_000
_EDGE_SCHEMA = "node long, parent long, node_home int, parent_home int"


def connected_components(
    edges: DataFrame, n_nodes: int, nodes_per_home: int = NODES_PER_PARTITION
) -> DataFrame:
    """Label each ``node`` of ``edges`` (``node``, ``parent``) with ``component``, its component's minimum node id.

    That minimum node, the root, has no output row. ``n_nodes`` is a rough upper bound used only to size the tasks.

    Each node is hashed to a home partition, and in each iteration one task contracts the edges incident to one
    partition. It links each node to its component's minimum within the same partition, and only those local minima
    to the root, so large components cause no skew. Iteration stops when every cross-partition edge points to a root.
    """
    homes = max(-(-n_nodes // nodes_per_home), 1)
    edges = map_slices(
        edges.select("node", "parent"),
        partial(_contract_slices, homes=homes),
        _EDGE_SCHEMA,
    )
    while True:
        replicated_edges = edges.withColumn(
            "home", explode(array_distinct(array("node_home", "parent_home")))
        )
        contracted = map_slices(
            replicated_edges.repartitionById(homes, "home"),
            partial(_contract_partition, homes=homes),
            f"{_EDGE_SCHEMA}, component long, settled boolean",
        )
        edges = materialize(contracted, "links")
        # An Observation would avoid this scan, but makes the session unserializable, and fitted MLlib models hold it.
        if edges.filter("NOT settled").isEmpty():
            return edges.filter("component IS NOT NULL").select("node", "component")
        edges = edges.drop("component", "settled")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for an in-memory graph over ``range(n_nodes)``."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _contract_slices(parts: Iterator[pa.RecordBatch], homes: int) -> Iterator[Columns]:
    for batch in parts:
        nodes, roots = _find_roots(batch)
        yield [
            column[nodes != roots]
            for column in _build_two_level_edges(nodes, roots, homes)
        ]


def _contract_partition(
    parts: Iterator[pa.RecordBatch], homes: int
) -> Iterator[Columns]:
    if batches := list(parts):
        edges = pa.concat_batches(batches)
        nodes, roots = _find_roots(edges)
        targets = edges["parent"].to_numpy()[
            edges["node_home"].to_numpy() != edges["parent_home"].to_numpy()
        ]
        converged = np.array_equal(roots[np.searchsorted(nodes, targets)], targets)
        node, parent, node_home, parent_home = (
            column[nodes != roots]
            for column in _build_two_level_edges(nodes, roots, homes)
        )
        component = pa.array(
            roots[nodes != roots], mask=node_home != edges["home"][0].as_py()
        )
        yield node, parent, node_home, parent_home, component, np.full(
            len(node), converged
        )


def _find_roots(edges: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of ``edges`` and the minimum node connected to each within this batch."""
    nodes, endpoints = np.unique_inverse(
        np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    )
    return (
        nodes,
        nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))],
    )


def _build_two_level_edges(
    nodes: np.ndarray, roots: np.ndarray, homes: int
) -> list[np.ndarray]:
    partition_ids = (mix64(nodes.view(np.uint64)) % homes).view(np.int64)
    root_idx = np.searchsorted(nodes, roots)
    groups = np.unique_all(root_idx * homes + partition_ids)
    local_root_idx = groups.indices[groups.inverse_indices]
    parent_idx = np.where(nodes[local_root_idx] == nodes, root_idx, local_root_idx)
    return [nodes, nodes[parent_idx], partition_ids, partition_ids[parent_idx]]
