"""A forest of random-projection trees over unit vectors, searched with a shared priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap layout: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    A vector goes to the right child if its projection on the node's normal exceeds the node's threshold. Leaf ids
    are consecutive across the forest, in tree order.
    """

    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        """Build a forest by splitting each node's sample points at their median along a random direction.

        The direction is the line through two of the node's points, which favours directions of high variance.
        """
        rng = np.random.default_rng(seed)
        normals = rng.standard_normal((trees, 1 << depth, sample.shape[1]), np.float32)
        thresholds = np.zeros(normals.shape[:2], np.float32)
        for tree in range(trees):
            node_points = {1: sample}
            for node in range(1, 1 << depth):
                points = node_points.pop(node)
                first, second = rng.choice(points, 2, replace=False)
                direction = (
                    normals[tree, node]
                    if np.allclose(first, second)
                    else first - second
                )
                normals[tree, node] = direction / np.linalg.norm(direction)
                projections = points @ normals[tree, node]
                thresholds[tree, node] = np.median(projections)
                node_points[2 * node], node_points[2 * node + 1] = np.array_split(
                    points[np.argsort(projections)], 2
                )
        return cls(normals, thresholds)

    @property
    def dimension(self) -> int:
        return self.normals.shape[2]

    @property
    def leaves_per_tree(self) -> int:
        return self.thresholds.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        leaves = np.empty((len(vectors), len(self.normals)), np.int64)
        for tree, (normals, thresholds) in enumerate(
            zip(self.normals, self.thresholds)
        ):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                node = 2 * node + (
                    np.einsum("ij,ij->i", vectors, normals[node]) > thresholds[node]
                )
            leaves[:, tree] = node + (tree - 1) * self.leaves_per_tree
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-first, by the sum of squared distances to the hyperplanes crossed to reach them."""
        leaves_per_tree = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.normals))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.normals[tree, node].dot(query) - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree

    def search(
        self, query: np.ndarray, min_leaves: int, leaf_sizes: np.ndarray, min_rows: int
    ) -> list[int]:
        """Return the nearest ``min_leaves`` leaves, adding more until those of one tree hold ``min_rows`` rows."""
        visited = []
        rows_per_tree = [0] * len(self.normals)
        for leaf in self.nearest_leaves(query):
            visited.append(leaf)
            rows_per_tree[leaf // self.leaves_per_tree] += int(leaf_sizes[leaf])
            if len(visited) >= min_leaves and max(rows_per_tree) >= min_rows:
                break
        return visited

    def leaves_needed(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return how many leaves a search must visit to reach ``recall`` on the ground-truth ``neighbours``."""
        visit_counts = []
        for query, query_neighbours in zip(queries, neighbours):
            missing = [
                set(leaves) for leaves in self.leaves_of(query_neighbours).tolist()
            ]
            for n_visited, leaf in enumerate(self.nearest_leaves(query), 1):
                visit_counts += [n_visited for leaves in missing if leaf in leaves]
                if not (
                    missing := [leaves for leaves in missing if leaf not in leaves]
                ):
                    break
        return int(np.quantile(visit_counts or [1], recall, method="higher"))
