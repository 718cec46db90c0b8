"""Exact maximum inner product search (MIPS) between two blocks of integer vectors.

Both blocks are indexed by cover trees (Beygelzimer, Kakade and Langford 2006) and searched with a
dual-tree traversal (Curtin and Ram 2014). The centres and covering radii of two nodes bound every score
between them. A pair is pruned if that bound is below the lowest k-th score among the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

# Factor by which the covering radius shrinks from a node to its children.
EXPANSION_BASE = 1.3
# Cap the fan-out, because in high dimensions a cover can need one centre per point.
MAX_CHILDREN = 256
NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max
# Bounds are padded by this fraction of the maximum possible score to absorb any rounding error.
ROUNDING_TOLERANCE = 1e-9


@dataclass
class Node:
    """A cover tree node. Its `members` lie within `radius` of `centre` and have a norm of at most `longest`."""

    members: np.ndarray
    centre: np.ndarray
    centre_length: float
    radius: float
    longest: float
    children: list[Node]


def build_tree(
    points: np.ndarray, leaf_size: int, indices: np.ndarray | None = None
) -> Node:
    """Build a cover tree over the rows of `points` at `indices`, using the first as the centre."""
    indices = np.arange(len(points)) if indices is None else indices
    node_points = points[indices].astype(float)
    norms = np.linalg.norm(node_points, axis=1)
    centre = node_points[0].copy()
    node_points -= centre
    radius = np.linalg.norm(node_points, axis=1).max()
    children = []
    if len(indices) > leaf_size and radius > 0:
        groups = _merge_small_groups(
            partition_by_centres(node_points, radius / EXPANSION_BASE, MAX_CHILDREN),
            leaf_size,
        )
        children = [build_tree(points, leaf_size, indices[group]) for group in groups]
    return Node(indices, centre, norms[0], radius, norms.max(), children)


def partition_by_centres(
    offsets: np.ndarray, radius: float, max_centres: int
) -> list[np.ndarray]:
    """Pick centres more than `radius` apart and group point indices by nearest centre, listing the centre first.

    `offsets` are coordinates relative to the first point, which is always a centre.
    """
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_distances = sq_norms.copy()
    assignments = np.zeros(len(offsets), int)
    for centre_id in range(1, max_centres):
        farthest = min_sq_distances.argmax()
        if min_sq_distances[farthest] <= radius**2:
            break
        sq_distances = np.maximum(
            sq_norms - 2 * (offsets @ offsets[farthest]) + sq_norms[farthest], 0
        )
        sq_distances[farthest] = 0
        is_closer = sq_distances < min_sq_distances
        min_sq_distances[is_closer], assignments[is_closer] = (
            sq_distances[is_closer],
            centre_id,
        )
    order = np.lexsort((min_sq_distances, assignments))
    return np.split(order, np.flatnonzero(np.diff(assignments[order])) + 1)


def _merge_small_groups(groups: list[np.ndarray], leaf_size: int) -> list[np.ndarray]:
    """Pack small groups into shared leaves, since bounding them would cost more than scoring them."""
    large_groups = [group for group in groups if 8 * len(group) > leaf_size]
    remaining = np.concatenate(
        [np.empty(0, int), *(group for group in groups if 8 * len(group) <= leaf_size)]
    )
    return large_groups + [
        remaining[start : start + leaf_size]
        for start in range(0, len(remaining), leaf_size)
    ]


def score_upper_bound(queries: Node, data: Node) -> float:
    """Return an upper bound on the inner product between any point in `queries` and any point in `data`."""
    slack = queries.radius * data.centre_length + data.radius * (
        queries.centre_length + queries.radius
    )
    norm_bound = queries.longest * data.longest
    return max(
        min(queries.centre @ data.centre + slack, norm_bound)
        + ROUNDING_TOLERANCE * norm_bound,
        float(NO_SCORE),
    )


class DualTreeSearch:
    """Find the `scores` and `ids` of each query's top `k` points, by descending score and then ascending id.

    Self-matches (same id) are excluded, as are points below the query's entry in `floors`, a k-th score
    it has reached in another search. Unfilled positions hold `NO_SCORE`. `compared` is the number of
    scores computed.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
        leaf_size: int,
        floors: np.ndarray | int = NO_SCORE,
    ):
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._floors = np.full(len(queries), floors)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        query_tree = build_tree(queries, leaf_size)
        data_tree = build_tree(data, leaf_size)
        # Doubles represent every partial sum exactly below 2 ** 53; beyond that, fall back to Python integers.
        exact_dtype = (
            float if query_tree.longest * data_tree.longest < 2**52 else object
        )
        self._queries = queries.astype(exact_dtype)
        self._data = data.astype(exact_dtype)
        self._descend(query_tree, data_tree)

    def _descend(self, query_tree: Node, data_tree: Node) -> None:
        """Traverse node pairs best-first by upper bound, so that the pruning thresholds rise early."""
        tiebreaker = count()
        heap = [(-np.inf, next(tiebreaker), query_tree, data_tree)]
        while heap:
            negated_bound, _, query_node, data_node = heappop(heap)
            if -negated_bound < self._floors[query_node.members].min():
                continue
            if data_node.children and (
                not query_node.children or data_node.radius >= query_node.radius
            ):
                pairs = [(query_node, child) for child in data_node.children]
            else:
                pairs = [(child, data_node) for child in query_node.children]
            for pair in pairs:
                heappush(heap, (-score_upper_bound(*pair), next(tiebreaker), *pair))
            if not pairs:
                self._compare(query_node.members, data_node.members)

    def _compare(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        scores = np.clip(
            self._queries[query_indices] @ self._data[data_indices].T,
            -MAX_SCORE,
            MAX_SCORE,
        ).astype(np.int64)
        ids = np.broadcast_to(self._data_ids[data_indices], scores.shape)
        scores[
            (ids == self._query_ids[query_indices, None])
            | (scores < self._floors[query_indices, None])
        ] = NO_SCORE
        self.compared += scores.size

        has_candidates = scores.max(axis=1) > NO_SCORE
        query_indices = query_indices[has_candidates]
        scores = np.hstack([self.scores[query_indices], scores[has_candidates]])
        ids = np.hstack([self.ids[query_indices], ids[has_candidates]])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self._floors[query_indices] = np.maximum(
            self._floors[query_indices], self.scores[query_indices, -1]
        )
