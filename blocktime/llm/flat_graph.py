"""A flat proximity graph over unit vectors, based on the Vamana index of Subramanya et al. (2019).

Each node keeps a few neighbours in different directions, so that a greedy search from a medoid can approach any point.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from blocktime.llm.arrays import sizes_to_offsets, distinct, batch_slices, ranges

_KMEANS_ITERATIONS = 6
_SHARDS_PER_NODE = 2
_EDGE_BATCH_SIZE = 1 << 16


def fit_centroids(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` k-means centroids, initialized from evenly spaced rows."""
    centroids = vectors[
        np.unique(np.linspace(0, len(vectors) - 1, n_clusters).astype(int))
    ]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = centroid_scores(vectors, centroids).argmax(axis=1)
        membership = (nearest == np.unique(nearest)[:, None]).astype(vectors.dtype)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids


def centroid_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return -0.5 times the squared distance from each vector to each centroid, up to a per-vector constant."""
    return vectors @ centroids.T - np.vecdot(centroids, centroids) / 2


def robust_prune(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` neighbours for each vector, padding with the vector's own index.

    Each step selects the nearest remaining candidate and prunes all that are ``alpha`` times closer to it than to
    the node.
    """
    nodes = np.arange(len(vectors))
    sq_distances = np.maximum(2 - 2 * (vectors @ vectors.T), 0).astype(np.float32)
    candidate_distances = np.where(
        nodes[:, None] == nodes, np.float32(np.inf), sq_distances
    )
    neighbours = np.empty((len(vectors), degree), np.int64)
    for column in neighbours.T:
        nearest = candidate_distances.argmin(axis=1)
        column[:] = np.where(
            np.isfinite(candidate_distances[nodes, nearest]), nearest, nodes
        )
        np.putmask(
            candidate_distances,
            alpha**2 * sq_distances[nearest] <= sq_distances,
            np.inf,
        )
    return neighbours


@dataclass(frozen=True)
class FlatGraph:
    """A graph in CSR format: node ``i`` has vector ``vectors[i]`` and neighbours ``edges[bounds[i]:bounds[i + 1]]``."""

    vectors: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    medoids: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        shard_rows: int = 400,
        degree: int = 8,
        alpha: float = 1.2,
    ) -> FlatGraph:
        """Build an undirected graph by pruning within overlapping cluster shards and merging their adjacency lists.

        Every node is assigned to its two nearest clusters, which connects the per-shard graphs. An oversized
        cluster is randomly split into several shards.
        """
        size, rng = len(vectors), np.random.default_rng(0)
        centroids = fit_centroids(
            vectors, math.ceil(_SHARDS_PER_NODE * size / shard_rows)
        )
        nearest = np.argsort(-centroid_scores(vectors, centroids), axis=1)[
            :, :_SHARDS_PER_NODE
        ]
        pairs, medoids = [], []
        for cluster in np.unique(nearest):
            members = rng.permutation(np.flatnonzero((nearest == cluster).any(axis=1)))
            for shard in np.array_split(
                members, math.ceil(len(members) / (2 * shard_rows))
            ):
                neighbours = shard[robust_prune(vectors[shard], degree, alpha)]
                pairs += [
                    (shard[:, None] * size + neighbours).ravel(),
                    (neighbours * size + shard[:, None]).ravel(),
                ]
                medoids.append(
                    shard[(vectors[shard] @ vectors[shard].mean(axis=0)).argmax()]
                )
        sources, targets = np.divmod(distinct(np.concatenate(pairs)), size)
        bounds = sizes_to_offsets(np.bincount(sources, minlength=size))
        return cls(vectors.astype(np.float32), bounds, targets, np.unique(medoids))

    def range_search(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a boolean query-by-node matrix of the nodes found with cosine similarity of at least ``min_cosine``.

        All queries are searched together, starting from the medoids and, if given, from ``query_nodes``, their own
        nodes in the graph. Each step expands the best unexpanded node in a query's beam plus every node in range, so
        the number of results is not limited by the beam width.
        """
        size = len(self.vectors)
        rows = np.arange(len(queries))
        queries = queries.astype(np.float32)
        visited = np.zeros(len(queries) * size, bool)
        in_range = np.zeros(len(queries) * size, bool)
        # A beam entry packs the distance (high bits, the sort key), the node and an expanded flag (lowest bit).
        empty_slot = np.iinfo(np.int64).max
        beams = np.full((len(queries), beam_width), empty_slot)
        reached = (rows[:, None] * size + self.medoids).ravel()
        reached = (
            reached
            if query_nodes is None
            else distinct(np.append(reached, rows * size + query_nodes))
        )
        visited[reached] = True
        while True:
            query_ids, nodes = np.divmod(reached, size)
            cosines = rowwise_dot(queries, query_ids, self.vectors, nodes)
            is_match = cosines >= min_cosine
            in_range[reached[is_match]] = True

            query_ids, counts = query_ids[~is_match], np.bincount(
                query_ids[~is_match], minlength=len(queries)
            )
            candidates = np.full((len(queries), counts.max()), empty_slot)
            distances = (
                np.maximum(1 - cosines[~is_match], 0).view(np.int32).astype(np.int64)
            )
            candidates[query_ids, ranges(np.zeros_like(counts), counts)] = (
                distances << 32 | nodes[~is_match] << 1
            )
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam_width]

            best = (beams & 1).argmin(axis=1)
            active = np.flatnonzero(beams[rows, best] & 1 == 0)
            beams[active, best[active]] |= 1
            frontier = np.append(
                reached[is_match],
                active * size + (beams[active, best[active]] >> 1 & 0x7FFFFFFF),
            )
            if not len(frontier):
                return in_range.reshape(len(queries), size)
            reached = self._unseen_neighbours(frontier, visited)

    def _unseen_neighbours(
        self, frontier: np.ndarray, visited: np.ndarray
    ) -> np.ndarray:
        """Mark the frontier's unvisited neighbours in ``visited`` and return their sorted flat indices."""
        nodes = frontier % len(self.vectors)
        discovered = []
        degrees = self.bounds[nodes + 1] - self.bounds[nodes]
        for batch in batch_slices(degrees, _EDGE_BATCH_SIZE):
            flat_indices = self.edges[ranges(self.bounds[nodes[batch]], degrees[batch])]
            flat_indices += np.repeat(frontier[batch] - nodes[batch], degrees[batch])
            discovered.append(distinct(flat_indices[~visited[flat_indices]]))
            visited[discovered[-1]] = True
        return np.sort(np.concatenate(discovered))


def rowwise_dot(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each ``left[left_rows[i]]`` and ``right[right_rows[i]]``, in cache-sized batches."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, (1 << 16) // left.shape[1])
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_rows), batch_size)
    ):
        products[batch] = np.vecdot(
            left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products
