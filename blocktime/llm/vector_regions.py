"""Per-region tasks for vector similarity search: partitioning, graph search and brute-force recall audits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blocktime.llm.arrays import mix64
from blocktime.llm.components import local_connected_components
from blocktime.llm.flat_graph import (
    FlatGraph,
    centroid_scores,
    fit_centroids,
    rowwise_dot,
)

POINT_COLUMNS = ("point", "weight", "vector", "region", "resident")

_MAX_CHILDREN = 64
_QUERY_BATCH_SIZE = 512
# Graph traversal multiplies the squared search radius by this factor to bridge gaps between true neighbours.
_RANGE_SLACK = 2.0


@dataclass(frozen=True)
class RegionSearch:
    """One similarity search pass over all regions, with boundary margins scaled by ``widening``."""

    least_cosine: float
    region_rows: int
    beam: int
    widening: int

    def fit_centres(self, sample: pa.Table) -> pa.Table:
        """Fit child centroids for a region of ``count`` residents, passing through ``parts``, its routing split count."""
        num_parts = math.ceil(sample["count"][0].as_py() / self.region_rows)
        centroids = fit_centroids(
            _normalize_vectors(_sort_by_hash(sample)),
            min(_MAX_CHILDREN, num_parts + num_parts // 2),
        )
        return pa.table(
            {
                "region": sample["region"][:1],
                "parts": sample["parts"][:1],
                "centres": [centroids.tobytes()],
            }
        )

    def route(self, points: pa.Table, centroid_table: pa.Table) -> pa.Table:
        """Assign each point to its nearest child region and replicate it to children with a nearby boundary.

        A resident (a point's primary copy) is replicated only to higher-index children, so each pair is compared at most once.
        """
        points = points.select(POINT_COLUMNS)
        if not len(points):
            return points
        unit_vectors = _normalize_vectors(points)
        centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
            -1, unit_vectors.shape[1]
        )
        centroids = centroids if len(centroids) > 1 else np.tile(centroids, (2, 1))
        child_ids = mix64(
            (points["region"].to_numpy()[:1] + np.arange(1, len(centroids) + 1)).view(
                np.uint64
            )
        )
        # A tiny deterministic jitter splits points that k-means cannot separate.
        scores = (
            centroid_scores(unit_vectors, centroids)
            + mix64(_get_vector_hashes(points).view(np.uint64)[:, None] ^ child_ids)
            * 2.0**-104
        )
        nearest = scores.argmax(axis=1)
        # A neighbour is within the radius, and along any one direction nearly always within four standard deviations.
        margin = math.sqrt(2 - 2 * self.least_cosine) * min(
            1.0, 4 * self.widening / math.sqrt(unit_vectors.shape[1])
        )
        centroid_distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)[
            nearest
        ]
        within_margin = (
            scores.max(axis=1, keepdims=True) - scores
            <= margin * centroid_distances + 2.0**-39
        )
        is_resident = points["resident"].to_numpy()
        point_idx, child_idx = np.nonzero(
            within_margin
            & (~is_resident[:, None] | (np.arange(len(centroids)) >= nearest[:, None]))
        )
        assignments = {
            "region": child_ids[child_idx].view(np.int64),
            "resident": is_resident[point_idx] & (child_idx == nearest[point_idx]),
        }
        return pa.table(
            {
                name: (
                    assignments[name]
                    if name in assignments
                    else points[name].take(point_idx)
                )
                for name in POINT_COLUMNS
            }
        )

    def search(self, region: pa.Table) -> pa.Table:
        """Return each matched ``point`` with its neighbour weight (``links``) and component ``root`` in this region."""
        region = _sort_by_hash(region).sort_by([("resident", "descending")])
        unit_vectors = _normalize_vectors(region)
        weights = region["weight"].to_numpy()
        num_residents = int(region["resident"].to_numpy().sum())
        link_weights = np.zeros(len(region))
        roots = np.arange(len(region))
        for query_idx, neighbour_idx in self._found_pairs(
            unit_vectors, num_residents, with_residents=region["wave"][0].as_py() == 0
        ):
            is_match = (
                rowwise_dot(unit_vectors, query_idx, unit_vectors, neighbour_idx)
                >= self.least_cosine
            )
            query_idx = query_idx[is_match]
            neighbour_idx = neighbour_idx[is_match]
            link_weights += np.bincount(
                query_idx, weights[neighbour_idx], len(link_weights)
            ) + np.bincount(neighbour_idx, weights[query_idx], len(link_weights))
            roots = local_connected_components(
                len(region), roots[query_idx], roots[neighbour_idx]
            )[roots]
        linked_idx = np.flatnonzero(link_weights)
        points = region["point"].combine_chunks()
        link_columns = {
            "links": link_weights[linked_idx].astype(np.int64),
            "root": points.field("id_key").take(roots[linked_idx]),
        }
        return pa.table({"point": points.take(linked_idx)} | link_columns)

    def _found_pairs(
        self, unit_vectors: np.ndarray, num_residents: int, with_residents: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Index the first ``num_residents`` points and yield batches of distinct candidate pairs found in either direction."""
        if not num_residents:
            return
        graph = FlatGraph.build(unit_vectors[:num_residents])
        search_threshold = 1 - _RANGE_SLACK * (1 - self.least_cosine) - 1e-5

        def batch_indices(start: int, end: int) -> Iterator[np.ndarray]:
            return (
                np.arange(offset, min(offset + _QUERY_BATCH_SIZE, end))
                for offset in range(start, end, _QUERY_BATCH_SIZE)
            )

        for replica_batch in batch_indices(num_residents, len(unit_vectors)):
            query_idx, neighbour_idx = np.nonzero(
                graph.range_search(
                    unit_vectors[replica_batch], search_threshold, 2 * self.beam
                )
            )
            yield replica_batch[query_idx], neighbour_idx
        if with_residents:
            candidate_mask = np.vstack(
                [
                    graph.range_search(
                        unit_vectors[batch], search_threshold, self.beam, batch
                    )
                    for batch in batch_indices(0, num_residents)
                ]
            )
            for batch in batch_indices(0, num_residents):
                query_idx, neighbour_idx = np.nonzero(
                    (candidate_mask[batch] | candidate_mask[:, batch].T)
                    & (batch[:, None] < np.arange(num_residents))
                )
                yield batch[query_idx], neighbour_idx


def compare_with_all(
    probes: pa.Table, least_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each probe's exact neighbour weight (``links``) within one partition by brute force."""
    probe_regions = probes["region"].to_numpy()
    probe_hashes = _get_vector_hashes(probes)
    link_weights = np.zeros(len(probes), np.int64)
    for batch in map(pa.table, batches):
        for region in np.intersect1d(probe_regions, batch["region"]):
            probe_idx = np.flatnonzero(probe_regions == region)
            candidates = batch.filter(batch["region"].to_numpy() == region)
            is_match = (
                _normalize_vectors(probes.take(probe_idx))
                @ _normalize_vectors(candidates).T
                >= least_cosine
            )
            link_weights[probe_idx] += (
                is_match
                & (probe_hashes[probe_idx, None] != _get_vector_hashes(candidates))
            ) @ candidates["weight"].to_numpy()
    yield pa.record_batch(
        {"point": probes["point"].combine_chunks(), "links": link_weights}
    ).filter(link_weights > 0)


def _normalize_vectors(points: pa.Table) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling them first to avoid overflow and underflow."""
    vectors = (
        points["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(points), -1)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _get_vector_hashes(points: pa.Table) -> np.ndarray:
    return points["point"].combine_chunks().field("vector_key").to_numpy()


def _sort_by_hash(points: pa.Table) -> pa.Table:
    """Sort points by vector hash so that results do not depend on shuffle order."""
    return points.take(np.argsort(_get_vector_hashes(points)))
