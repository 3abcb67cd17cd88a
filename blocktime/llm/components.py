"""Compute the connected components of arbitrarily large graphs by iterative contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, min_by

from blocktime.llm.arrays import mix64
from blocktime.storage.scratch import materialize


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` of the (``left``, ``right``) edge list with its component's smallest node as ``component_id``.

    Each task contracts a bounded batch of edges, so high-degree nodes cannot overload it. The contracted nodes form
    the next round's graph. Representatives are chosen pseudorandomly in each round, so even a long chain needs only
    a logarithmic number of rounds.
    """
    labels = materialize(_label_components(materialize(edges), links_per_task, 0))
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    return labels.join(component_ids, "label").select("node", "component_id")


def _label_components(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its component."""
    num_tasks = max(1, math.ceil(edges.count() / links_per_task))
    contract_partition = partial(_contract_edges, links_per_task, depth)
    labels = edges.coalesce(num_tasks).mapInArrow(
        contract_partition, "node long, label long, draw long"
    )
    if num_tasks == 1:
        return labels.drop("draw")

    labels = materialize(
        labels.groupBy("node").agg(min_by("label", "draw").alias("label"))
    )
    for endpoint in ("left", "right"):
        edges = (
            edges.join(labels.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    coarse_edges = (
        edges.where("left != right")
        .select(least("left", "right"), greatest("left", "right"))
        .distinct()
    )
    coarse_labels = materialize(
        _label_components(
            materialize(coarse_edges.toDF("left", "right")), links_per_task, depth + 1
        )
    )
    joined_df = labels.join(coarse_labels.toDF("label", "coarser"), "label", "left")
    return joined_df.select("node", coalesce("coarser", "label").alias("label"))


def _contract_edges(
    links_per_task: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _gathered(batches, links_per_task):
        nodes = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
        priorities = mix64(mix64(nodes.view(np.uint64)) + np.uint64(depth)).view(
            np.int64
        )
        priorities, first_indices, endpoints = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = local_connected_components(len(priorities), *endpoints.reshape(2, -1))
        yield pa.record_batch(
            {
                "node": nodes[first_indices],
                "label": nodes[first_indices[roots]],
                "draw": priorities[roots],
            }
        )


def _gathered(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
