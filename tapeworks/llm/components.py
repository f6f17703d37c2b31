"""Distributed connected components for graphs too large for a single machine."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tapeworks.sources.scratch import materialize


class SpanningForest:
    """Union-find structure that reduces the edges found by a task to at most one per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of row indices in ``left`` and ``right``."""
        roots = self._roots
        left = roots[self._slots[left]]
        right = roots[self._slots[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots[:] = grandparents
            left, right = roots[left], roots[right]

    def roots(self) -> np.ndarray:
        """Return the smallest node in each row's component."""
        return self._nodes[self._roots[self._slots]]


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each component of ``nodes`` (``node``, ``first_id``) with its smallest ``first_id``.

    ``edges`` holds pairs of ``node`` and ``other``. Returns each ``node`` with its ``component``
    number and its label as ``component_id``. The result is materialized so that downstream joins
    can split skewed keys.
    """
    connected = nodes.select("node", "first_id").join(
        connected_components(edges), "node"
    )
    connected = materialize(connected, "linked-nodes")
    min_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = connected.drop("first_id").join(
        materialize(min_ids, "component-names"), "component"
    )
    labels = nodes.join(labeled, "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    return materialize(labels, "components")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the minimum of its neighbourhood under some ordering, until no edges remain. The graph
    shrinks by a constant factor each time, so even a long chain takes O(log n) iterations.
    """
    mappings = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges), "links")
        if edges.isEmpty():
            break
        mappings.append(materialize(_find_min_neighbours(edges, iteration), "merges"))
        # Relabel one endpoint and reverse each edge, then repeat for the other endpoint.
        for _ in range(2):
            relabeled = edges.join(mappings[-1], "node")
            edges = relabeled.selectExpr("other AS node", "component AS other")

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node != other").select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this iteration's ordering.

    Each ordering is used for two iterations, the number needed to contract a star. The first is the
    natural node order, because :class:`SpanningForest` produces stars rooted at the smallest node.
    """
    endpoints = array("node", "other")
    neighbours = edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
    neighbours = neighbours.select("node", explode("ends").alias("near"))
    sort_key = xxhash64("near", lit(iteration // 2)) if iteration >= 2 else col("near")
    return neighbours.groupBy("node").agg(min_by("near", sort_key).alias("component"))
