"""Distributed connected components with no limit on edge count or component size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.plans.joins import salted_join
from modelyard.plans.shared import store

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, root)`` edges to the smallest node in its component, omitting the roots themselves.

    The algorithm alternates two steps. Each task contracts its local edges into stars, leaving one edge per node
    regardless of degree. Pointer jumping then redirects every edge to its root's parent, which halves the depth of
    long chains. It has converged once no node has two parents or is both a child and a parent.
    """
    while True:
        partitioned = (
            edges.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        star_edges = store(
            partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA), "stars"
        )
        unconverged = store(_find_unconverged_nodes(star_edges), "unsettled")
        if unconverged.isEmpty():
            return star_edges
        with_parents = salted_join(
            star_edges, unconverged.select("root", "parent"), "root", counts=unconverged
        )
        edges = with_parents.select("node", F.coalesce("parent", "root").alias("root"))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each index pair. ``roots`` maps each index to the smallest index in its component."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and more than one edge, with their smallest parent and their degree."""
    children = star_edges.select(
        F.col("node").alias("root"), F.col("root").alias("parent")
    )
    endpoints = children.unionByName(
        star_edges.select("root"), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("root").agg(
        F.min("parent").alias("parent"), F.count("*").alias("count")
    )
    return nodes.filter(F.col("parent").isNotNull() & (F.col("count") > 1))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_BATCH:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )
