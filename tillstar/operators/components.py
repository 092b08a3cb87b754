"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the longest path, and the edge count never grows. Before
each iteration, edges are also contracted within each partition, which resolves most small
components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstar.operators.skew import lookup
from tillstar.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Both input and output have the bigint columns ``node`` and ``parent``. Root nodes have no
    output row of their own.
    """
    edges = edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    while True:
        edges = stage(_contract_partitions(edges.distinct()))
        if _has_converged(edges):
            return edges
        edges = _small_star(stage(_large_star(edges)))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    with_grandparents = lookup(
        edges, _min_parents(edges).toDF("parent", "least"), ["parent"]
    )
    return with_grandparents.selectExpr(
        "node", "coalesce(least, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return lookup(edges, _min_parents(edges), ["node"], "inner").selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory graph and each one's smallest connected node."""
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(node_ids))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_child = node_ids != node_ids[roots]
    return node_ids[is_child], node_ids[roots][is_child]


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity.

    Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.column_stack([batch["node"], batch["parent"]]) for batch in batches
        ]:
            yield pa.record_batch(
                list(find_local_components(np.concatenate(edge_arrays))),
                names=["node", "parent"],
            )

    return edges.mapInArrow(contract, "node bigint, parent bigint")
