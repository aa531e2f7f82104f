"""Distributed connected components for graphs too large for one machine.

Edges are (node, parent) rows with `node > parent`. Each iteration runs the large-star step of Kiveris et al. (2014),
then a union-find within each task, which subsumes their small-star step. Neither step increases the edge count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from audiloom.llm.joins import salted_join
from audiloom.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
HELD_LINKS = 500_000


def contract_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edges, given as (2, n) arrays, into stars with the same connectivity, using bounded memory."""
    buffer, num_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered >= HELD_LINKS:
            buffer = [_build_stars(np.hstack(buffer))]
            num_buffered = buffer[0].shape[1]
            if num_buffered >= HELD_LINKS // 2:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                num_buffered = 0
    if num_buffered:
        yield pa.record_batch(list(_build_stars(np.hstack(buffer))), ["node", "parent"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for every non-root node, where the parent is the root: the component's smallest node.

    Each iteration is materialized in the shared scratch directory, so losing an executor costs only part of one.
    """
    edges = materialize(edges, "links")
    while not _is_star_forest(edges):
        grandparents = edges.groupBy(col("node").alias("via")).agg(
            F.min("parent").alias("grandparent")
        )
        reparented = salted_join(
            edges.toDF("node", "via"), grandparents, ["via"], "node", "left"
        )
        reparented = reparented.select(
            "node", coalesce("grandparent", "via").alias("parent")
        )
        partitioned = reparented.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            partitioned.mapInArrow(_contract_batches, EDGE_SCHEMA), "links"
        )
    return edges


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.filter((col("has_parent") == 1) & (col("links") > 1)).count() == 0


def _build_stars(edges: np.ndarray) -> np.ndarray:
    """Connect every node directly to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    stars = np.stack([nodes, nodes[roots]])
    return np.ascontiguousarray(stars[:, stars[0] != stars[1]])
