"""Connected components of a graph of any size."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from classmill import storage

EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, folder: str, links_per_task: int = 500_000
) -> DataFrame:
    """Map each `node` to `other`, the smallest node in its component. That root node has no row of its own.

    Tasks first contract bounded partitions of the edges in memory. Alternating large-star and small-star
    steps (Kiveris et al., 2014) then run until convergence, with each iteration materialized under `folder`.
    """
    edges = storage.store(edges, f"{folder}/links")
    partitioned = edges.repartition(1 + edges.count() // links_per_task)
    stars = partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA)
    for step in count():
        stars = storage.store(stars, f"{folder}/step-{step}")
        if _is_star_forest(stars):
            return stars
        stars = _small_star(_large_star(stars, f"{folder}/least-{step}"))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging the sets of `left` and `right`. A root is its set's smallest index."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[merge_roots(np.arange(len(nodes)), *indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "other": roots[roots < nodes]}
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour.

    The centre of a large star is a hot key. Adaptive execution can split it only in a join of two plain tables.
    """
    min_neighbours = storage.store(_min_neighbours(edges), path)
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "other"), "other", "left"
    )
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(source.alias("node"), col("least").alias("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select("node").union(edges.select("other").distinct())
    return endpoints.groupBy("node").count().filter(col("count") > 1).isEmpty()
