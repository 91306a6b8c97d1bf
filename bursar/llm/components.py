"""Connected components of an edge list.

Long lists are solved by alternating star contractions, each of them several shuffles. A list of
bounded length takes one task less time than a single shuffle, so it is solved there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.session import cut_lineage

HELD_EDGES = 1 << 20  # edges that one task solves; 16 bytes each


def smallest_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of the nodes 0 to ``size`` - 1 the smallest one that edges lead to."""
    parent = np.arange(size)
    while True:
        a, b = parent[left], parent[right]
        if (a == b).all():
            return parent
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack((b["a"].to_numpy(), b["b"].to_numpy())) for b in batches if len(b)]
    if edges:
        nodes, places = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        lowest = smallest_reachable(*places.reshape(2, -1), len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[lowest])],
                                         ["node", "component"])


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at each node's smallest neighbour; edges stay (bigger, smaller)."""
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return (both.where("b > a").join(low, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"),
                                                          F.col("low").alias("b"))
    return moved.union(low).distinct()


def connected_components(edges: DataFrame, held_edges: int = HELD_EDGES) -> DataFrame:
    """``edges`` (a, b) of long node ids -> (node, component): the smallest node id reachable.

    Nodes without an edge to another node don't appear. Up to ``held_edges`` edges are solved in
    one task. Of longer lists a node with very many edges is safe: neighbours are reduced to their
    minimum before the shuffle and joined, never listed.
    """
    edges = cut_lineage(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    if edges.count() <= held_edges:
        return cut_lineage(edges.coalesce(1).mapInArrow(_solved, "node long, component long"))
    state = None
    while True:
        edges = cut_lineage(_star(_star(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
