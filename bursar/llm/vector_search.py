"""Approximate nearest neighbours by inner product over a neighbour graph.

NN-descent builds the graph: neighbours of a vector are likely neighbours of each other, so in
every round the neighbours that meet at a vector are compared, and each vector keeps its best.
The first neighbours come from blocks of vectors that lie side by side on random projections.
Queries walk the graph greedily from their own place in it. Equal vectors are one node, which
knows its smallest ids, so a vector repeated very often costs no more than a single one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.textio import read_table, stored

NEIGHBOURS = 20  # returned per query
DEGREE = 64  # neighbours a node keeps
PROJECTIONS, BLOCK = 3, 256
DESCENT_ROUNDS = 4
MEETING = 32  # callers that meet at a node in one group
OFFERS = 16  # best new neighbours a node is offered per meeting
SEARCH_ROUNDS = 2
SEARCH_WIDTH = 64  # best nodes a query keeps and goes on from
_EDGES = "node long, other long, score float"


def _matrix(vectors: pa.Array, kind: type = np.float32) -> np.ndarray:
    rows = vectors.to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).astype(kind)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with the upper half of every number's bits, rounded: enough to tell neighbours, and
    half as much to shuffle. Searches score whole vectors."""
    for batch in batches:
        bits = [np.frombuffer(v, np.uint32) for v in batch["vector"].to_pylist()]
        short = [((b + np.uint32(0x8000)) >> np.uint32(16)).astype(np.uint16).tobytes()
                 for b in bits]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(short, pa.binary())],
                                         ["node", "vector"])


def _short_matrix(vectors: pa.Array) -> np.ndarray:
    rows = vectors.to_pylist()
    bits = np.frombuffer(b"".join(rows), np.uint16).reshape(len(rows), -1)
    return (bits.astype(np.uint32) << np.uint32(16)).view(np.float32)


def _usable(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Ids and bytes of the vectors that take part."""
    for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
        if vec_id is None or not vector or None in vector:
            continue
        values = np.array(vector, dtype=np.float32) + np.float32(0)  # -0.0 becomes 0.0
        if np.isfinite(values).all() and values.any():
            yield vec_id, values.tobytes()


def _query_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = list(zip(*_usable(batch))) or ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())],
                                         ["query_id", "vector"])


def _distinct_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct usable vectors as bytes, with their smallest ids."""
    for batch in batches:
        found: dict[bytes, list[int]] = {}
        for vec_id, vector in _usable(batch):
            found.setdefault(vector, []).append(vec_id)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()),
             pa.array([sorted(ids)[:NEIGHBOURS + 1] for ids in found.values()],
                      pa.list_(pa.int64()))], ["vector", "ids"])


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Nodes of the graph: node (the smallest vec_id), vector and ids (the smallest ones)."""
    ids = F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, NEIGHBOURS + 1)
    return (vectors.select("vec_id", "embedding")
            .mapInArrow(_distinct_vectors, "vector binary, ids array<long>")
            .groupBy("vector").agg(ids.alias("ids"))
            .select(F.col("ids")[0].alias("node"), "vector", "ids"))


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Column numbers of the largest ``count`` values of every row."""
    count = min(count, scores.shape[1])
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


def _edges(nodes: np.ndarray, vectors: np.ndarray, floor: np.ndarray, count: int) -> list:
    """Best new neighbours among ``nodes`` for each of them, above its ``floor``."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = _best(scores, count)
    row = np.repeat(np.arange(len(nodes)), best.shape[1])
    column = best.ravel()
    value = scores[row, column]
    keep = (value > floor[row]) & (nodes[row] != nodes[column])
    return [nodes[row[keep]], nodes[column[keep]], value[keep]]


def _edge_batch(parts: list[list]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
         pa.array(columns[2], pa.float32())], ["node", "other", "score"])


def _project(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _short_matrix(batch["vector"])
                line = np.random.default_rng(seed).normal(size=vectors.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch["node"], batch["vector"], pa.array(vectors @ line)],
                    ["node", "vector", "place"])
    return run


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            if len(part) > 1:
                parts.append(_edges(part["node"].to_numpy(), _short_matrix(part["vector"]),
                                    np.full(len(part), -np.inf), DEGREE))
        yield _edge_batch(parts)


def _keep_best(edges: DataFrame) -> DataFrame:
    """Per node its ``DEGREE`` best neighbours and the score a new one must beat."""
    ranked = F.slice(F.sort_array(F.collect_set(F.struct("score", "other")), asc=False), 1, DEGREE)
    return edges.groupBy("node").agg(ranked.alias("near")).select(
        "node", "near", F.when(F.size("near") < DEGREE, F.lit(float("-inf")))
        .otherwise(F.element_at("near", -1)["score"]).cast("float").alias("floor"))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the nodes that meet at a centre; rows come sorted by ``centre``."""
    rest: pa.Table | None = None
    for batch in [*batches, None]:
        table = rest if batch is None else pa.Table.from_batches([batch])
        if batch is not None and rest is not None:
            table = pa.concat_tables([rest, table])
        if table is None or not len(table):
            continue
        table = table.combine_chunks()
        centre = table["centre"].to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], centre[1:] != centre[:-1], [True])))
        if batch is not None:  # the last centre may go on
            rest, bounds = table.slice(bounds[-2]), bounds[:-1]
        if len(bounds) < 2:
            continue
        nodes, floors = table["node"].to_numpy(), table["floor"].to_numpy()
        vectors = _short_matrix(table["vector"].slice(0, bounds[-1]))
        yield _edge_batch([_edges(nodes[a:b], vectors[a:b], floors[a:b], OFFERS)
                           for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
                           if b > a + 1])


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """NN-descent over ``nodes`` (node, vector): node, near (score, other) and floor."""
    nodes = stored(nodes.select("node", "vector").mapInArrow(_shorten, "node long, vector binary"))
    edges = None
    for seed in range(PROJECTIONS):
        found = (nodes.select("node", "vector")
                 .mapInArrow(_project(seed), "node long, vector binary, place double")
                 .repartitionByRange("place").sortWithinPartitions("place")
                 .mapInArrow(_compare_blocks, _EDGES))
        edges = found if edges is None else edges.union(found)
    graph = stored(_keep_best(edges))
    for _ in range(DESCENT_ROUNDS):
        links = graph.select("node", F.explode("near").alias("n")).select(
            "node", F.col("n.other").alias("other"), F.col("n.score").alias("score"))
        # A popular node would be a centre for very many callers: they meet there in groups.
        callers = links.groupBy("other").agg(F.ceil(F.count("*") / MEETING).alias("groups"))
        called = links.join(callers, "other").select(
            F.xxhash64("other", F.pmod(F.xxhash64("node"), "groups")).alias("centre"), "node")
        calling = links.select(F.xxhash64("node", F.lit(0).cast("long")).alias("centre"),
                               F.col("other").alias("node"))
        members = called.union(calling).distinct().join(
            nodes.select("node", "vector").join(graph.select("node", "floor"), "node"), "node")
        offers = (members.select("centre", "node", "vector", "floor")
                  .repartition("centre").sortWithinPartitions("centre").mapInArrow(_meet, _EDGES))
        graph = stored(_keep_best(links.union(offers)))
    return graph


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            scores = np.einsum("ij,ij->i", _matrix(batch["query_vector"], np.float64),
                               _matrix(batch["vector"], np.float64))
            yield pa.RecordBatch.from_arrays([batch["query"], batch["node"], pa.array(scores)],
                                             ["query", "node", "score"])


def search_graph(starts: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Greedy search from each node in ``starts`` (node): (query, near: score, node), best first.

    Every round looks at the neighbours of the best nodes found so far.
    """
    vectors = nodes.select("node", "vector")
    queries = starts.join(vectors, "node").select(F.col("node").alias("query"),
                                                  F.col("vector").alias("query_vector"))
    links = graph.select("node", F.col("near.other").alias("others"))
    best = None
    reached = queries.select("query", F.col("query").alias("node"))
    for _ in range(SEARCH_ROUNDS):
        step = reached.join(links, "node").select("query", F.explode("others").alias("node"))
        scored = (reached.union(step).distinct().join(vectors, "node").join(queries, "query")
                  .select("query", "node", "vector", "query_vector")
                  .mapInArrow(_score, "query long, node long, score double"))
        best = stored(scored.groupBy("query").agg(F.slice(F.sort_array(
            F.collect_list(F.struct("score", (-F.col("node")).alias("minus"))), asc=False),
            1, SEARCH_WIDTH).alias("near")))
        reached = best.select("query", F.explode("near").alias("n")).select(
            "query", (-F.col("n.minus")).alias("node"))
    return best.select("query", F.explode("near").alias("n")).select(
        "query", (-F.col("n.minus")).alias("node"), F.col("n.score").alias("score"))


def nearest_vectors(vectors: DataFrame, is_query) -> DataFrame:
    """The ``NEIGHBOURS`` nearest other vectors of each row of ``vectors`` where ``is_query``.

    Returns query_id, rank, vec_id and score (the inner product in double precision), ties by
    smaller vec_id. Vectors that are null, empty, zero or hold null or non-finite numbers take no
    part; all others must have one length. A repeated vec_id with one vector counts once.
    """
    nodes = stored(distinct_vectors(vectors))
    asked = (vectors.where(is_query).select("vec_id", "embedding")
             .mapInArrow(_query_vectors, "query_id long, vector binary").distinct()
             .join(nodes.select("vector", "node"), "vector").select("query_id", "node"))
    asked = stored(asked)
    found = search_graph(asked.select("node").distinct(), nodes, neighbour_graph(nodes))
    listed = (asked.join(found.withColumnsRenamed({"query": "home", "node": "found"}),
                         F.col("node") == F.col("home"))
              .join(nodes.select(F.col("node").alias("found"), "ids"), "found")
              .select("query_id", "score", F.explode(F.array_distinct("ids")).alias("vec_id"))
              .where("vec_id != query_id"))
    near = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"),
                                                        "vec_id"))), 1, NEIGHBOURS)
    return listed.groupBy("query_id").agg(near.alias("near")).select(
        "query_id", F.posexplode("near").alias("place", "n")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"),
        F.col("n.vec_id").alias("vec_id"), (-F.col("n.minus")).alias("score"))


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Neighbours of every twentieth vector of the ``embeddings`` table."""
    return nearest_vectors(read_table(spark, path, "embeddings"), F.col("vec_id") % 20 == 0)
