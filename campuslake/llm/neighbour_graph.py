"""Approximate nearest neighbours: a graph refined by NN-descent, searched greedily.

The graph holds each vector's nearest known ones. It starts from random partition trees: the vectors are
sorted along a random direction into evenly filled tasks, split there into small leaves, and compared leaf
by leaf. Then neighbours of neighbours are joined, again and again, as they are likely near each other, until
few edges change. A query walks the graph: it looks at the neighbours of the nearest vectors found so far
until none of these is new.

Work and memory of a task don't depend on how alike vectors are: lists have a fixed length, and equal or very
similar vectors are spread over tasks like any others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.settings import ROWS_PER_BATCH, settings
from campuslake.llm.vectors import all_finite, decoded, encoded, matrix
from campuslake.session import new_work_folder

TREES = 6
#: Vectors sorted into one task of a tree, and vectors compared with each other in it.
TASK_VECTORS, LEAF_VECTORS = 1 << 15, 1024
#: Refinement ends when a smaller share of the graph's edges is new.
SETTLED = 0.25
EDGES = "node long, neighbour long, distance float"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared: finite, not zero, of the most frequent length.

    Rows without a vec_id take no part. Of rows that repeat a vec_id, the smallest vector does.
    """
    good = vectors.where(all_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    good = good.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    good = good.where(F.size("vector") == (lengths.length if lengths else 0))
    return good.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _nearest(edges: DataFrame, node: str, rank_by: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each ``node``; every task leaves out the others before the shuffle."""
    order = Window.partitionBy(node).orderBy(*rank_by)
    return edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def square_distances(x: np.ndarray) -> np.ndarray:
    """Squared distance of every two rows; infinite for a row and itself."""
    x = x - x.mean(0)
    norm = np.einsum("ij,ij->i", x, x)
    distance = np.maximum(norm[:, None] + norm - 2 * (x @ x.T), 0)
    np.fill_diagonal(distance, np.inf)
    return distance


def _leaves(x: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Split rows in halves along directions between two random ones, down to leaves."""
    waiting = [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_VECTORS:
            yield rows
            continue
        a, b = rng.choice(rows, 2, replace=False)
        order = rows[np.argsort(x[rows] @ (x[a] - x[b]), kind="stable")]
        waiting += [order[: len(order) // 2], order[len(order) // 2 :]]


def _edge_batch(node: np.ndarray, neighbour: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(node), pa.array(neighbour), pa.array(distance.astype(np.float32))]
    return pa.RecordBatch.from_arrays(columns, ["node", "neighbour", "distance"])


def _tree(codes: DataFrame, n: int, seed: int, neighbours: int) -> DataFrame:
    """Edges between near vectors that one random partition tree puts into the same leaf."""

    def along_direction(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = decoded(batch.column("code"), np.float16).astype(np.float32)
            side = x @ np.random.default_rng(seed).standard_normal(x.shape[1]) if len(x) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side.astype(np.float64))], ["vec_id", "code", "side"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("vec_id").to_numpy(), decoded(b.column("code"), np.float16)) for b in batches if len(b)]
        if not parts:
            return
        ids, x = (np.concatenate(column) for column in zip(*parts, strict=True))
        x = x.astype(np.float32)
        for leaf in _leaves(x, np.random.default_rng(seed)):
            distance, count = square_distances(x[leaf]), min(neighbours, len(leaf) - 1)
            near = np.argpartition(distance, count - 1, 1)[:, :count] if count else np.empty((len(leaf), 0), int)
            yield _edge_batch(np.repeat(ids[leaf], count), ids[leaf][near.ravel()], np.take_along_axis(distance, near, 1).ravel())

    if n <= TASK_VECTORS:
        dealt = codes.coalesce(1)
    else:  # the hash tells equal vectors apart, so that they fill tasks evenly too
        keyed = codes.mapInArrow(along_direction, "vec_id long, code binary, side double")
        dealt = keyed.repartitionByRange(-(-n // TASK_VECTORS), "side", F.xxhash64("vec_id"))
    return dealt.select("vec_id", "code").mapInArrow(compare, EDGES)


def _first_edges(node: np.ndarray, neighbour: np.ndarray, distance: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Each node's ``count`` nearest neighbours once each; no others of these edges can enter the graph."""
    order = np.lexsort((distance, neighbour, node))
    node, neighbour, distance = node[order], neighbour[order], distance[order]
    once = (np.diff(node, prepend=node[:1] - 1) != 0) | (np.diff(neighbour, prepend=neighbour[:1]) != 0)
    node, neighbour, distance = node[once], neighbour[once], distance[once]
    order = np.lexsort((neighbour, distance, node))
    node, neighbour, distance = node[order], neighbour[order], distance[order]
    kept = np.arange(len(node)) - np.searchsorted(node, node) < count
    return node[kept], neighbour[kept], distance[kept]


def _neighbours_of_neighbours(graph: DataFrame, codes: DataFrame, neighbours: int) -> DataFrame:
    """Edges between vectors that share a neighbour and are nearer than the farthest one each has so far."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, ends = batch.column("members").flatten(), np.cumsum(batch.column("size").to_numpy())
            ids, reach = (members.field(name).to_numpy() for name in ("member", "reach"))
            x, found = decoded(members.field("code"), np.float16).astype(np.float32), []
            for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
                distance = square_distances(x[start:end])
                a, b = np.nonzero(distance < reach[start:end, None])
                found.append((ids[start + a], ids[start + b], distance[a, b]))
            if found:
                yield _edge_batch(*_first_edges(*map(np.concatenate, zip(*found, strict=True)), neighbours))

    ahead = graph.select(F.col("neighbour").alias("member"), F.col("node").alias("pivot"))
    back = _nearest(graph, "neighbour", ["distance", "node"], neighbours).select(F.col("node").alias("member"), F.col("neighbour").alias("pivot"))
    # A list that isn't full takes any neighbour.
    full = F.when(F.count("*") == neighbours, F.max("distance")).otherwise(float("inf")).cast("float")
    known = codes.join(graph.groupBy(F.col("node").alias("vec_id")).agg(full.alias("reach")), "vec_id")
    members = ahead.unionByName(back).distinct().join(known.withColumnRenamed("vec_id", "member"), "member")
    lists = members.groupBy("pivot").agg(F.collect_list(F.struct("member", "reach", "code")).alias("members"))
    return lists.select("members", F.size("members").alias("size")).mapInArrow(compare, EDGES)


def build_graph(vectors: DataFrame, folder: str, neighbours: int = 30, most_rounds: int = 12) -> DataFrame:
    """(node, neighbour, distance) of the ``neighbours`` nearest known vectors of each, distances squared."""
    spark = vectors.sparkSession
    stats = vectors.agg(F.count("*").alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).first()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector")) / stats.most
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), encoded(x.astype(np.float16))], ["vec_id", "code"])

    # Half precision is enough to build the graph; a search measures the vectors themselves.
    codes = _stored(vectors.mapInArrow(encode, "vec_id long, code binary"), f"{folder}/codes")
    with settings(spark, {ROWS_PER_BATCH: "1000"}):
        edges = _tree(codes, stats.n, 0, neighbours)
        for seed in range(1, TREES if stats.n > LEAF_VECTORS else 1):
            edges = edges.unionByName(_tree(codes, stats.n, seed, neighbours))

        def best(edges: DataFrame) -> DataFrame:
            edges = edges.groupBy("node", "neighbour").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
            return _nearest(edges, "node", ["distance", "neighbour"], neighbours)

        graph = _stored(best(edges.withColumn("fresh", F.lit(1))), f"{folder}/graph-0")
        for step in range(1, most_rounds + 1 if stats.n > LEAF_VECTORS else 1):
            found = _neighbours_of_neighbours(graph, codes, neighbours)
            both = graph.withColumn("fresh", F.lit(0)).unionByName(found.withColumn("fresh", F.lit(1)))
            graph = _stored(best(both), f"{folder}/graph-{step}")
            if graph.agg(F.avg("fresh")).first()[0] < SETTLED:
                break
    return graph.drop("fresh")


def _measured(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``pairs`` (query_id, vec_id) with the Euclidean distance of their vectors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch.column("vector")) - matrix(batch.column("query")) if len(batch) else np.empty((0, 1))
            score = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(score)], ["query_id", "vec_id", "score"])

    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    joined = pairs.join(vectors, "vec_id").join(queries, "query_id")
    return joined.select("query_id", "vec_id", "vector", "query").mapInArrow(measure, "query_id long, vec_id long, score double")


def search_graph(vectors: DataFrame, graph: DataFrame, queries: DataFrame, folder: str, beam: int = 200) -> DataFrame:
    """(query_id, vec_id, score): the ``beam`` nearest vectors that each query's walk from its own place finds."""
    lists = _stored(graph.groupBy("node").agg(F.collect_list("neighbour").alias("near")), f"{folder}/lists")
    ahead = queries.select(F.col("vec_id").alias("query_id"), "vec_id")
    found, step = None, 0
    while True:
        near = ahead.join(lists, ahead.vec_id == lists.node).select("query_id", F.explode("near").alias("vec_id"))
        new = near.where("query_id <> vec_id").distinct()
        if found is not None:
            new = new.join(found, ["query_id", "vec_id"], "left_anti")
        scored = _measured(new, vectors, queries).withColumn("step", F.lit(step))
        scored = scored if found is None else found.unionByName(scored)
        found = _stored(_nearest(scored, "query_id", ["score", "vec_id"], beam), f"{folder}/found-{step}")
        ahead = found.where(F.col("step") == step).select("query_id", "vec_id")
        if ahead.isEmpty():
            return found.drop("step")
        step += 1


def nearest_vectors(vectors: DataFrame, is_query: Callable[[Column], Column], count: int = 10, neighbours: int = 30,
                    beam: int = 200) -> DataFrame:
    """The ``count`` nearest vectors found for each vector (vec_id, embedding) whose id ``is_query`` accepts.

    Returns query_id, rank, vec_id and score, the Euclidean distance of the original vectors; ties go to the
    smaller vec_id. A query is no neighbour of itself. See :func:`usable_vectors` for the rows that take part.
    """
    folder = new_work_folder(vectors.sparkSession, "neighbours")
    vectors = _stored(usable_vectors(vectors), f"{folder}/vectors")
    graph = build_graph(vectors, folder, neighbours)
    found = search_graph(vectors, graph, vectors.where(is_query(F.col("vec_id"))), folder, max(beam, count))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
