"""Approximate nearest neighbours on a graph built by NN-descent.

The graph links every vector to its nearest known others.  It starts from
blocks of vectors that lie on the same side of random planes.  Each round
then compares the neighbours of every vector, linked either way, with each
other: neighbours of a neighbour are likely neighbours.  A query walks the
graph greedily, from its nearest landmarks to the neighbours of the best
vectors found so far.

Equal vectors are one node, so copies neither crowd out other neighbours nor
gather in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.llm.scratch import written

BLOCK = 256
_NEAR = "id long, other long, far float"


def distance(a: str, b: str) -> Column:
    """Euclidean distance of two array columns, in double precision."""
    squares = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2.0))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and has finite parts only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite
                         & F.exists("vector", lambda x: x != 0))


def node(vector: str) -> Column:
    """The id of the node that stands for all copies of a vector."""
    return F.xxhash64(vector)


def _nearest(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of, and distances to, the `count` nearest other rows of each."""
    squares = (points ** 2).sum(axis=1)
    far = np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0)
    np.fill_diagonal(far, np.inf)
    count = min(count, len(points) - 1)
    near = np.argpartition(far, count - 1, axis=1)[:, :count]
    return near, np.sqrt(np.take_along_axis(far, near, axis=1))


def _pairs(ids: np.ndarray, points: np.ndarray, count: int, within: np.ndarray | None = None) -> pa.RecordBatch:
    if len(ids) < 2:
        ids, near, far = ids[:0], np.zeros((0, 1), np.int64), np.zeros((0, 1))
    else:
        near, far = _nearest(points, count)
    closer = np.ones(far.shape, dtype=bool) if within is None or not len(ids) else far < within[:, None]
    own = np.repeat(ids, near.shape[1]).reshape(near.shape)
    return pa.RecordBatch.from_arrays([pa.array(own[closer]), pa.array(ids[near][closer] if len(ids) else own[closer]),
                                       pa.array(far[closer].astype(np.float32))], names=["id", "other", "far"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _first_pairs(nodes: DataFrame, width: int, degree: int, orders: int, seed: int) -> DataFrame:
    """Neighbours within blocks of vectors.  Each of `orders` orders sorts
    the vectors by the sides of 16 random planes on which they lie."""
    planes = np.random.default_rng(seed).normal(size=(orders, 16, width))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"))
            points = points - points.mean(axis=1, keepdims=True)
            for order, own in enumerate(planes):
                code = ((points @ own.T) > 0) @ (1 << np.arange(16)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), order)), pa.array(code.astype(np.int64)),
                     batch.column("id"), batch.column("vector")], names=["turn", "code", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(max(0, min(at, len(batch) - BLOCK)), BLOCK)
                yield _pairs(part.column("id").to_numpy(), _matrix(part.column("vector")), degree)

    return (nodes.mapInArrow(sides, "turn long, code long, id long, vector array<float>")
            .repartitionByRange("turn", "code", "id").sortWithinPartitions("turn", "code", "id")
            .select("id", "vector").mapInArrow(compare, _NEAR))


def _best(pairs: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy("far", "other")
    return (pairs.groupBy("id", "other").agg(F.min("far").alias("far"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place"))


def build_graph(nodes: DataFrame, degree: int = 20, rounds: int = 3, orders: int = 4, seed: int = 7) -> DataFrame:
    """Links (id, other, far) from each of `nodes` (id, vector) to about
    `degree` of its nearest others.  Vectors must be usable and different."""
    first = nodes.select(F.size("vector")).first()
    graph = written(_best(_first_pairs(nodes, first[0] if first else 1, degree, orders, seed), degree), "graph")

    def join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                values = members.values
                yield _pairs(values.field("id").to_numpy(), _matrix(values.field("vector")), degree // 2,
                             values.field("within").to_numpy())

    for _ in range(rounds):
        within = graph.groupBy("id").agg(F.max("far").alias("within"))
        known = nodes.join(within, "id")
        both = graph.unionAll(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "far"))
        members = (_best(both, degree + degree // 2).select(F.col("id").alias("around"), F.col("other").alias("id"))
                   .join(known, "id").groupBy("around")
                   .agg(F.collect_list(F.struct("id", "vector", "within")).alias("members")))
        closer = members.select("members").mapInArrow(join_locally, _NEAR)
        graph = written(_best(graph.unionAll(closer), degree), "graph")
    return graph


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, count: int, width: int = 256,
           landmarks: int = 1024) -> DataFrame:
    """(query, id, far): about the `count` nearest of `nodes` for each of
    `queries` (query, point).  Walks start at the query's own node, if it has
    one, and at the nearest of `landmarks` nodes, which are sampled by a hash
    of their id.  A walk ends when the links of its `width` best nodes, in
    either direction, have all been followed."""
    sample = nodes.orderBy(F.xxhash64("id"), "id").limit(landmarks).collect()
    ids, points = np.array([r["id"] for r in sample], dtype=np.int64), np.array([r["vector"] for r in sample], dtype=float)
    links = written(graph.select("id", "other").unionAll(graph.select("other", "id")).distinct(), "links")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(ids):
                continue
            far = ((points ** 2).sum(axis=1) - 2 * _matrix(batch.column("point")) @ points.T)
            near = np.argsort(far, axis=1)[:, :8]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("query").to_numpy(), near.shape[1])),
                                              pa.array(ids[near].ravel())], names=["query", "id"])

    def measured(pairs: DataFrame) -> DataFrame:
        return written(pairs.join(nodes, "id").join(queries, "query")
                       .select("query", "id", distance("point", "vector").alias("far")), "walk")

    own = queries.select("query", node("point").alias("id"))
    found = measured(queries.mapInArrow(enter, "query long, id long").unionAll(own).distinct())
    used = found.select("query", "id").limit(0)
    order = Window.partitionBy("query").orderBy("far", "id")
    while True:
        best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(width, count))
        chosen = written(best.select("query", "id").join(used, ["query", "id"], "left_anti"), "step")
        if chosen.isEmpty():
            break
        used = used.unionAll(chosen)
        onward = (chosen.join(links, "id").select("query", F.col("other").alias("id")).distinct()
                  .join(found, ["query", "id"], "left_anti"))
        found = found.unionAll(measured(onward))
    return (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
            .select("query", "id", "far"))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The `count` nearest of `vectors` (id, vector) to each of `queries`
    (id, vector), without the row that has the query's own id.

    Returns query_id, rank (from 1), id and score (Euclidean distance), ties
    by smaller id; fewer rows if there are fewer vectors.  Null and zero
    vectors and those with null or non-finite parts take no part on either
    side.  All vectors must have one length and ids must be whole numbers.
    Rows that repeat an id are one candidate for each different vector.
    """
    kept = usable(vectors.select(F.col("id").cast("long").alias("id"), "vector")).distinct()
    # A copy of a vector is its node's member; only the first count + 1 members can be among the nearest.
    alike = Window.partitionBy("vector").orderBy("id")
    members = written(kept.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= count + 1), "members")
    members = members.withColumn("node", node("vector"))
    nodes = written(members.where("place = 1").select(F.col("node").alias("id"), "vector"), "nodes")
    graph = build_graph(nodes)
    asked = written(usable(queries.select(F.col("id").cast("long").alias("id"), "vector")).distinct()
                    .select(F.col("id").alias("query"), F.col("vector").alias("point")), "queries")
    found = search(nodes, graph, asked, count + 1)
    order = Window.partitionBy("query").orderBy("far", "id")
    return (found.withColumnRenamed("id", "node").join(members.select("node", "id"), "node")
            .where("id <> query").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select(F.col("query").alias("query_id"), "rank", "id", F.col("far").alias("score")))
