"""Nearest neighbours by inner product, searched in learned partitions.

On a bounded sample of vectors a neighbour graph is built and cut into equal
parts by repeated spectral bisection, so that neighbours stay together.  A
small classifier learns which part a vector's neighbours lie in; it puts every
row into its likeliest partition and sends every query to its likeliest few.
There the query meets all rows, and exact inner products decide.

The number of partitions doubles whenever the table grows fourfold, up to what
the sample can tell apart, so that a query of well separated vectors meets ever
smaller shares of the table.  How many partitions a query visits is measured, not assumed: for a fixed number
of queries the true neighbours among all rows are found by brute force, and the
fewest visits are taken with which ``RECALL`` of them are met.  A query that
meets fewer rows than asked for visits all partitions.

A partition's rows and queries are cut into blocks of bounded size, so that
neither a popular partition nor a vector repeated millions of times meets in one
task.

Nulls and odd rows: vectors that are null, all zero, of an unusual length, or
hold null or non-finite numbers take no part, nor do rows with a null
``vec_id``.  A query never finds rows of its own ``vec_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import read_table, stored

SAMPLE = 4_096
PARTITIONS = 32
ROWS_PER_GROWTH = 65_536
RECALL = 0.95
MEASURED_QUERIES = 256
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 2_048
GRAPH_NEIGHBOURS = 16


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each vector's ``k`` nearest others by inner product."""
    found = []
    for at in range(0, len(vectors), 512):
        scores = vectors[at:at + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def _cut_in_half(members: np.ndarray, graph: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split a part of the graph into two equal halves with few edges between them."""
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    near = place[graph[members]]
    inside = near >= 0
    src, dst = np.repeat(np.arange(len(members)), inside.sum(axis=1)), near[inside]
    degree = np.bincount(src, minlength=len(members)) + np.bincount(dst, minlength=len(members)) + 1.0
    x = rng.normal(size=len(members))
    for _ in range(40):
        # Smoothing along edges, with the trivial constant solution taken out, leaves the graph's main divide.
        x = x - (x * degree).sum() / degree.sum()
        x = (x + np.bincount(src, x[dst], len(x)) + np.bincount(dst, x[src], len(x))) / degree
        x /= np.abs(x).max() + 1e-300
    upper = np.zeros(len(members), dtype=bool)
    upper[np.argsort(x, kind="stable")[len(members) // 2:]] = True
    return upper


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 5) -> np.ndarray:
    """Number the graph's nodes by parts of equal size; ``parts`` is a power of two."""
    rng, part = np.random.default_rng(seed), np.zeros(len(graph), dtype=np.int64)
    for _ in range(parts.bit_length() - 1):
        split = part * 2
        for p in np.unique(part):
            members = np.flatnonzero(part == p)
            split[members] += _cut_in_half(members, graph, rng)
        part = split
    return part


def partitions_for(rows: int) -> int:
    """``PARTITIONS``, doubled for each fourfold of ``ROWS_PER_GROWTH`` rows, with at least eight sampled vectors in each."""
    doublings = max(0, (rows // ROWS_PER_GROWTH).bit_length() - 1) // 2
    return min(PARTITIONS << doublings, max(PARTITIONS, SAMPLE // 8))


class Router:
    """A softmax classifier from a vector to the partitions its neighbours lie in."""

    def __init__(self, vectors: np.ndarray, parts: int = PARTITIONS, steps: int = 400):
        self.scale = 1 / max(np.linalg.norm(vectors, axis=1).mean(), 1e-300) if len(vectors) else 1.0
        k = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
        self.parts = parts if len(vectors) >= 8 * parts else 1
        self.weights = np.zeros((vectors.shape[1] + 1, self.parts))
        if self.parts == 1:
            return
        graph = _neighbour_graph(vectors, k)
        part = balanced_parts(graph, self.parts)
        aims = np.zeros((len(vectors), self.parts))
        np.add.at(aims, (np.repeat(np.arange(len(vectors)), k), part[graph].ravel()), 0.5 / k)
        aims[np.arange(len(vectors)), part] += 0.5
        inputs = self._inputs(vectors)
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            speed = 0.9 * speed + inputs.T @ (aims - self._softmax(inputs)) / len(vectors)
            self.weights += 4.0 * speed

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([vectors * self.scale, np.full((len(vectors), 1), 0.1)], axis=1)

    def _softmax(self, inputs: np.ndarray) -> np.ndarray:
        scores = inputs @ self.weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions for each vector, the likeliest first."""
        return np.argsort(-(self._inputs(vectors) @ self.weights), axis=1, kind="stable").astype(np.int32)


def _routed(vectors: DataFrame, router) -> DataFrame:
    """Add ``route``: the likeliest partition of each vector, and for a query all others after it."""
    def batches(parts):
        for b in parts:
            if not b.num_rows:
                continue
            order = router.value.order(_matrix(b.column("vector")))
            asks = b.column("asks").to_numpy(zero_copy_only=False)
            lengths = np.where(asks, order.shape[1], 1)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            route = order[np.arange(order.shape[1]) < lengths[:, None]]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(offsets, pa.array(route))],
                                             names=[*b.schema.names, "route"])

    return vectors.mapInArrow(batches, "vec_id long, vector array<double>, asks boolean, route array<int>")


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest rows of one block, with ties for the last place decided by the smaller ``vec_id``."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and rows.num_rows:
        ids, matrix = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"))
        asked, wanted = queries.column("query_id").to_numpy(), _matrix(queries.column("wanted"))
        for at in range(0, len(asked), 256):
            block = wanted[at:at + 256] @ matrix.T
            block[asked[at:at + 256, None] == ids[None]] = -np.inf
            last = np.partition(block, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for i, (scores, limit) in enumerate(zip(block, last)):
                # Matrix products round differently from place to place; the final scores don't.
                near = np.flatnonzero((scores >= limit - 1e-9 * max(1.0, abs(limit))) & (scores > -np.inf))
                exact = (matrix[near] * wanted[at + i]).sum(axis=1)
                top = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(top), asked[at + i]), ids[near][top], exact[top]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _blocks(sizes: Column, block: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(sizes / block)).cast("int")


def _search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Exact top ``k`` among the rows of the partitions that each query visits.

    queries: query_id, vector, part (one row for each visit); rows: vec_id, vector, part.
    """
    sizes = rows.groupBy("part").agg(_blocks(F.count(F.lit(1)), BLOCK_ROWS).alias("row_blocks"))
    asked = queries.groupBy("part").agg(_blocks(F.count(F.lit(1)), BLOCK_QUERIES).alias("query_blocks"))
    grid = F.broadcast(stored(sizes.join(asked, "part"), "partition-blocks"))

    def celled(df: DataFrame, key: str, vector: str, own: str, other: str) -> DataFrame:
        mine, all_others = F.pmod(F.xxhash64(key), own), F.sequence(F.lit(0), F.col(other) - 1)
        placed = df.join(grid, "part").withColumn("_own", mine.cast("int")).withColumn("_other", F.explode(all_others))
        first, second = ("_own", "_other") if own == "row_blocks" else ("_other", "_own")
        return placed.select(F.col(key).alias(key), F.col("vector").alias(vector), F.xxhash64("part", first, second).alias("cell"))

    met = celled(queries, "query_id", "wanted", "query_blocks", "row_blocks").groupBy("cell").cogroup(
        celled(rows, "vec_id", "vector", "row_blocks", "query_blocks").groupBy("cell")).applyInArrow(
        lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) for the vectors that can be compared, in double precision."""
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"))
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (usual.n if usual else 0))


def _visits(rows: DataFrame, queries: DataFrame, k: int, parts: int, recall: float) -> int:
    """The fewest partitions to visit so that ``recall`` of the true neighbours of some queries are met."""
    few = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES)
    few = stored(few.select(F.col("vec_id").alias("query_id"), "vector", "route"), "measured-queries")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    true = _search(few.select("query_id", "vector", every), rows, k).join(rows.select("vec_id", "part"), "vec_id")
    places = true.join(few.select("query_id", "route"), "query_id").groupBy(
        F.array_position("route", F.col("part")).alias("visit")).count().collect()
    met, total = 0, sum(r["count"] for r in places)
    for r in sorted(places, key=lambda r: r.visit):
        met += r["count"]
        if met >= recall * total:
            return int(r.visit)
    return parts


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): each query row's ``k`` nearest other rows, the nearest first."""
    vectors = stored(usable_vectors(embeddings), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    fitted = _matrix(sample.column("vector")) if sample.num_rows else np.zeros((0, 1))
    learned = Router(fitted, partitions_for(vectors.count()))
    asking = vectors.withColumn("asks", F.coalesce(is_query, F.lit(False)))
    routed = stored(_routed(asking, embeddings.sparkSession.sparkContext.broadcast(learned)), "routed-vectors")
    rows = routed.select("vec_id", "vector", F.col("route")[0].alias("part"))
    queries = routed.where("asks")
    visits = _visits(rows, queries, k, learned.parts, recall)

    def visiting(chosen: DataFrame, n: int) -> DataFrame:
        return chosen.select(F.col("vec_id").alias("query_id"), "vector", F.explode(F.slice("route", 1, n)).alias("part"))

    found = stored(_search(visiting(queries, visits), rows, k), "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = stored(queries.join(full, "vec_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        again = _search(visiting(short, learned.parts), rows, k)
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
