"""Nearest vectors by learned partitions.

1. On a bounded sample, each vector's nearest neighbours form a graph. It is
   halved again and again, each time where few neighbours part, into
   partitions of equal size.
2. A small classifier learns where a vector's neighbours lie. It sends every
   stored vector to its most probable partition and each query to several.
3. Queries are compared with all vectors of their partitions, in blocks. How
   many partitions a query visits is set on the sample, by the share of true
   neighbours that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import table_path

SAMPLE = 8192
PARTITION_ROWS = 2048
MOST_PARTITIONS = 128
NEIGHBOURS = 10
# The share of the sample's true neighbours that visited partitions must hold.
LEAST_RECALL = 0.95
BLOCK_ROWS = 4096


def nearest(unit: np.ndarray, count: int) -> np.ndarray:
    """Rows of the ``count`` nearest other vectors of each unit vector, in blocks."""
    out = np.empty((len(unit), count), np.int64)
    for at in range(0, len(unit), 512):
        near = unit[at:at + 512] @ unit.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out[at:at + 512] = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return out


def halve(graph: np.ndarray, rows: np.ndarray, rounds: int = 60) -> np.ndarray:
    """True for one half of ``rows``, cutting few links of the neighbour graph.

    Averaging numbers over neighbours keeps the slowest change across the
    graph; its median parts the rows into equal halves.
    """
    place = np.full(len(graph), -1)
    place[rows] = np.arange(len(rows))
    source = np.repeat(np.arange(len(rows)), graph.shape[1])
    target = place[graph[rows].ravel()]
    source, target = source[target >= 0], target[target >= 0]
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    degree = np.bincount(source, minlength=len(rows)) + 1.0
    value = np.random.default_rng(len(rows)).standard_normal(len(rows))
    for _ in range(rounds):
        value -= (value * degree).sum() / degree.sum()
        value /= np.abs(value).max() + 1e-12
        value = (value + np.bincount(source, value[target], len(rows))) / degree
    half = np.zeros(len(rows), bool)
    half[np.argsort(value, kind="stable")[len(rows) // 2:]] = True
    return half


def partition_graph(graph: np.ndarray, partitions: int) -> np.ndarray:
    """A partition for each row; ``partitions`` is a power of two."""
    part = np.zeros(len(graph), np.int64)
    while part.max(initial=0) + 1 < partitions:
        for p in range(part.max() + 1):
            rows = np.flatnonzero(part == p)
            part[rows] = 2 * p + halve(graph, rows)
    return part


def learn_router(unit: np.ndarray, graph: np.ndarray, part: np.ndarray, partitions: int,
                 steps: int = 150) -> np.ndarray:
    """Weights of a softmax classifier for the partitions of a vector's neighbours."""
    target = np.zeros((len(unit), partitions), np.float32)
    for column in np.concatenate([part[:, None], part[graph]], axis=1).T:
        target[np.arange(len(unit)), column] += 1 / (graph.shape[1] + 1)
    inputs = np.concatenate([unit, np.ones((len(unit), 1))], axis=1).astype(np.float32)
    weights = np.zeros((inputs.shape[1], partitions), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = inputs @ weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (scores / scores.sum(axis=1, keepdims=True) - target) / len(unit)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def route(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Partitions of each vector, most probable first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ weights[:-1].astype(np.float64) + weights[-1]
    return np.argsort(-scores, axis=1, kind="stable")


def learn_partitions(sample: np.ndarray, rows: int) -> tuple[np.ndarray, int]:
    """The router for a table of ``rows`` vectors, and how many partitions a query visits."""
    wanted = max(1, min(rows // PARTITION_ROWS, MOST_PARTITIONS, len(sample) // 32))
    partitions = 1 << (wanted.bit_length() - 1)
    if partitions == 1:
        return np.zeros((sample.shape[1] + 1, 1), np.float32), 1
    unit = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(np.float32)
    graph = nearest(unit, min(NEIGHBOURS, len(unit) - 1))
    weights = learn_router(unit, graph, partition_graph(graph, partitions), partitions)
    ranked = route(weights, sample)
    home = ranked[:, 0][graph]
    held = np.array([(home == ranked[:, i:i + 1]).mean() for i in range(partitions)]).cumsum()
    return weights, 1 + int(np.searchsorted(held, LEAST_RECALL - 1e-9))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _best(queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          count: int) -> Iterator[tuple[int, int, float]]:
    """The ``count`` nearest rows of each query by exact cosine, ties to smaller ids.

    Of equal vectors, only the smallest ids can be among the nearest, so
    large groups of copies are cut to ``count`` + 1 rows first.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    _, copy = np.unique(vectors, axis=0, return_inverse=True)
    copy = copy.ravel()
    grouped = np.argsort(copy, kind="stable")
    first = np.searchsorted(copy[grouped], np.arange(copy.max() + 1))
    keep = np.sort(grouped[np.arange(len(copy)) - first[copy[grouped]] <= count])
    vectors, ids = vectors[keep], ids[keep]
    sizes = np.sqrt((vectors * vectors).sum(axis=1))
    for at in range(0, len(queries), 256):
        block, own = queries[at:at + 256], keys[at:at + 256]
        near = (block @ vectors.T) / sizes
        near[own[:, None] == ids] = -np.inf
        # A margin for rounding; the few rows above it are measured one by one.
        depth = min(count, near.shape[1])
        least = np.partition(near, near.shape[1] - depth, axis=1)[:, near.shape[1] - depth]
        length = np.sqrt((block * block).sum(axis=1))
        query, row = np.nonzero((near >= (least - 1e-9 * length)[:, None]) & np.isfinite(near))
        score = (block[query] * vectors[row]).sum(axis=1) / (length[query] * sizes[row])
        ranked = np.lexsort((ids[row], -score, query))
        query, row, score = query[ranked], row[ranked], score[ranked]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        for q, r, s in zip(own[query[place < count]], ids[row[place < count]],
                           score[place < count]):
            yield int(q), int(r), float(s)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """Each query's nearest other rows: query_id, rank (from 1), vec_id and score.

    ``score`` is the cosine in double precision. Vectors that are null, zero,
    of another length than most, or that hold null or non-finite numbers take
    no part, nor do rows with a null id.
    """
    value = F.col(vector).cast("array<double>")
    valid = materialize(
        vectors.where(is_query.isNotNull()).select(
            F.col(vec_id).cast("long").alias("vec_id"), value.alias("vector"),
            is_query.alias("is_query"), F.size(value).alias("width"))
        .where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
               & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                          & (F.abs(x) < float("inf")))))
    most = valid.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if most is None:
        return valid.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, "
                                                      "score double")
    width, rows = most["width"], most["count"]
    valid = valid.where(F.col("width") == width)
    chance = min(1.0, SAMPLE / rows)
    drawn = valid.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < chance * float(1 << 40)) \
        .orderBy("vec_id").limit(2 * SAMPLE).select("vector").toArrow()
    sample = _matrix(drawn["vector"], width) if len(drawn) else np.ones((1, width))
    weights, visits = learn_partitions(sample, rows)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = route(weights, _matrix(batch["vector"], width))
            own = pa.array(ranked[:, 0].astype(np.int32))
            visited = [r[:visits].tolist() if q else [] for r, q in
                       zip(ranked, batch["is_query"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["vec_id", "vector"]).columns, own,
                 pa.array(visited, pa.list_(pa.int32()))], ["vec_id", "vector", "part", "visited"])

    placed = materialize(valid.mapInArrow(
        assign, "vec_id long, vector array<double>, part int, visited array<int>"))
    # Large partitions are searched in blocks, each by all queries that visit the partition.
    blocks = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int")
                                        .alias("blocks"))
    stored = placed.join(F.broadcast(blocks), "part").select(
        "part", F.pmod(F.hash("vec_id"), F.col("blocks")).alias("block"), "vec_id", "vector")
    asked = (placed.select(F.explode("visited").alias("part"), F.col("vec_id").alias("query_id"),
                           F.col("vector").alias("query"))
             .join(F.broadcast(blocks), "part")
             .select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     "query_id", "query"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(_best(_matrix(queries["query"], width), queries["query_id"].to_numpy(),
                           _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), count)) \
            if len(queries) and len(rows) else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(),
                                                                  pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = (asked.groupBy("part", "block").cogroup(stored.groupBy("part", "block"))
             .applyInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
