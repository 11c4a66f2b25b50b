"""Approximate nearest neighbours by largest inner product, on robust-pruned graphs.

Vectors are dealt to shards of bounded size, and each shard gets a directed graph. A
point's neighbours are proposed by a greedy search for it in the graph so far, and
pruned: a candidate stays only if no neighbour already kept is much closer to it than
the point is, which keeps edges in all directions. A query is a beam search in every
shard; the best of all shards are ranked by their exact inner product.

One more coordinate makes all vectors of a shard equally long. Then the nearest
points are those with the largest inner product.

Equal vectors of a shard are one point with several ids. As points of their own, they
would make each other superfluous as neighbours, and searches would miss most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import save_shared
from reelstat.sources.tables import read_table

#: Vectors that a task holds at once. Every query visits every shard, so they are large.
SHARD_ROWS = 65_536
#: Smaller shards than this would only add searches.
_LEAST_SHARD_ROWS = 4096
DEGREE = 32
BUILD_BEAM, SEARCH_BEAM = 64, 128
#: How much closer a kept neighbour must be to a candidate to make it superfluous (squared distances).
RELAXATION = 1.44
#: Points that a search expands at once, and searches that advance together.
_EXPAND, _TOGETHER = 4, 256

_INDEX = "shard int, dims int, ids binary, copies binary, vectors binary, graph binary"


def usable(vector: F.Column) -> F.Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _entries(n: int, beam: int) -> np.ndarray:
    return np.unique(np.linspace(0, n - 1, min(n, beam)).astype(np.int64))


def search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the `beam` nearest points found and their squared distances, nearest first.

    Places that stay empty have an infinite distance. The search starts at `beam`
    points spread over the shard, so a shard with no more points is searched whole.
    """
    n, squares = len(queries), np.einsum("nd,nd->n", points, points)
    row = np.arange(n)[:, None]
    seen = np.zeros((n, len(points)), dtype=bool)
    start = _entries(len(points), beam)
    seen[:, start] = True
    ids = np.broadcast_to(start, (n, len(start)))
    far = squares[start] - 2 * queries @ points[start].T
    done = np.zeros(ids.shape, dtype=bool)
    while True:
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, done = ids[row, order], far[row, order], done[row, order]
        done |= np.isinf(far)
        if done.all():
            break
        chosen = np.argsort(done, axis=1, kind="stable")[:, :_EXPAND]
        near = graph[ids[row, chosen]].reshape(n, -1)
        near[np.repeat(done[row, chosen], graph.shape[1], axis=1)] = -1
        done[row, chosen] = True
        near.sort(axis=1)
        new = (near >= 0) & ~seen[row, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        at, column = np.nonzero(new)
        point = near[at, column]
        seen[at, point] = True
        found = np.full(near.shape, np.inf, dtype=np.float32)
        found[at, column] = squares[point] - 2 * np.einsum("nd,nd->n", points[point], queries[at])
        ids, far = np.concatenate([ids, near], axis=1), np.concatenate([far, found], axis=1)
        done = np.concatenate([done, np.zeros(near.shape, dtype=bool)], axis=1)
    return ids, far + np.einsum("nd,nd->n", queries, queries)[:, None]


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each point in `own` from its row of candidates; -1 fills up."""
    candidates = np.sort(candidates, axis=1)
    bad = (candidates < 0) | (candidates == own[:, None])
    bad[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    vectors = points[candidates]
    far = ((vectors - points[own][:, None]) ** 2).sum(axis=2)
    far[bad] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    row = np.arange(len(own))[:, None]
    candidates, far, vectors = candidates[row, order], far[row, order], vectors[row, order]
    squares = (vectors ** 2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    alive, kept = np.isfinite(far), np.full((len(own), DEGREE), -1, dtype=np.int64)
    every = np.arange(len(own))
    for i in range(min(DEGREE, candidates.shape[1])):
        next_one = alive.argmax(axis=1)
        has = alive[every, next_one]
        if not has.any():
            break
        kept[has, i] = candidates[every, next_one][has]
        alive &= RELAXATION * between[every, next_one] > far
        alive[every, next_one] = False
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point; -1 fills up rows with fewer than DEGREE."""
    rng, n = np.random.default_rng(0), len(points)
    graph = np.full((n, DEGREE), -1, dtype=np.int64)
    graph[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    order = rng.permutation(n)
    for begin in range(0, n, _TOGETHER):
        own = order[begin: begin + _TOGETHER]
        found, far = search(points, graph, points[own], BUILD_BEAM)
        found = np.where(np.isinf(far), -1, found)
        graph[own] = prune(points, own, np.concatenate([found, graph[own]], axis=1))
        # The way back: each new neighbour considers the point, too.
        source, target = np.repeat(own, DEGREE), graph[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        changed, first, count = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(changed), count.max(initial=0)), -1, dtype=np.int64)
        incoming[np.repeat(np.arange(len(changed)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        # Pruning compares all candidates of a row, so points with few of them go together.
        by_count = np.argsort(count, kind="stable")
        for i in range(0, len(changed), _TOGETHER):
            at = by_count[i:i + _TOGETHER]
            some = changed[at]
            graph[some] = prune(points, some, np.concatenate([graph[some], incoming[at, :count[at[-1]]]], axis=1))
    return graph


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard of `vectors` (vec_id, embedding): its distinct vectors and their graph.

    `ids` holds the ids of each vector in turn, smallest first, and `copies` their numbers.
    Unusable vectors are left out. Vectors of different lengths never share a shard.
    """
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.size("embedding").alias("dims"))
    n, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = 1 + max(n // SHARD_ROWS, min(n // _LEAST_SHARD_ROWS, cores - 1))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        # Adding 0 makes -0 equal to 0 in its bytes, too.
        raw = np.stack(shard["embedding"].to_numpy()).astype(np.float32) + np.float32(0)
        point, _ = pd.factorize(pd.Series([vector.tobytes() for vector in raw], dtype=object))
        by_point, copies = np.argsort(point, kind="stable"), np.bincount(point).astype(np.int32)
        raw = raw[by_point[np.cumsum(copies) - copies]]
        graph = build_graph(_lengthened(raw)).astype(np.int32)
        return pd.DataFrame({"shard": [shard["shard"].iloc[0]], "dims": [raw.shape[1]], "graph": [graph.tobytes()],
                             "ids": [shard["vec_id"].to_numpy(np.int64)[by_point].tobytes()],
                             "copies": [copies.tobytes()], "vectors": [raw.tobytes()]})

    def build_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, shard in pd.concat([pd.DataFrame({"dims": []}), *frames]).groupby("dims"):
            yield build(shard)

    # Every shard gets a task of its own.
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return save_shared(dealt.repartitionById(shards, "shard").mapInPandas(build_all, _INDEX), "vector-index")


class Shard:
    """One row of the index, unpacked."""

    def __init__(self, row: dict) -> None:
        self.ids, self.copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int32)
        self.first = np.cumsum(self.copies) - self.copies
        raw = np.frombuffer(row["vectors"], np.float32).reshape(len(self.copies), -1)
        self.points, self.exact = _lengthened(raw), raw.astype(np.float64)
        self.graph = np.frombuffer(row["graph"], np.int32).reshape(len(self.copies), -1)

    def nearest(self, own: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of queries, of their `k` nearest vectors found here, and the scores."""
        long = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
        found, far = search(self.points, self.graph, long, max(SEARCH_BEAM, 2 * k))
        score = np.einsum("qbd,qd->qb", self.exact[found], wanted)
        score[np.isinf(far)] = -np.inf
        # Besides the query itself, the k best are among the k + 1 smallest ids of the k + 1 best vectors.
        row, copy = np.arange(len(wanted))[:, None], np.arange(min(k + 1, self.copies.max()))
        best = np.lexsort((self.ids[self.first[found]], -score), axis=1)[:, :k + 1]
        found, score = found[row, best][:, :, None], score[row, best][:, :, None]
        there = copy < self.copies[found]
        near = self.ids[np.where(there, self.first[found] + copy, 0)]
        score = np.where(there & (near != own[:, None, None]), score, -np.inf).reshape(len(wanted), -1)
        near = near.reshape(len(wanted), -1)
        best = np.lexsort((near, -score), axis=1)[:, :k]
        query, near, score = np.repeat(own, best.shape[1]), near[row, best].ravel(), score[row, best].ravel()
        return query[score > -np.inf], near[score > -np.inf], score[score > -np.inf]


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its `k` nearest vectors found.

    A query never finds its own id. Ties go to the smaller id. Scores are inner
    products in double precision. Unusable queries, and those of a length that the
    index lacks, find nothing.
    """
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    queries = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.size("embedding").alias("dims"),
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    # Queries go to the shards. A task reads its shard first, and holds only that.
    visits = index.unionByName(queries, allowMissingColumns=True).repartitionById(shards, "shard")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            held |= {row["dims"]: Shard(row) for row in batch.filter(batch["query_id"].is_null()).to_pylist()}
            for dims, shard in held.items():
                asked = batch.filter(pc.and_(batch["query_id"].is_valid(), pc.equal(batch["dims"], dims)))
                own, wanted = asked["query_id"].to_numpy(), asked["embedding"].flatten().to_numpy().reshape(-1, dims).astype(np.float64)
                for i in range(0, len(own), _TOGETHER):
                    found = shard.nearest(own[i:i + _TOGETHER], wanted[i:i + _TOGETHER], k)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    found = visits.sortWithinPartitions(F.col("query_id").asc_nulls_first()).mapInArrow(find, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"))
