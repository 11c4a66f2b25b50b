"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors are rounded down to whole numbers, so scores (inner products) are exact and
ties are real. They are dealt to shards, and every anchor visits every shard twice: first
for its positives, then for the negatives whose scores fit these.

A shard keeps its vectors dimension by dimension. A scan reads the dimensions in order
of the anchor's magnitude there, largest first. What the rest can still add to a
score lies between two sums that follow from each dimension's smallest and largest value.
These bounds rule out most rows long before the last dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that a task holds at once.
SHARD_ROWS = 131_072
#: With fewer vectors than this, another shard would not save time.
_LEAST_SHARD_ROWS = 1024
#: Dimensions read before rows are ruled out again.
_STEP = 4

_POSITIVES = "array<struct<positive_id: long, positive_score: long>>"


class Columns:
    """The vectors of a shard (rows of whole numbers), kept dimension by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.values = ids, labels, np.ascontiguousarray(vectors.T)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, open_rows: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of `rows` that stay open to the end, and their scores.

        `open_rows` gets the lowest and the highest possible score of each row and
        returns which of them may still be wanted.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        low, high = ends.sum(axis=1)
        score = np.zeros(len(rows), dtype=np.int64)
        for read, dimension in enumerate(order, 1):
            score += anchor[dimension] * self.values[dimension][rows]
            low, high = low - ends[0, read - 1], high - ends[1, read - 1]
            if read % _STEP == 0 or read == len(order):
                still = open_rows(score + low, score + high)
                rows, score = rows[still], score[still]
        return rows, score


def _at_least_kth(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the `k` best."""
    return high >= np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else np.ones(len(low), dtype=bool)


def _best(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def _positives(shard: Columns, anchor: dict, vector: np.ndarray, k: int) -> list[tuple]:
    rows = np.flatnonzero((shard.labels == anchor["label"]) & (shard.ids != anchor["vec_id"]))
    rows, score = shard.scan(vector, rows, lambda low, high: _at_least_kth(low, high, k))
    best = _best(shard.ids[rows], score, k)
    return [(anchor["vec_id"], i, s) for i, s in zip(shard.ids[rows[best]].tolist(), score[best].tolist())]


def _negatives(shard: Columns, anchor: dict, vector: np.ndarray, k: int, percent: int) -> list[tuple]:
    """The `k` best in the window below each positive."""
    tops = np.array(sorted({p["positive_score"] for p in anchor["positives"]}), dtype=np.int64)

    def open_rows(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(low), dtype=bool)
        for top in tops:
            inside = np.flatnonzero((100 * high >= percent * top) & (low <= top))
            # Rows that are surely in the window shut out those below the k-th of them.
            sure = low[inside][(100 * low[inside] >= percent * top) & (high[inside] <= top)]
            if len(sure) > k:
                inside = inside[high[inside] >= np.partition(sure, len(sure) - k)[len(sure) - k]]
            wanted[inside] = True
        return wanted

    rows, score = shard.scan(vector, np.flatnonzero(shard.labels != anchor["label"]), open_rows)
    found = []
    for positive in anchor["positives"]:
        top = positive["positive_score"]
        inside = np.flatnonzero((100 * score >= percent * top) & (score <= top))
        best = inside[_best(shard.ids[rows[inside]], score[inside], k)]
        found += [(anchor["vec_id"], positive["positive_id"], top, i, s)
                  for i, s in zip(shard.ids[rows[best]].tolist(), score[best].tolist())]
    return found


def _whole_numbers(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and rounded vectors of each length."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        values = np.floor(scale * vectors.take(pa.array(at)).flatten().to_numpy().astype(np.float64)).reshape(len(at), length)
        if np.abs(values).max(initial=0) > (2.0**63 / (100 * max(length, 1))) ** 0.5:
            raise ValueError("components are too large for exact scores")
        yield at, values.astype(np.int64)


def _shard(parts: list[pa.RecordBatch], scale: int) -> dict[int, Columns]:
    """Vectors by their length; of rows that share an id, the first."""
    if not parts:
        return {}
    rows = pa.Table.from_batches(parts).combine_chunks()
    ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
    first = np.unique(ids, return_index=True)[1]
    vectors = rows["embedding"].combine_chunks().take(pa.array(first))
    return {v.shape[1]: Columns(ids[first][at], labels[first][at], v) for at, v in _whole_numbers(vectors, scale)}


def _visit(vectors: DataFrame, anchors: DataFrame, shards: int, scale: int, answer: Callable, schema: str) -> DataFrame:
    """Rows of `answer(shard, anchor, vector)` for every anchor in every shard.

    A task reads its shard first and then one anchor after another, so it holds no more than a shard.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    columns = ["vec_id", "label", "embedding", "positives"]
    rows = vectors.withColumn("positives", F.lit(None).cast(_POSITIVES)).select(own, F.lit(False).alias("asks"), *columns)
    rows = rows.unionByName(anchors.select(every, F.lit(True).alias("asks"), *columns))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, shard = [], None
        for batch in batches:
            parts.append(batch.filter(pc.invert(batch["asks"])))
            batch = batch.filter(batch["asks"])
            if not len(batch):
                continue
            shard = _shard(parts, scale) if shard is None else shard
            asked, found = batch.select(["vec_id", "label", "positives"]).to_pylist(), []
            for at, values in _whole_numbers(batch["embedding"], scale):
                if values.shape[1] in shard:
                    for i, vector in zip(at, values):
                        found += answer(shard[values.shape[1]], asked[i], vector)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    placed = rows.repartitionById(shards, "shard").sortWithinPartitions("asks", "vec_id", "label", "embedding")
    return placed.drop("shard").mapInArrow(visit, schema)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id, embedding and label; `is_anchor` picks the anchors among its
    rows. Each component x counts as floor(scale * x). An anchor's positives are the
    `positives` best other rows of its label. For each of them the best `negatives`
    rows of other labels follow whose scores are at most the positive's and at least
    `percent` percent of it. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take
    no part. Of rows that share an id one counts, that with the smallest label and
    vector. Only vectors of equal length meet. Components whose scores would leave 64
    bits fail the job.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("anchor"))
    n, cores = rows.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = 1 + max(n // SHARD_ROWS, min(n // _LEAST_SHARD_ROWS, cores - 1))
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")

    found = _visit(rows, anchors.withColumn("positives", F.lit(None).cast(_POSITIVES)), shards, scale,
                   lambda shard, anchor, vector: _positives(shard, anchor, vector, positives),
                   "anchor_id long, positive_id long, positive_score long")
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    asked = anchors.join(best, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _visit(rows, asked, shards, scale,
                   lambda shard, anchor, vector: _negatives(shard, anchor, vector, negatives, percent),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
