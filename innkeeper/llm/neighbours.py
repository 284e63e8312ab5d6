"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are normalised and projected to a few dimensions with Gaussian
weights, so that a projected squared distance over the true one follows a
chi-square distribution.  A kd-tree over the projections yields a query's
candidates in growing projected distance; they are verified on the original
vectors until a chi-square test says that a nearer one is unlikely to be left.

Vectors are packed into blocks where they lie.  Each block of queries meets
each block of vectors once, and only a few neighbours of each leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.session import checkpoint_root

PROJECTED = 8  # even, for the closed form of the chi-square distribution
LEAF = 64
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048
# Share of true neighbours that the stopping test may not miss.
CONFIDENCE = 0.98


def chi_square_quantile(share: float, degrees: int = PROJECTED) -> float:
    """The value under which ``share`` of a chi-square variable lies (even degrees)."""
    low, high = 0.0, 1e3
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


class ProjectedTree:
    """A kd-tree over projected unit vectors; its leaves keep their bounding boxes."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, projection: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        self.projection = projection
        low = (vectors / norms[:, None]) @ projection
        parts, leaves = [np.arange(len(low))], []
        while parts:
            part = parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            axis = int(np.argmax(np.ptp(low[part], axis=0)))
            half = len(part) // 2
            order = np.argpartition(low[part, axis], half)
            parts += [part[order[:half]], part[order[half:]]]
        order = np.concatenate(leaves)
        self.vectors, self.ids, self.norms = vectors[order], ids[order], norms[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        self.starts = self.ends - [len(x) for x in leaves]
        self.lower = np.array([low[x].min(axis=0) for x in leaves])
        self.upper = np.array([low[x].max(axis=0) for x in leaves])

    def search(self, query: np.ndarray, own: int, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, without ``own``; each id once."""
        norm = np.linalg.norm(query)
        at = (query / norm) @ self.projection
        gap = np.maximum(np.maximum(self.lower - at, at - self.upper), 0)
        away = (gap * gap).sum(axis=1)
        order = np.argsort(away, kind="stable")
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        step, begin = 4, 0
        while begin < len(order):
            if len(ids) == k and away[order[begin]] > limit * max(0.0, 2 - 2 * scores[-1]):
                break
            rows = np.concatenate([np.arange(self.starts[x], self.ends[x]) for x in order[begin : begin + step]])
            begin, step = begin + step, step * 2
            rows = rows[self.ids[rows] != own]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors[rows], query) / (self.norms[rows] * norm)])
            best = np.lexsort((ids, -scores))
            best = best[np.sort(np.unique(ids[best], return_index=True)[1])[:k]]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector, as doubles."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and embedding is not null")
            .where(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0)))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length: ``ids`` and ``data``, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, data = zip(*held.pop(size))
            return pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([np.stack(data).tobytes()])],
                names=["size", "ids", "data"])

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = vector.values.to_numpy()
                held.setdefault(len(value), []).append((key, value))
                if len(held[len(value)]) == rows:
                    yield block(len(value))
        for size in list(held):
            yield block(size)

    return vectors.mapInArrow(run, "size int, ids binary, data binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, seed: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query.

    Both tables need ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the exact cosine in double precision; ties go to
    the smaller ``vec_id``.  A query never finds rows with its own id.  Rows
    without an id and vectors that are null, zero, or hold null or non-finite
    values take no part; vectors of other lengths than the query's are not
    compared.  Repeated rows of one id count once.  Empty tables give an
    empty result.
    """
    checkpoint_root(vectors.sparkSession)
    blocks = _packed(_usable(vectors), BLOCK_ROWS)
    asked = (_packed(_usable(queries), QUERY_ROWS).withColumn("part", F.monotonically_increasing_id())
             .select(F.col("size").alias("q_size"), "part", F.col("ids").alias("q_ids"), F.col("data").alias("q_data")).checkpoint())
    parts = asked.groupBy("q_size").agg(F.collect_list("part").alias("parts"))
    met = (blocks.join(parts, F.col("size") == F.col("q_size")).drop("q_size").withColumn("wanted", F.explode("parts")).drop("parts")
           .join(asked, (F.col("wanted") == F.col("part")) & (F.col("size") == F.col("q_size"))).select("size", "ids", "data", "q_ids", "q_data"))
    limit = chi_square_quantile(CONFIDENCE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for batch in batches:
            for size, ids, data, q_ids, q_data in zip(*batch.columns):
                size = size.as_py()
                if (ids.as_py(), size) != of:
                    of = ids.as_py(), size
                    weights = np.random.default_rng(seed).standard_normal((size, PROJECTED))
                    tree = ProjectedTree(np.frombuffer(data.as_py()).reshape(-1, size), np.frombuffer(of[0], np.int64), weights)
                out = []
                for own, query in zip(np.frombuffer(q_ids.as_py(), np.int64), np.frombuffer(q_data.as_py()).reshape(-1, size)):
                    found, scores = tree.search(query, own, k, limit)
                    out.append((np.full(len(found), own), found, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["query_id", "vec_id", "score"])

    found = met.mapInArrow(run, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
