"""Hard negatives by lists that a cluster of anchors shares.

Anchors that point the same way are packed together.  For each pack the
vectors of a block are sorted once by an upper bound of their inner product
with any member: the norm times the cosine of the angle to the pack's centre,
less the widest angle of a member.  Every member walks that list until the
bound proves that nothing better is left, so results are exact.

Each block of vectors stays in one task, where the packs pass by.  Two such
passes are made: one for the positives, and one for the negatives, whose range
of scores the positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.session import written

BLOCK_ROWS = 16_384
PACK_ROWS = 512
CENTRES = 64
CENTRE_SAMPLE = 8_192  # anchors that centres are fitted on, at most
STRIDE = 2_048  # list entries walked at once
EXACT = 2.0**53  # up to here, sums of whole doubles are exact
SLACK = 1e-9  # covers rounding in the bounds


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per id, with its label and components as whole numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and label is not null and size(embedding) > 0").where(~F.exists("embedding", bad)))
    best = rows.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
    return best.select("vec_id", "row.label", F.transform("row.embedding", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _centres(anchors: DataFrame, seed: int) -> dict[int, np.ndarray]:
    """Unit centres per vector length, fitted on a bounded sample of anchors."""
    sample = anchors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_SAMPLE).collect()
    groups: dict[int, list] = {}
    for row in sample:
        groups.setdefault(len(row.vector), []).append(row.vector)
    found = {}
    for size, rows in groups.items():
        unit = _units(np.array(rows))
        rng = np.random.default_rng(seed)
        centres = unit[rng.permutation(len(unit))[: min(CENTRES, -(-len(unit) // 16))]]
        for _ in range(8):
            of = (unit @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, of, unit)
            centres = np.where(np.any(sums != 0, axis=1)[:, None], _units(sums), centres)
        found[size] = centres
    return found


def _units(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def _packed(rows: DataFrame, extra: list[str], most: int) -> DataFrame:
    """Up to ``most`` neighbouring rows of one group and vector length as one row of bytes."""
    columns = ["vec_id", "label", *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}

        def pack(key: tuple) -> pa.RecordBatch:
            *ids, vectors = zip(*held.pop(key))
            return pa.RecordBatch.from_arrays([pa.array([key[1]], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                                               pa.array([np.stack(vectors).tobytes()])], names=["size", "ids", "data"])

        for batch in batches:
            heads = zip(*(batch.column(c).to_pylist() for c in ["group", *columns]))
            for (group, *ids), vector in zip(heads, batch.column("vector")):
                value = vector.values.to_numpy()
                for key in [k for k in held if k[0] != group]:
                    yield pack(key)
                key = group, len(value)
                held.setdefault(key, []).append((*ids, value))
                if len(held[key]) == most:
                    yield pack(key)
        for key in list(held):
            yield pack(key)

    return rows.select("group", *columns, "vector").mapInArrow(run, "size int, ids binary, data binary")


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


class SharedList:
    """The vectors of a block in the order in which a pack of anchors tries them."""

    def __init__(self, anchors: np.ndarray, vectors: np.ndarray, ids: np.ndarray):
        norms, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1)
        centre = _units(_units(anchors).sum(axis=0, keepdims=True))[0]
        angle = lambda rows, sizes: np.arccos(np.clip(rows @ centre / np.where(sizes > 0, sizes, 1), -1, 1))
        widest = angle(anchors, own).max() + 1e-6
        bound = norms * np.cos(np.maximum(angle(vectors, norms) - widest, 0))
        self.order = np.argsort(-bound, kind="stable")
        self.bound, self.own, self.ids = bound[self.order], own, ids
        exact = own.max() * norms.max() < EXACT
        self.anchors, self.vectors = (anchors, vectors) if exact else (anchors.astype(np.int64), vectors.astype(np.int64))

    def search(self, k: int, fits: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
               least: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each anchor the ``k`` best scores and ids among the vectors that
        ``fits(anchor, places, scores)`` lets pass.  An anchor stops where
        nothing later can reach ``least`` or its ``k``-th best."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.own)
        walking = np.arange(len(self.own))
        for low in range(0, len(self.order), STRIDE):
            rows = self.order[low : low + STRIDE]
            scores = (self.anchors[walking] @ self.vectors[rows].T).astype(np.int64)
            rest = self.bound[min(low + STRIDE, len(self.order) - 1)]
            left = []
            for member, found in zip(walking, scores):
                on = fits(member, rows, found)
                s, i = np.concatenate([best[member][0], found[on]]), np.concatenate([best[member][1], self.ids[rows[on]]])
                top = best_first(s, i, k)
                best[member] = s[top], i[top]
                most = rest * self.own[member]
                most += abs(most) * SLACK
                if least[member] <= most and not (len(top) == k and s[top[-1]] > most):
                    left.append(member)
            walking = np.array(left, np.int64)
            if not left:
                break
        return best


def _met(blocks: DataFrame, packs: DataFrame) -> DataFrame:
    """Every pack sent to every block of its vector length; a block comes before its packs."""
    numbers = blocks.groupBy("size").agg(F.collect_list("number").alias("numbers"))
    asked = (packs.join(F.broadcast(numbers), "size").withColumn("number", F.explode("numbers"))
             .select("number", F.lit(1).alias("kind"), "size", "ids", "data"))
    kept = blocks.select("number", F.lit(0).alias("kind"), "size", "ids", "data")
    return kept.unionByName(asked).repartition("number").sortWithinPartitions("number", "kind")


def _pass(blocks: DataFrame, packs: DataFrame, find: Callable, names: list[str]) -> DataFrame:
    """Apply ``find(heads of the anchors, shared list, labels of the block)`` to every meeting."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for kind, size, ids, data in zip(*(batch.column(c) for c in ("kind", "size", "ids", "data"))):
                rows = np.frombuffer(data.as_py()).reshape(-1, size.as_py())
                heads = np.frombuffer(ids.as_py(), np.int64).reshape(-1, len(rows))
                if kind.as_py() == 0:
                    block = heads, rows
                    continue
                found = list(find(heads, SharedList(rows, block[1], block[0][0]), block[0][1]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    return _met(blocks, packs).mapInArrow(run, ", ".join(f"{n} long" for n in names))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95), scale: int = 256, seed: int = 3) -> DataFrame:
    """Near vectors of other labels for each anchor and each of its positives.

    ``vectors`` needs ``vec_id``, ``embedding`` (array of numbers) and
    ``label`` (whole numbers); other columns are ignored.  ``anchors`` is an
    expression on ``vec_id``.  Components are multiplied by ``scale`` and
    rounded down; a score is the inner product of two such vectors, exact to
    the last digit.  An anchor's positives are its ``positives`` best other
    rows of the same label; the negatives of a positive are the ``negatives``
    best rows of other labels that score within ``band``, in percent of the
    positive's score.  Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id or label, and
    vectors that are null, empty or hold null or non-finite components, take no
    part; vectors of different lengths are not compared.  An id's repeated
    rows count once (the largest label, then vector).  A positive without
    negatives in its band gives no row; empty tables give an empty result.
    """
    rows = written(_whole_vectors(vectors, scale), "whole-vectors")
    spark = rows.sparkSession
    asked = rows.where(anchors)
    centres = spark.sparkContext.broadcast(_centres(asked, seed))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [int(np.argmax(centres.value[len(v)] @ v.values.to_numpy())) if len(v) in centres.value else 0 for v in batch.column("vector")]
            yield batch.append_column("group", pa.array(near, pa.int32()))

    blocks = written(_packed(rows.withColumn("group", F.lit(0)), [], BLOCK_ROWS)
                     .withColumn("number", F.monotonically_increasing_id()), "vector-blocks")
    grouped = written(asked.mapInArrow(assign, "vec_id long, label long, vector array<double>, group int"), "anchors")

    def find_positives(heads: np.ndarray, shared: SharedList, labels: np.ndarray) -> Iterator[tuple]:
        ids, own = heads
        fits = lambda member, at, scores: (labels[at] == own[member]) & (shared.ids[at] != ids[member])
        for anchor, (scores, found) in zip(ids, shared.search(positives, fits, np.full(len(ids), -np.inf))):
            yield np.full(len(found), anchor), found, scores

    order = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    packs = _packed(grouped.repartitionByRange("group", "vec_id").sortWithinPartitions("group"), [], PACK_ROWS)
    near = _pass(blocks, packs, find_positives, ["anchor_id", "positive_id", "positive_score"])
    near = written(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")

    def find_negatives(heads: np.ndarray, shared: SharedList, labels: np.ndarray) -> Iterator[tuple]:
        ids, own, given = heads
        low, high = -(-given * band[0] // 100), given * band[1] // 100
        fits = lambda member, at, scores: (labels[at] != own[member]) & (scores >= low[member]) & (scores <= high[member])
        for anchor, score, (scores, found) in zip(ids, given, shared.search(negatives, fits, low)):
            yield np.full(len(found), anchor), np.full(len(found), score), found, scores

    # Positives with equal scores share one search.
    bands = near.select("anchor_id", "positive_score").distinct()
    wanted = grouped.join(bands, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    packs = _packed(wanted.repartitionByRange("group", "vec_id").sortWithinPartitions("group"), ["positive_score"], PACK_ROWS)
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.col("negative_score").desc(), "negative_id")
    far = (_pass(blocks, packs, find_negatives, ["anchor_id", "positive_score", "negative_id", "negative_score"])
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives))
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
