"""Toxicity scores from the nearest labelled examples.

Examples and documents become TF-IDF vectors over word beginnings that tell
toxic examples from others.  For each document an inverted index, in blocks
that know the largest weight of every term, gives the exact nearest examples
by cosine; their labels vote, weighted by nearness, and are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeeper.llm.words import _BYTE_VALUES, _LOWER, Chunk, chunks, span_hashes
from innkeeper.session import checkpoint_root

# The classifier is fitted on this many labelled documents at most, taken by hash.
EXAMPLES = 20_000
VOCABULARY = 4_000
# Word beginnings of these lengths, in bytes, are terms.
BEGINNINGS = (4, 5, 6, 7, 8)
NEAREST = 24
BLOCK = 256
# Least log-likelihood ratio (G statistic) of a term's examples being toxic
# beyond the base rate; by chance, about one word beginning in 100,000 has it.
LEAST_EVIDENCE = 20.0
# Share of toxic among the examples with a term, at least.
LEAST_SHARE = 0.8


def _terms(chunk: Chunk, marked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word beginning, repeats included; with
    ``marked``, only those whose last 16 bits are marked there."""
    starts, ends, first = chunk.words()
    text = np.repeat(np.arange(len(chunk)), np.diff(first))
    values = _BYTE_VALUES[_LOWER[chunk.data]]
    texts, hashes = [], []
    for size in BEGINNINGS:
        on = ends - starts >= size
        found, begun = span_hashes(values, starts[on], starts[on] + size), text[on]
        if marked is not None:
            some = marked[(found & np.uint64(0xFFFF)).astype(np.int64)]
            found, begun = found[some], begun[some]
        texts.append(begun)
        hashes.append(found)
    return np.concatenate(texts), np.concatenate(hashes)


def _counts(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs, by text, and how often each occurs."""
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return text[at], term[at], np.diff(np.append(at, len(text)))


@dataclass
class ExampleIndex:
    """TF-IDF vectors of labelled examples behind a block-max inverted index."""

    vocabulary: np.ndarray  # hashes of the terms, in order
    idf: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    base_rate: float
    columns: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # per term: examples, weights, where each block begins
    block_max: np.ndarray  # terms x blocks

    @classmethod
    def fit(cls, vocabulary: np.ndarray, idf: np.ndarray, examples: list[tuple[int, int, np.ndarray, np.ndarray]], base_rate: float) -> ExampleIndex:
        """``examples``: id, label, terms (places in the vocabulary) and their counts."""
        blocks = len(examples) // BLOCK + 1
        of = np.concatenate([np.full(len(t), i) for i, (_, _, t, _) in enumerate(examples)] or [np.zeros(0)]).astype(np.int64)
        terms = np.concatenate([t for _, _, t, _ in examples] or [np.zeros(0)]).astype(np.int64)
        weights = np.concatenate([cls._weigh(idf[t], n) for _, _, t, n in examples] or [np.zeros(0)])
        columns, most = [], np.zeros((len(vocabulary), blocks))
        np.maximum.at(most, (terms, of // BLOCK), weights)
        order = np.lexsort((of, terms))
        cuts = np.searchsorted(terms[order], np.arange(len(vocabulary) + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = of[order[a:b]]
            columns.append((rows, weights[order[a:b]], np.searchsorted(rows, np.arange(blocks + 1) * BLOCK)))
        return cls(vocabulary, idf, np.array([y for _, y, _, _ in examples], float), np.array([i for i, _, _, _ in examples], np.int64),
                   base_rate, columns, most)

    @staticmethod
    def _weigh(idf: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = (1 + np.log(counts)) * idf
        return w / np.sqrt((w * w).sum())

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples; ties go to the earlier one."""
        weights = self._weigh(self.idf[terms], counts)
        bound = weights @ self.block_max[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(found) == NEAREST and bound[block] < cosines[-1]:
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(terms, weights):
                rows, values, cuts = self.columns[t]
                part = slice(cuts[block], cuts[block + 1])
                scores[rows[part] - block * BLOCK] += w * values[part]
            on = np.flatnonzero(scores > 0)
            found, cosines = np.concatenate([found, on + block * BLOCK]), np.concatenate([cosines, scores[on]])
            best = np.lexsort((found, -np.round(cosines, 12)))[:NEAREST]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Share of toxic among the nearest, weighted by cosine, drawn to the
        base rate by one vote; and the ids of the nearest three."""
        if not len(terms):
            return self.base_rate / 2, []
        found, cosines = self.nearest(terms, counts)
        score = (float(cosines @ self.labels[found]) + self.base_rate) / (float(cosines.sum()) + 1)
        return score, self.ids[found[:3]].tolist()


def fit_examples(examples: DataFrame) -> ExampleIndex:
    """Fit the classifier on a bounded table of ``doc_id``, ``text`` and ``label`` (0 or 1)."""
    examples = examples.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"),
                               F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(2)):
                text, term, _ = _counts(*_terms(chunk))
                terms, place = np.unique(term, return_inverse=True)
                toxic = np.bincount(place, labels[chunk.first + text], len(terms))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.bincount(place, minlength=len(terms))), pa.array(toxic.astype(np.int64))],
                    names=["term", "held", "toxic"])

    total, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = toxic / total if total else 0.0
    share = F.col("toxic") / F.col("held")
    evidence = 2 * F.col("held") * (share * F.log(share / F.lit(rate)) + F.when(share < 1, (1 - share) * F.log((1 - share) / F.lit(1 - rate))).otherwise(0))
    chosen = (examples.mapInArrow(count, "term long, held long, toxic long").groupBy("term").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
              .where((share > rate) & (share >= LEAST_SHARE) & (evidence >= LEAST_EVIDENCE))
              .orderBy(evidence.desc(), "term").limit(VOCABULARY).collect())
    chosen.sort(key=lambda r: np.uint64(r.term & (2**64 - 1)))
    vocabulary = np.array([r.term for r in chosen], np.int64).view(np.uint64)
    idf = np.log((1 + total) / (1 + np.array([r.held for r in chosen], float))) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                rows = list(_vectors(chunk, vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first, len(chunk)).columns[:2], pa.array([t for t, _ in rows], pa.list_(pa.int64())), pa.array([n for _, n in rows], pa.list_(pa.int64()))],
                    names=["doc_id", "label", "terms", "counts"])

    kept = (examples.mapInArrow(vectors, "doc_id long, label int, terms array<bigint>, counts array<bigint>")
            .where(F.size("terms") > 0).collect())
    kept.sort(key=lambda r: (r.doc_id, r.label, r.terms))
    return ExampleIndex.fit(vocabulary, idf, [(r.doc_id, r.label, np.array(r.terms), np.array(r.counts)) for r in kept],
                            rate)


def _vectors(chunk: Chunk, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms of the vocabulary in each text, and their counts."""
    marked = np.zeros(1 << 16, bool)
    marked[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    text, term = _terms(chunk, marked)
    if len(vocabulary):
        place = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
        on = vocabulary[place] == term
        text, term, count = _counts(text[on], place[on])
    else:
        text, term, count = text[:0], term[:0].astype(np.int64), text[:0]
    cuts = np.searchsorted(text, np.arange(len(chunk) + 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield term[a:b], count[a:b]


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs``: 1 is toxic, 0 is not.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1); other columns are ignored.  Where ``held_out``, an
    expression on ``doc_id``, is true, labels are not learned from.  Returns
    one row per row of ``docs``: ``doc_id``, ``held_out``, ``score``,
    ``predicted`` (1 from ``threshold`` on) and ``evidence`` (ids of up to
    three nearest examples).  Texts without a telling term, empty and null
    ones included, get half the base rate.  Null labels are not learned from;
    of contradicting labels the larger counts; without labels all scores are 0.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    flag = F.coalesce(held_out, F.lit(False))
    sample = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).where(~flag)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)).checkpoint()
    examples = (docs.where("text is not null").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])).checkpoint()
    index = spark.sparkContext.broadcast(fit_examples(examples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                scores, evidence = zip(*(index.value.score(*v) for v in _vectors(chunk, index.value.vocabulary)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first, len(chunk)).columns[:2], pa.array(scores, pa.float64()),
                     pa.array([int(x >= threshold) for x in scores], pa.int32()), pa.array(evidence, pa.list_(pa.int64()))],
                    names=["doc_id", "held_out", "score", "predicted", "evidence"])

    return docs.select("doc_id", flag.alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int, evidence array<bigint>")
