"""Text quality from a small byte-level convolutional network.

Learned filters slide over the bytes of the whole text.  Their largest
responses in overlapping chunks are combined into a few features per chunk,
and the mean over all chunks of a text gives one probability.  The network is
fitted with numpy on a bounded sample and then applied where the texts lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeeper.llm.words import Chunk, chunks
from innkeeper.session import checkpoint_root

# The network is fitted on this many labelled texts at most, taken by hash,
# and on this many chunks of each, spread evenly over the whole text.
EXAMPLES = 4_000
PIECES = 6

WIDTH = 6  # bytes under one filter
FILTERS = 24
FEATURES = 12
HALF = 128  # a chunk is two halves and shares one with each neighbour
PAD = 0xFF  # never occurs in UTF-8; follows every text
POSITIONS = 1 << 15  # handled at once, to stay in the processor's cache

EPOCHS = 14
LEAST_STEPS = 500  # few examples are gone through more often
BATCH = 64
RATE = 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ByteNetwork:
    """Filters as one weight per place and byte value, so that a response is a
    sum of table rows; then two dense layers."""

    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        shapes = {"filters": (WIDTH, 256, FILTERS), "bias": (FILTERS,), "mix": (FILTERS, FEATURES), "mix_bias": (FEATURES,),
                  "out": (FEATURES,), "out_bias": (1,)}
        scales = {"filters": 0.3, "mix": FILTERS**-0.5, "out": FEATURES**-0.5}
        self.weights = {k: (rng.standard_normal(s) * scales.get(k, 0.0)).astype(np.float32) for k, s in shapes.items()}

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Response of every filter at every place but the last ``WIDTH - 1``."""
        n = data.shape[-1] - WIDTH + 1
        tables = self.weights["filters"]
        total = np.take(tables[0], data[..., :n], axis=0)
        part = np.empty_like(total)
        for k in range(1, WIDTH):
            np.take(tables[k], data[..., k : k + n], axis=0, out=part, mode="clip")
            total += part
        return total

    def features(self, pooled: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.tanh(np.maximum(pooled + w["bias"], 0) @ w["mix"] + w["mix_bias"])

    def score(self, chunk: Chunk) -> np.ndarray:
        """Probability of label 1 for every text of ``chunk``."""
        lengths = np.diff(chunk.offsets)
        starts = chunk.offsets[:-1] + np.arange(len(lengths)) * WIDTH
        data = np.full(len(chunk.data) + len(lengths) * WIDTH, PAD, np.uint8)
        data[np.arange(len(chunk.data)) + np.repeat(np.arange(len(lengths)) * WIDTH, lengths)] = chunk.data
        halves = lengths // HALF + 1
        text = np.repeat(np.arange(len(lengths)), halves)
        first = np.cumsum(halves) - halves
        begins = starts[text] + (np.arange(len(text)) - first[text]) * HALF
        ends = np.minimum(begins + HALF, (starts + lengths + 1)[text])
        best = np.empty((len(begins), FILTERS), np.float32)
        low = 0
        while low < len(begins):
            high = max(low + 1, int(np.searchsorted(begins, begins[low] + POSITIONS)))
            found = self.responses(data[begins[low] : ends[high - 1] + WIDTH - 1])
            cuts = np.stack([begins[low:high], ends[low:high]], axis=1).ravel()[:-1] - begins[low]
            best[low:high] = np.maximum.reduceat(found, cuts, axis=0)[::2]  # what lies between texts is left out
            low = high
        # A text of one half is one chunk; otherwise every two neighbours are.
        last = np.zeros(len(text), bool)
        last[first + halves - 1] = True
        best[:-1][~last[:-1]] = np.maximum(best[:-1], best[1:])[~last[:-1]]
        keep = ~last | (halves == 1)[text]
        kept = text[keep]
        sums = np.add.reduceat(self.features(best[keep]), np.searchsorted(kept, np.arange(len(lengths))), axis=0)
        mean = sums / np.maximum(halves - 1, 1)[:, None]
        return _sigmoid((mean @ self.weights["out"] + self.weights["out_bias"]).astype(np.float64))

    def gradients(self, pieces: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``owner`` is the text of each piece."""
        w = self.weights
        found = self.responses(pieces)
        at = found.argmax(axis=1)
        raised = np.take_along_axis(found, at[:, None], axis=1)[:, 0] + w["bias"]
        active = np.maximum(raised, 0)
        hidden = np.tanh(active @ w["mix"] + w["mix_bias"])
        share = (1 / np.bincount(owner, minlength=len(labels)))[owner][:, None].astype(np.float32)
        mean = np.zeros((len(labels), FEATURES), np.float32)
        np.add.at(mean, owner, hidden * share)
        error = ((_sigmoid(mean @ w["out"] + w["out_bias"]) - labels) / len(labels)).astype(np.float32)
        back = error[owner][:, None] * w["out"] * share * (1 - hidden**2)
        pooled = (back @ w["mix"].T) * (raised > 0)
        rows, column = np.arange(len(pieces))[:, None], np.arange(FILTERS)
        filters = [np.bincount((pieces[rows, at + k].astype(np.int64) * FILTERS + column).ravel(), pooled.ravel(), 256 * FILTERS)
                   for k in range(WIDTH)]
        return {"filters": np.reshape(filters, w["filters"].shape), "bias": pooled.sum(axis=0), "mix": active.T @ back,
                "mix_bias": back.sum(axis=0), "out": mean.T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, pieces: list[np.ndarray], labels: np.ndarray) -> ByteNetwork:
        """Adam over shuffled batches; ``pieces`` holds some chunks of each text."""
        rng = np.random.default_rng(self.seed)
        share = float(labels.mean()) if len(labels) else 0.5
        self.weights["out_bias"][:] = np.log((share * len(labels) + 1) / ((1 - share) * len(labels) + 1))
        if share in (0.0, 1.0) or not len(labels):
            self.weights["out"][:] = 0
            return self
        moments = {k: (np.zeros(v.shape), np.zeros(v.shape)) for k, v in self.weights.items()}
        batches = -(-len(labels) // BATCH)
        epochs = max(EPOCHS, -(-LEAST_STEPS // batches))
        step, steps = 0, epochs * batches
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for low in range(0, len(order), BATCH):
                rows = order[low : low + BATCH]
                owner = np.repeat(np.arange(len(rows)), [len(pieces[i]) for i in rows])
                step += 1
                rate = RATE * (1 - step / (steps + 1))
                for k, g in self.gradients(np.concatenate([pieces[i] for i in rows]), owner, labels[rows]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def _pieces(text: np.ndarray) -> np.ndarray:
    """Up to ``PIECES`` chunks spread over the whole text, padded, one a row."""
    count = max(1, len(text) // HALF)
    at = np.unique(np.linspace(0, count - 1, min(count, PIECES)).astype(np.int64)) * HALF
    out = np.full((len(at), 2 * HALF + WIDTH - 1), PAD, np.uint8)
    for row, begin in zip(out, at):
        part = text[begin : begin + len(row)]
        row[: len(part)] = part
    return out


def fit_network(examples: DataFrame) -> ByteNetwork:
    """Fit a network on a bounded table of ``doc_id``, ``text`` and ``label`` (0 or 1)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                data = [_pieces(chunk.data[a:b]).tobytes() for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:])]
                yield pa.RecordBatch.from_arrays([*batch.slice(chunk.first, len(chunk)).columns[:2], pa.array(data, pa.binary())],
                                                 names=["doc_id", "label", "pieces"])

    rows = examples.select("doc_id", "label", "text").mapInArrow(cut, "doc_id long, label int, pieces binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, bytes(r.pieces)))
    return ByteNetwork().fit([np.frombuffer(r.pieces, np.uint8).reshape(-1, 2 * HALF + WIDTH - 1) for r in rows],
                             np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs``: 1 is good, 0 is not.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored.  Where ``held_out``, an
    expression on ``doc_id``, is true, labels are not learned from.  Returns
    one row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on).  Null texts count as empty, which
    get a score like any text; very long ones are covered whole.  Null labels
    are not learned from; of contradicting labels the larger counts; with
    labels of one kind only, or none, all scores are alike.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    flag = F.coalesce(held_out, F.lit(False))
    sample = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).where(~flag)
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)).checkpoint()
    network = spark.sparkContext.broadcast(fit_network(docs.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                scores = network.value.score(chunk)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first, len(chunk)).columns[:2], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", flag.alias("held_out"), "text").mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
