"""Removal of word sequences that already occurred earlier in a corpus.

Every window of consecutive words has an anchor, the first of the runs of a few
words in it with the smallest hash.  Neighbouring windows with one anchor form
a stretch, and a text is a sequence of overlapping stretches.  Which windows
share an anchor depends on their words alone, so equal windows stand at equal
places around equal anchors.  Repeats are found in two steps:

1. A stretch that occurred before as a whole repeats all its windows.
2. Of the other stretches, only those whose anchor has other stretches too can
   share a window with an earlier one; their windows are compared one by one.

Words that a repeated window covers are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.llm.words import Chunk, chunks, span_hashes, windows
from innkeeper.session import written

WINDOW = 20
ANCHOR = 6


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """Place of the first smallest of every ``reach`` consecutive values, by doubling steps."""
    at, span = np.arange(len(values)), 1
    while span < reach and len(at):
        step = min(span, reach - span)
        left, right = at[: max(0, len(at) - step)], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def _stretches(chunk: Chunk, length: int) -> tuple[np.ndarray, ...]:
    """Word hashes, each text's first word, and of every stretch its anchor, its
    first word and the first word of its last window."""
    starts, ends, first = chunk.words()
    words = chunk.word_hashes(starts, ends)
    run = min(ANCHOR, length)
    small, where = windows(words, first, run)
    grams = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    grams[where] = small
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[: max(0, len(text) - length + 1)] == text[length - 1 :])
    if not len(at):
        return words, first, grams[:0], at, at
    anchor = _smallest(grams, length - run + 1)[at]
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    return words, first, grams[anchor[new]], at[new], at[np.append(new[1:], len(at)) - 1]


def _rows(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` (first word, and the word behind the
    last) of what occurred before, for texts that have any.  A smaller
    ``doc_id`` is earlier, as is an earlier place in the same document.
    ``docs`` has ``doc_id``, ``text`` and ``text_key``."""
    place = F.struct("doc_id", "start")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for chunk in chunks(batch.column(2)):
                words, first, anchor, low, high = _stretches(chunk, length)
                text = np.searchsorted(first, low, "right") - 1
                row = chunk.first + text
                yield _rows(["anchor", "stretch", "doc_id", "text_key", "start", "end"], anchor.view(np.int64),
                            span_hashes(words, low, high + length).view(np.int64), ids[row].astype(np.int64), keys[row].astype(np.int32),
                            (low - first[text]).astype(np.int32), (high + length - first[text]).astype(np.int32))

    anchored, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    found = (docs.where("doc_id is not null").select("doc_id", "text_key", "text")
             .mapInArrow(stretches, "anchor long, stretch long, doc_id long, text_key int, start int, end int")
             .withColumn("mixed", F.min("stretch").over(anchored) != F.max("stretch").over(anchored))
             .withColumn("repeated", F.min(place).over(equal) != place).where("mixed or repeated"))
    found = written(found.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.when(F.col("repeated"), F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(~F.col("repeated"), F.col("start"))).alias("open")), "stretches")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for chunk in chunks(batch.column(2)):
                words, first, _, low, high = _stretches(chunk, length)
                some = batch.column(3).slice(chunk.first, len(chunk))
                wanted = some.flatten().to_numpy() + np.repeat(first[:-1], some.value_lengths().to_numpy())
                on = np.isin(low, wanted)
                low, count = low[on], high[on] - low[on] + 1
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = np.searchsorted(first, at, "right") - 1
                row = chunk.first + text
                yield _rows(["window", "doc_id", "text_key", "start"], span_hashes(words, at, at + length).view(np.int64),
                            ids[row].astype(np.int64), keys[row].astype(np.int32), (at - first[text]).astype(np.int32))

    # All documents are joined, as they are for the result: Spark then deals them out once for both.
    compared = (_with_marks(docs, found.where("size(open) > 0").select("doc_id", "text_key", "open"))
                .select("doc_id", "text_key", "text", "open").mapInArrow(single, "window long, doc_id long, text_key int, start int")
                .withColumn("first", F.min(place).over(Window.partitionBy("window"))).where(F.col("first") != place)
                .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", (F.col("start") + length).alias("end"))).alias("spans")))
    return (found.where("size(spans) > 0").select("doc_id", "text_key", "spans").unionByName(compared)
            .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """All ``docs``, joined to one row of ``marks`` per document."""
    marks = marks.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    return docs.join(marks.hint("shuffle_hash"), (F.col("doc_id") == F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left").drop("_doc", "_key")


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Remove every word in a run of ``length`` words that starts earlier too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of bytes other than ASCII white space, compared as they are, and
    windows are judged on the given texts, not on what is left of them.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept`` (the words left, joined by one space) and ``kept_sha256``.  Null
    and empty texts have no words; a row whose ``doc_id`` is null has no place
    in the order and stays whole.  Rows that repeat a ``doc_id`` and text are
    one document.  An empty table gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.hash("text").alias("text_key"))
    joined = _with_marks(source, repeated_spans(source, length)).select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1), batch.column(2)
            for low in range(0, batch.num_rows, 256):
                n_words, n_removed, kept = [], [], []
                for text, span in zip(texts.slice(low, 256), spans.slice(low, 256)):
                    words = (text.as_py() or "").encode().split()
                    n_words.append(len(words))
                    if span.is_valid:
                        cover = np.zeros(len(words) + 1, np.int64)
                        start, end = (x.to_numpy() for x in span.values.flatten())
                        np.add.at(cover, start, 1)
                        np.subtract.at(cover, end, 1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, 256), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
