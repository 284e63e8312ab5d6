"""Document quality rules with cross-document line frequencies.

Each text is read once by a vectorized pass that measures it and hashes its
normalised lines.  Lines are then counted over distinct texts per host; a line
that too large a share of a host's texts carry is removed, and a document that
such removals leave nearly empty is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeeper.llm.words import _SPACE, Chunk, chunks, span_hashes, windows, _BYTE_VALUES
from innkeeper.session import written

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80  # every byte but UTF-8 continuations

# Normalised lines drop letter case, digits and white space.
_KEPT_IN_LINE = ~_SPACE
_KEPT_IN_LINE[list(b"0123456789")] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (text, key): has it come before, and is it there more than once?"""
    order = np.lexsort((key, text))
    same = np.zeros(len(order) + 1, bool)
    if len(order) > 1:
        same[1:-1] = (text[order][1:] == text[order][:-1]) & (key[order][1:] == key[order][:-1])
    before, shared = np.zeros(len(order), bool), np.zeros(len(order), bool)
    before[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return before, shared


def measure(chunk: Chunk) -> dict[str, np.ndarray]:
    """Measures of each text, and of each line that has a word: its text,
    its place among all the text's lines, its normalised hash and its words."""
    starts, ends, first = chunk.words()
    n = len(chunk)
    text_of_word = np.repeat(np.arange(n), np.diff(first))
    out = {"n_words": np.diff(first)}

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[chunk.offsets[1:]] - total[chunk.offsets[:-1]]

    out["word_chars"] = per_text(_CODE_POINT[chunk.data] & ~_SPACE[chunk.data])
    out["n_symbols"] = per_text(_SYMBOL[chunk.data])

    hashes = chunk.word_hashes(starts, ends)
    keys, at = windows(hashes, first, 8)
    _, shared = _repeats(text_of_word[at], keys)
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, at[shared], 1)
    np.add.at(covered, at[shared] + 8, -1)
    out["n_repeat_words"] = np.bincount(text_of_word[np.cumsum(covered[:-1]) > 0], minlength=n)

    breaks = np.flatnonzero(chunk.data == 10)
    line_start = np.unique(np.concatenate([chunk.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(chunk.data)]
    line_end = np.append(line_start[1:], len(chunk.data))
    line_end = line_end - (chunk.data[line_end - 1] == 10) if len(line_end) else line_end
    words = np.searchsorted(starts, line_end) - np.searchsorted(starts, line_start)
    text = np.searchsorted(chunk.offsets, line_start, "right") - 1
    number = np.arange(len(line_start)) - np.searchsorted(line_start, chunk.offsets[:-1])[text]
    real = words > 0
    line_start, line_end, text = line_start[real], line_end[real], text[real]
    before, _ = _repeats(text, span_hashes(_BYTE_VALUES[chunk.data], line_start, line_end))
    out["n_dup_lines"] = np.bincount(text[before], minlength=n)

    kept = _KEPT_IN_LINE[chunk.data]
    place = np.concatenate([[0], np.cumsum(kept)])
    folded = span_hashes(_BYTE_VALUES[_FOLD[chunk.data[kept]]], place[line_start], place[line_end])
    out |= {"line_text": text, "line_number": number[real], "line_hash": folded.view(np.int64), "line_words": words[real]}
    return out


def _measured(docs: DataFrame, host: str) -> DataFrame:
    """One row per document: its measures and its lines; read once, kept in the shared folder."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                         F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    schema = ("doc_id long, host string, text_key long, " + ", ".join(f"{m} long" for m in MEASURES)
              + ", lines array<struct<number:int,hash:long,words:int>>")
    fields = [pa.field("number", pa.int32()), pa.field("hash", pa.int64()), pa.field("words", pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(3)):
                m = measure(chunk)
                part = batch.slice(chunk.first, len(chunk))
                ends = np.searchsorted(m["line_text"], np.arange(len(chunk) + 1)).astype(np.int32)
                lines = pa.StructArray.from_arrays(
                    [pa.array(m["line_number"], pa.int32()), pa.array(m["line_hash"]), pa.array(m["line_words"], pa.int32())],
                    fields=fields)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], *(pa.array(m[k], pa.int64()) for k in MEASURES), pa.ListArray.from_arrays(ends, lines)],
                    names=["doc_id", "host", "text_key", *MEASURES, "lines"])

    return written(source.mapInArrow(run, schema), "measures")


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 20, max_repeat_percent: int = 30,
                    max_line_share: float = 0.01, min_line_texts: int = 10) -> DataFrame:
    """Measure every document and decide which to keep.

    A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``max_repeat_percent`` percent of its words in 8-word runs that
    the text holds twice or more.  A normalised line (case, digits and spacing
    ignored) is removed where more than ``max_line_share`` of its host's
    distinct texts carry it, and at least ``min_line_texts`` do.  Exact copies
    count as one text and the host's first text (lowest ``doc_id``) with a
    line keeps it, so one copy of everything survives.  A document that
    removals leave with fewer than ``min_words`` words is rejected.

    Returns ``doc_id``, ``text_key`` (hash of the text), the measures,
    ``removed_words``, ``removed_lines`` (places of removed lines among the
    text's lines, from 0), ``base_failed`` and ``kept``; one row per input
    row.  Null or empty texts have no words and fail; null hosts form one
    host; other columns are ignored; an empty table gives an empty one.
    """
    measured = _measured(docs, host)
    texts = measured.groupBy("host", "text_key").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    limits = texts.groupBy("host").agg(
        F.greatest(F.lit(min_line_texts), F.count(F.lit(1)) * max_line_share).alias("limit"))
    lines = texts.select("host", "doc_id", F.explode(F.array_distinct(F.transform("lines", lambda x: x["hash"]))).alias("hash"))
    counted = lines.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"))
    frequent = (counted.where(F.col("n") >= min_line_texts)
                .join(limits.withColumnRenamed("host", "limit_host"), F.col("host").eqNullSafe(F.col("limit_host")))
                .where(F.col("n") > F.col("limit"))
                .select(F.col("host").alias("line_host"), F.col("hash").alias("line_hash"), "first_doc"))
    carried = measured.select("host", "doc_id", "text_key", F.explode("lines").alias("line"))
    removed = (carried.join(frequent, F.col("host").eqNullSafe(F.col("line_host")) & (F.col("line.hash") == F.col("line_hash")))
               .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
               .groupBy("host", "doc_id", "text_key")
               .agg(F.collect_set(F.struct("line.number", "line.words")).alias("gone"))
               .select(F.col("host").alias("h"), F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "gone"))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    gone = F.coalesce(F.aggregate("gone", F.lit(0).cast("long"), lambda a, x: a + x["words"]), F.lit(0))
    return (measured.drop("lines")
            .join(removed, F.col("host").eqNullSafe(F.col("h")) & F.col("doc_id").eqNullSafe(F.col("d"))
                  & (F.col("text_key") == F.col("k")), "left")
            .withColumn("removed_words", gone)
            .withColumn("removed_lines", F.coalesce(F.transform("gone", lambda x: x["number"]), F.array().cast("array<int>")))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & (F.col("n_words") - F.col("removed_words") >= min_words))
            .drop("h", "d", "k", "gone"))


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, all columns unchanged
    but for ``text``, which loses its removed lines (and ``n_chars``, if there)."""
    verdict = (judge_documents(docs, **rules).where("kept").groupBy("doc_id", "text_key")
               .agg(F.first("removed_lines").alias("_gone")).withColumnRenamed("doc_id", "_doc").withColumnRenamed("text_key", "_key"))
    joined = docs.join(verdict, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key")))
    lines = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i))
    text = F.when(F.size("_gone") > 0, F.array_join(lines, "\n")).otherwise(F.col("text"))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_gone") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
