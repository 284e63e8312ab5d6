"""Byte-level BPE encoding and decoding with batched numpy merges.

Texts are cut into pieces by the tokenizer's split pattern and every distinct
piece is encoded once per batch.  Pieces of similar length share a padded
matrix of token ids; in each round every row merges its leftmost pair of the
lowest rank, found in a hash table of all pairs the vocabulary can merge, and
rows with nothing left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What a task holds at once beside its rows: distinct cuts remembered, characters
# encoded together, and cells of one padded matrix.
REMEMBERED_CUTS = 100_000
GROUP_CHARS = 1 << 18
MATRIX_CELLS = 1 << 17

_NONE = np.int32(2**31 - 1)
# A space at which a piece may not start: white space or nothing follows.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)").search


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(2 * len(left) + 1).bit_length() + 1)
        keys = self._keys(left, right)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        slots, waiting, self.probes = self._slots(keys), np.arange(len(keys)), 0
        while len(waiting):
            self.probes += 1
            at = slots[waiting]
            free = waiting[self.keys[at] == 0]
            _, one = np.unique(slots[free], return_index=True)
            put = free[one]
            self.keys[slots[put]] = keys[put]
            self.values[slots[put]] = merged[put]
            waiting = waiting[self.keys[slots[waiting]] != keys[waiting]]
            slots[waiting] = (slots[waiting] + 1) & ((1 << self.bits) - 1)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left.astype(np.uint64) + np.uint64(1)) << np.uint64(32)) | (right.astype(np.uint64) + np.uint64(1))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair; the largest int32 where there is none."""
        out = np.full(left.shape, _NONE, np.int32)
        ask = np.flatnonzero((left >= 0) & (right >= 0))
        keys = self._keys(left.ravel()[ask], right.ravel()[ask])
        slots = self._slots(keys)
        flat = out.ravel()
        for _ in range(self.probes):
            found = self.keys[slots]
            hit = found == keys
            flat[ask[hit]] = self.values[slots[hit]]
            on = ~hit & (found != 0)
            if not on.any():
                break
            ask, keys, slots = ask[on], keys[on], (slots[on] + 1) & ((1 << self.bits) - 1)
        return flat.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for a vocabulary given as ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        triples = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                   if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(triples or [(0, 0, 0)], np.int32).T
        if not triples:
            left, right, merged = left[:0], right[:0], merged[:0]
        self.pairs = PairTable(left, right, merged)
        self.after_space: dict[str, bytes] = {}
        self.cuts_at_spaces = pattern == SPLIT_PATTERN

    @classmethod
    def from_lines(cls, lines: Iterable[bytes], pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file: one base64 token and its rank in each line."""
        return cls({base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}, pattern)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        at = 0
        while at < len(order):
            low = int(sizes[order[at]])
            width = 1 << (low - 1).bit_length() if low > 1 else 1
            stop = int(np.searchsorted(sizes[order], width, "right"))
            stop = min(stop, at + max(1, MATRIX_CELLS // width))
            rows = order[at:stop]
            self._merge([pieces[i] for i in rows], sizes[rows], rows, out)
            at = stop
        return out

    def _merge(self, pieces: list[bytes], sizes: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        width = int(sizes[-1])
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.get(ids[:, :-1], ids[:, 1:])
        while len(ids):
            best = ranks.argmin(axis=1)
            every = np.arange(len(ids))
            merged = ranks[every, best]
            done = merged == _NONE
            if done.any():
                ended = ids[done]
                real = ended >= 0
                flat, ends = ended[real].astype("<u4").tobytes(), np.cumsum(real.sum(axis=1)) * 4
                begin = 0
                for row, end in zip(rows[done].tolist(), ends.tolist()):
                    out[row] = flat[begin:end]
                    begin = end
                on = ~done
                ids, ranks, rows, best, merged = ids[on], ranks[on], rows[on], best[on], merged[on]
                every = np.arange(len(ids))
                if not len(ids):
                    return
            ids[every, best] = merged
            columns = np.arange(ids.shape[1])
            ids = ids[columns != best[:, None] + 1].reshape(len(ids), -1)
            ids = np.hstack([ids, np.full((len(ids), 1), -1, np.int32)]) if ids.shape[1] < 2 else ids
            ranks = ranks[columns[:-1] != best[:, None]].reshape(len(ids), -1)
            if ranks.shape[1] < ids.shape[1] - 1:
                ranks = np.hstack([ranks, np.full((len(ids), ids.shape[1] - 1 - ranks.shape[1]), _NONE, np.int32)])
            for shift in (-1, 0):
                a = best + shift
                ok = (a >= 0) & (a < ranks.shape[1])
                r, a = every[ok], a[ok]
                ranks[r, a] = self.pairs.get(ids[r, a], ids[r, a + 1])

    def _encode_split(self, texts: list[str]) -> list[bytes]:
        split = [self.split(t) for t in texts]
        pieces = list({p for found in split for p in found})
        ids = dict(zip(pieces, self.encode_pieces([p.encode() for p in pieces])))
        return [b"".join([ids[p] for p in found]) for found in split]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers.

        With the usual pattern a piece always starts at a space that a
        non-space follows, so texts are first cut there and each distinct cut is
        split by the pattern once.  A text with any other space is split whole.
        """
        if not self.cuts_at_spaces:
            out = self._encode_split(texts)
        else:
            after = self.after_space
            cut = [None if _LOOSE_SPACE(t) else t.split(" ") for t in texts]
            heads = self._encode_split([t if c is None else c[0] for t, c in zip(texts, cut)])
            found = [c and list(map(after.get, c[1:])) for c in cut]
            short = [i for i, ids in enumerate(found) if ids and None in ids]
            new = list({p for i in short for p, ids in zip(cut[i][1:], found[i]) if ids is None})
            after.update(zip(new, self._encode_split([" " + p for p in new])))
            for i in short:
                found[i] = [after[p] for p in cut[i][1:]]
            out = [head + b"".join(ids) if ids else head for head, ids in zip(heads, found)]
            if len(after) > REMEMBERED_CUTS:
                after.clear()
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def rank_lines(spark: SparkSession, path: str) -> list[bytes]:
    """The lines of a rank file (about a megabyte; its size is fixed), read by the driver."""
    with open(path, "rb") as f:
        return f.read().splitlines()


def _in_groups(texts: pa.Array, most: int = GROUP_CHARS) -> Iterator[list[str]]:
    group, held = [], 0
    for t in texts:
        t = t.as_py() or ""
        if group and held + len(t) > most:
            yield group
            group, held = [], 0
        group.append(t)
        held += len(t)
    if group:
        yield group


def encode_documents(docs: DataFrame, rank_file: str, text: str | Column = "text",
                     pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns the columns of ``docs`` except the text, then ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers),
    ``decoded_sha256`` and, with ``keep_ids``, ``token_ids`` (array of int).
    Columns of ``docs`` with those names are replaced.  A null or empty text
    has no tokens.  Rows are independent: repeated rows give repeated
    results and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    lines = spark.sparkContext.broadcast(rank_lines(spark, rank_file))
    made = {"n_tokens", "ids_sha256", "decoded_sha256", "token_ids", "_text"}
    rest = [c for c in docs.columns if c not in made and c != text]
    source = docs.select(*[F.col(f"`{c}`") for c in rest],
                         (F.col(text) if isinstance(text, str) else text).cast("string").alias("_text"))
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", token_ids array<int>" if keep_ids else "")
    out_schema = source.drop("_text").schema
    for field in spark.createDataFrame([], schema).schema:
        out_schema = out_schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = None
        for batch in batches:
            bpe = bpe or ByteBpe.from_lines(lines.value, pattern)
            at = 0
            for group in _in_groups(batch.column(batch.num_columns - 1)):
                ids = bpe.encode_batch(group)
                part = batch.slice(at, len(group))
                at += len(group)
                columns = [*part.columns[:-1],
                           pa.array([len(i) // 4 for i in ids], pa.int64()),
                           pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                           pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids])]
                if keep_ids:
                    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, names=out_schema.names)

    return source.mapInArrow(run, out_schema)
