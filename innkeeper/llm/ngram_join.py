"""Similarity join of documents on their sets of word n-grams.

Two sets of a similarity of 0.8 or more differ little: of a set's n n-grams, at
most n / 5 are missing in the other one, and both together have at most n / 4
that are not shared.  Every step rests on these bounds, so no link is lost.

1. **Sets that cannot have a link go first.**  A set of which more than a fifth
   stands in no other set has none (``_lone_grams``).  Most documents end here.
2. **Token-combination prefixes.**  The n-grams of the others are ordered by the
   number of sets that hold them.  Rare ones are index keys by themselves, as
   far as the prefix of n / 5 + 1 reaches.  Two sets that share no rare n-gram
   share frequent ones only; all their rare ones count as differences, and b of
   the n / 4 are left.  So they have two frequent n-grams in common that are
   neighbours in both, among the first 2b + 2.  The prefix is extended to these,
   and neighbours are indexed together (``_index``).
3. **Verification.**  Sets that keys connect form families.  Tasks compare the
   sets of a family in blocks of bounded size, a large family in many tasks, and
   return one label per linked set, never pairs (``_linked``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeeper.llm.components import connected_components, release_unused
from innkeeper.llm.words import Chunk, chunks, mix, span_hashes, windows
from innkeeper.session import checkpoint_root, written

NGRAM = 5
# An n-gram that more sets hold than this is indexed with its neighbour.
FREQUENT = 32
# Size of a block of sets that a task compares with another one: their n-grams, and so many more for each set.
BLOCK = 1 << 19
PER_SET = 256
# N-grams of a block that are multiplied at a time.
COLUMNS = 2048


def _sets(chunk: Chunk) -> list[np.ndarray]:
    """The distinct n-gram hashes of every text, in order."""
    starts, ends, first = chunk.words()
    words = chunk.word_hashes(starts, ends, lower=True)
    grams, at = windows(words, first, NGRAM)
    cuts = np.searchsorted(at, first)
    short = span_hashes(words, first[:-1], np.minimum(first[1:], first[:-1] + NGRAM - 1))
    out = []
    for i in range(len(chunk)):
        if cuts[i] < cuts[i + 1]:
            out.append(np.unique(grams[cuts[i] : cuts[i + 1]] >> np.uint64(1)))
        else:
            out.append(short[i : i + 1] >> np.uint64(1) if first[i] < first[i + 1] else short[:0])
    return out


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each whole set."""
    return np.array([int(mix(s).sum(dtype=np.uint64) >> np.uint64(1)) for s in sets], np.int64)


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (hash of the whole set) and ``n`` (its size) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                sets = _sets(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(_nodes(sets)), pa.array([len(s) for s in sets], pa.int64())],
                    names=["doc_id", "node", "n"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, node long, n long")


def _half_of_grams(docs: DataFrame) -> DataFrame:
    """``node`` and ``gram`` for the n-grams of every text whose hash is even."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                sets = _sets(chunk)
                nodes = np.repeat(_nodes(sets), [len(s) for s in sets])
                grams = np.concatenate(sets).view(np.int64)
                even = grams & 1 == 0
                yield pa.RecordBatch.from_arrays([pa.array(nodes[even]), pa.array(grams[even])], names=["node", "gram"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "node long, gram long")


def _whole_sets(docs: DataFrame) -> DataFrame:
    """``node`` and ``grams``, the whole set, of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                sets = _sets(chunk)
                yield pa.RecordBatch.from_arrays([pa.array(_nodes(sets)), _lists(sets)], names=["node", "grams"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "node long, grams array<bigint>")


def _lone_grams(postings: DataFrame) -> DataFrame:
    """``node`` and ``lone``: how many of its n-grams no other set holds.  Such an
    n-gram names its only set, so no join is needed; copies of a set are one."""
    return (postings.groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
            .groupBy("node").agg(F.count(F.lit(1)).alias("lone")))


def _with_possible_links(sets: DataFrame, postings: DataFrame) -> DataFrame:
    """The rows of ``sets`` of which at most a fifth of the n-grams stands in no other set."""
    return (sets.join(_lone_grams(postings).withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
            .where(F.coalesce("lone", F.lit(0)) <= F.floor(F.col("n") / 5)).drop("_node", "lone"))


def _index(sets: DataFrame) -> DataFrame:
    """``node`` and ``key``: rare n-grams and pairs of frequent ones, as the module describes."""
    postings = sets.select("node", "n", F.explode("grams").alias("gram"))
    shared = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).where("held > 1").withColumnRenamed("gram", "_gram")
    ordered = (postings.join(shared, F.col("gram") == F.col("_gram")).groupBy("node", "n")
               .agg(F.array_sort(F.collect_list(F.struct("held", "gram"))).alias("grams")))
    split = ordered.select("node", "n", F.size("grams").alias("shared"),
                           F.filter("grams", lambda g: g.held <= FREQUENT).alias("rare"),
                           F.transform(F.filter("grams", lambda g: g.held > FREQUENT), lambda g: g.gram).alias("frequent"))
    alone = F.col("n") - F.col("shared")
    prefix = F.greatest(F.floor(F.col("n") / 5) + 1 - alone, F.lit(0)).cast("int")
    left = F.floor(F.col("n") / 4) - alone - F.size("rare")
    pairs = F.least(2 * left + 1, F.size("frequent") - 1)
    singles = F.transform(F.slice("rare", F.lit(1), prefix), lambda g: g.gram)
    neighbours = F.transform(F.slice("frequent", F.lit(1), F.greatest(pairs, F.lit(0)).cast("int")),
                             lambda g, i: F.xxhash64(g, F.get("frequent", i + 1)))
    return split.select("node", F.explode(F.concat(singles, neighbours)).alias("key"))


def _families(index: DataFrame) -> DataFrame:
    """``node`` and ``family`` for all sets that keys connect to others."""
    hubs = (index.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
            .select(F.col("key").alias("_key"), "hub"))
    met = index.join(hubs, F.col("key") == F.col("_key")).select("node", "hub").distinct()
    return connected_components(met, "node", "hub").select(F.col("node").alias("_node"), F.col("component").alias("family"))


def _labels(nodes: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The linked ones of ``nodes``, each with one node of those that links connect it to."""
    sizes = np.array([len(s) for s in sets])
    grams, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    on = held[column] > 1
    row, column = row[on], (np.cumsum(held > 1) - 1)[column[on]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        holds = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        holds[row[part], column[part] - low] = 1
        common += holds @ holds.T
    linked = np.stack([9 * common[i].astype(np.int64) >= 4 * (sizes[i] + sizes) for i in range(len(sets))])
    label = np.full(len(sets), -1)
    for i in range(len(sets)):
        if label[i] < 0:
            new = np.array([i])
            while len(new):
                label[new] = i
                new = np.flatnonzero(linked[new].any(0) & (label < 0))
    some = np.bincount(label, minlength=len(sets))[label] > 1
    return nodes[some], nodes[label[some]]


def _linked(sets: DataFrame) -> DataFrame:
    """``a`` and ``b``: linked sets of each ``family``, with one that links connect them to."""
    weight = F.col("n") + PER_SET
    blocks = (sets.groupBy("family").agg(F.ceil(F.sum(weight) / BLOCK).cast("int").alias("blocks"))
              .withColumnRenamed("family", "_family"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Every two blocks of a family meet in one task; a family of one block meets itself.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))))
    parts = (sets.join(blocks, F.col("family") == F.col("_family")).withColumn("block", block).withColumn("other", other)
             .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "grams"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            family, low, high, node = (batch.column(i).to_numpy() for i in range(4))
            for i, grams in enumerate(batch.column(4)):
                yield (family[i], low[i], high[i]), node[i], grams.values.to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in groupby(rows(batches), key=lambda r: r[0]):
            _, nodes, sets = zip(*part)
            if len(nodes) > 1:
                a, b = _labels(np.array(nodes), list(sets))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (parts.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
            .mapInArrow(run, "a long, b long"))


def _connected(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``label``, the same for all sets that links of a similarity
    of 0.8 or more connect, for every set that has a link."""
    # A written table has a known size: Spark sends its ids to the texts while they are few.
    possible = written(_with_possible_links(sets, _half_of_grams(docs)).select(F.col("doc_id").alias("_wanted")), "possible")
    release_unused(docs.sparkSession)
    texts = docs.join(possible, F.col("doc_id") == F.col("_wanted"), "left_semi")
    whole = written(_whole_sets(texts).groupBy("node").agg(F.first("grams").alias("grams"))
                    .withColumn("n", F.size("grams").cast("long")), "ngrams")
    # Without the sets that are gone, others hold more n-grams alone.
    for _ in range(2):
        left = _with_possible_links(whole.select("node", "n"), whole.select("node", F.explode("grams").alias("gram")))
        whole = written(whole.join(left.select(F.col("node").alias("_node")), F.col("node") == F.col("_node"), "left_semi"), "ngrams")
    families = _families(_index(whole).checkpoint()).checkpoint()
    links = _linked(whole.join(families, F.col("node") == F.col("_node")).drop("_node")).checkpoint()
    return connected_components(links).select("node", F.col("component").alias("label"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents by links of a Jaccard similarity of 0.8 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of bytes other than ASCII white space, with A-Z in lower case; a
    document's set holds its distinct 5-word sequences, or its whole text's
    words as one where there are fewer.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links reach.  Null and wordless texts have no links, nor has a row
    whose ``doc_id`` is null; they are alone in their component.  Repeated
    rows are linked like any copies; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = written(_sizes(docs), "sizes")
    sets = (rows.where("n > 0 and doc_id is not null").groupBy("node")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))).checkpoint()
    members = (sets.select("node", "doc_id").join(_connected(docs, sets), "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    least = members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(least, "label").select(F.col("node").alias("_node"), "component_id")
    return (rows.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
            .join(labels, F.col("node") == F.col("_node"), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the lowest
    ``doc_id``, and of rows that repeat it, one.  Documents alone in their
    group stay, null ids included."""
    groups = similar_documents(docs.select("doc_id", "text"))
    # Written tables have a known size: Spark sends these ids to the texts while they are few.
    gone = written(groups.where("component_id != doc_id").select(F.col("doc_id").alias("_gone")).distinct(), "near-copies")
    kept = docs.join(gone, F.col("doc_id").cast("long") == F.col("_gone"), "left_anti")
    again = written(kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                    .select(F.col("doc_id").alias("_again")), "repeated-ids")
    repeats = F.col("doc_id") == F.col("_again")
    return (kept.join(again, repeats, "left_anti")
            .unionByName(kept.join(again, repeats, "left_semi").dropDuplicates(["doc_id"])))
