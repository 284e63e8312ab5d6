"""Surrogate keys that survive reruns and retries.

Keys are hashes of the identity of a row (a business key and the start of a
version, or a fact row and its ordinal among equal copies), never of the
position of a row in a partition, so a retried task or a rerun produces the
same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.functions.hashing import stable_key
from innkeeper.session import written

# Copies of one row are expanded in chunks of this many, spread over tasks,
# so a value repeated millions of times is not numbered by one task.
COPY_CHUNK = 100_000


def with_hash_key(df: DataFrame, sk_column: str, *identity: str) -> DataFrame:
    """Add ``sk_column``, a stable hash of the identity columns."""
    return df.withColumn(sk_column, stable_key(df, *identity))


def collapse_copies(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """One row per group of identical rows, with the group's size in ``copies``.
    Counting is map-side combined, so a row repeated millions of times costs
    one row per task before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def expand_copies(counted: DataFrame, copies: str = "_copies", ordinal: str | None = None,
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """Undo :func:`collapse_copies`: regenerate ``copies`` rows of each row,
    numbered 0, 1, 2, ... in ``ordinal`` when given.  Groups of more than ``chunk``
    rows are cut into chunks that are redistributed before expansion, keeping
    every task's share bounded; the others are expanded where they are."""
    cols = [c for c in counted.columns if c != copies]
    few = counted.where(F.col(copies) <= chunk).withColumn(ordinal or "_ordinal", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(copies) - 1))).drop(copies)
    chunks = counted.where(F.col(copies) > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(copies) - 1) / chunk).cast("bigint"))))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    lo = F.col("_chunk") * chunk
    hi = F.least(F.col(copies), lo + chunk) - 1
    expanded = spread.withColumn(ordinal or "_ordinal", F.explode(F.sequence(lo, hi)))
    expanded = few.unionByName(expanded.drop(copies, "_chunk"))
    return expanded if ordinal else expanded.drop("_ordinal")


def with_copy_ordinal(df: DataFrame, ordinal: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Number equal rows 0, 1, 2, ... within each group of identical rows.

    Equal rows are indistinguishable, so they are counted and regenerated
    with an ordinal (see :func:`collapse_copies` and :func:`expand_copies`).
    """
    return expand_copies(collapse_copies(df, "_copies"), "_copies", ordinal, chunk)


def has_equal_keys(df: DataFrame, sk_column: str) -> bool:
    """Whether any two rows share a key."""
    return not df.groupBy(sk_column).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").isEmpty()


def with_unique_keys(rows: DataFrame, taken: DataFrame, sk_column: str, *identity: str) -> DataFrame:
    """``rows`` with keys that neither another row nor ``taken`` (one key column) has.

    Where hashes are equal, the row with the least identity keeps its key, and
    the others are hashed again with the number of the attempt, until no two are
    equal.  The outcome depends on the values alone, so a rerun repeats it.
    """
    taken = taken.select(F.col(sk_column).alias("_taken")).distinct()
    rows = rows.withColumn("_try", F.lit(0))
    order = Window.partitionBy(sk_column).orderBy("_try", *identity)
    while True:
        marked = (rows.withColumn("_place", F.row_number().over(order)).join(taken, F.col(sk_column) == F.col("_taken"), "left")
                  .withColumn("_clash", (F.col("_place") > 1) | F.col("_taken").isNotNull()))
        marked = written(marked.drop("_place", "_taken"), "equal-keys")
        if marked.where("_clash").isEmpty():
            return marked.drop("_try", "_clash")
        again = marked.withColumn("_try", F.col("_try") + F.col("_clash").cast("int"))
        rows = again.withColumn(sk_column, F.when(F.col("_clash"), stable_key(again, *identity, "_try")).otherwise(F.col(sk_column))).drop("_clash")
