"""Join helpers: broadcasts behind a size check, and joins that split hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeeper.operators.keys import collapse_copies, expand_copies
from innkeeper.session import checkpoint_root

# Largest row count a dimension may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000

# A join key with more rows than this on the streamed side is split over
# several tasks, one split per this many rows.
HOT_KEY_ROWS = 1_000_000


def bounded(df: DataFrame, max_rows: int) -> tuple[DataFrame | None, int]:
    """``(df, row count)`` when ``df`` provably has at most ``max_rows`` rows,
    else ``(None, max_rows + 1)``.  Nothing is cached, so later reads of the
    same folders see what was added to them."""
    n = df.limit(max_rows + 1).count()
    return (df if n <= max_rows else None), n


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df``.

    Above the bound ``df`` is returned as is, and Spark shuffles both sides
    (adaptive execution can still switch to a broadcast at run time from
    measured sizes).
    """
    kept, _ = bounded(df, max_rows)
    return F.broadcast(kept) if kept is not None else df


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Non-null distinct values of one column; partial aggregation collapses
    repeated keys before the shuffle, so a hot key costs one row per task."""
    out = df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias or column))
    return out.distinct()


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Values of ``key`` held by more than ``hot_rows`` rows of ``df``, as
    ``_hot_key``, with ``_splits``: how many tasks share each one."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > hot_rows).select(
        F.col(key).alias("_hot_key"), F.ceil(F.col("_n") / hot_rows).cast("int").alias("_splits"))


def split_hot_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        residual: Column | None = None, hot_rows: int = HOT_KEY_ROWS,
                        key_source: DataFrame | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key`` (and
    ``residual``), with the rows of hot left keys spread over several tasks.

    The right side must hold few rows per key (a dimension history).  Rows of
    a hot key are first collapsed to distinct rows with a copy count (a group
    of identical rows is one row), each distinct row is given one of the
    key's splits by its hash, the right rows of the key are copied to every
    split, and the copies are regenerated in bounded chunks after the join.
    Other keys join as usual.  Column names of the two sides must differ.

    Keys are counted on ``key_source`` when given: a cheaper frame holding
    ``left_key`` with the same number of rows per key as ``left`` (its
    input before row-preserving steps), so counting does not recompute them.
    When keys are split, both sides are first checkpointed to the session's
    shared checkpoint folder: the hot and the other rows are then read from
    one materialized copy instead of computing ``left``'s whole lineage once
    per branch, and lost executors recompute nothing upstream of it.
    """
    cond = F.col(left_key) == F.col(right_key)
    if residual is not None:
        cond = cond & residual
    counted = left if key_source is None else key_source
    checkpoint_root(left.sparkSession)
    hot = hot_keys(counted, left_key, hot_rows).checkpoint()
    if hot.isEmpty():
        return left.join(right, cond, "left")
    left, right = left.checkpoint(), right.checkpoint()
    hot = checked_broadcast(hot)
    cols = left.columns
    tagged = left.join(hot, F.col(left_key) == F.col("_hot_key"), "left").drop("_hot_key")
    cold = tagged.where(F.col("_splits").isNull()).drop("_splits").join(right, cond, "left")
    heavy = collapse_copies(tagged.where(F.col("_splits").isNotNull()), "_copies")
    heavy = heavy.withColumn("_lsplit", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_splits")))
    heavy_right = (right.join(hot, F.col(right_key) == F.col("_hot_key"))
                   .withColumn("_rsplit", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)))
                   .drop("_hot_key", "_splits"))
    matched = heavy.join(heavy_right, cond & (F.col("_lsplit") == F.col("_rsplit")), "left")
    matched = expand_copies(matched.drop("_splits", "_lsplit", "_rsplit"), "_copies")
    return cold.unionByName(matched)
