"""Table-in, table-out operators for source-side changes and derived sets.

Sampling, weighted assignment, settling and billing bookings, costing jobs,
patching attributes and repricing.  Randomness comes from a seeded md5 of the
row key, so every result is repeatable and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.functions.dates import local_time
from innkeeper.functions.hashing import md5_prefix_int
from innkeeper.operators.joins import checked_broadcast

_HALF_BITS = 16
_HALF = 1 << _HALF_BITS


def _seeded_hash(seed: int, key: Column) -> Column:
    return md5_prefix_int(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def sample_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exact-size sample of the distinct keys of ``df`` without replacement.

    Keys are ordered by a seeded 32-bit hash, ties by key; the first ``n`` are
    sampled.  Instead of sorting everything into one task, two 65,536-bucket
    histograms of the hash (high half, then low half within the one bucket
    that holds the cut) locate the cut-off hash value; only the keys sharing
    that exact value are ranked.  Returns ``key, sampled``.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_h", _seeded_hash(seed, F.col(key)))
    if n <= 0:
        return keys.select(key, F.lit(False).alias("sampled"))
    hi_counts = sorted(keys.groupBy(F.shiftright("_h", _HALF_BITS).alias("b")).count().collect())
    seen, bucket = 0, None
    for row in hi_counts:
        if seen + row["count"] >= n:
            bucket = row["b"]
            break
        seen += row["count"]
    if bucket is None:
        return keys.select(key, F.lit(True).alias("sampled"))
    in_bucket = keys.where(F.shiftright("_h", _HALF_BITS) == bucket)
    lo_counts = sorted(in_bucket.groupBy(F.col("_h").bitwiseAND(_HALF - 1).alias("b")).count().collect())
    cut = None
    for row in lo_counts:
        if seen + row["count"] >= n:
            cut, need = bucket * _HALF + row["b"], n - seen
            break
        seen += row["count"]
    ties = keys.where(F.col("_h") == cut).withColumn("_r", F.row_number().over(Window.orderBy(key)))
    chosen_ties = checked_broadcast(ties.where(F.col("_r") <= need).select(key, F.lit(True).alias("_tie")))
    marked = keys.join(chosen_ties, key, "left")
    sampled = (F.col("_h") < cut) | F.coalesce(F.col("_tie"), F.lit(False))
    return marked.select(key, sampled.alias("sampled"))


def assign_weighted(df: DataFrame, key: str, weights: Sequence[tuple[str, float]], seed: int,
                    label: str = "label") -> DataFrame:
    """Give each row a label drawn by weight: with u in [0, 1) from a seeded
    hash of the key and cumulative shares c_i, the first label with u < c_i."""
    if not weights or any(w <= 0 for _, w in weights):
        raise ValueError("weights must be a non-empty list of positive weights")
    total = float(sum(w for _, w in weights))
    u = _seeded_hash(seed, F.col(key)) / F.lit(4294967296.0)
    expr = None
    running = 0.0
    for name, w in weights:
        running += w
        share = running / total
        expr = F.when(u < F.lit(share), F.lit(name)) if expr is None else expr.when(u < F.lit(share), F.lit(name))
    expr = expr.otherwise(F.lit(weights[-1][0]))
    return df.withColumn(label, expr)


def split_requests(requests: DataFrame, key: str, start: str, length: str, at: str,
                   end: str = "checkout_date", status_column: str = "status",
                   initial_status: str = "waiting") -> tuple[DataFrame, DataFrame]:
    """Split requests into a dimension row (initial status, length, stamped at
    ``at``) and a fact row with the derived end date ``start + length``.  A key
    requested more than once has one dimension row, its latest request's."""
    dim = (requests.groupBy(key).agg(F.max(F.struct(at, length)).alias("_r"))
           .select(key, F.lit(initial_status).alias(status_column), f"_r.{length}", F.col(f"_r.{at}").alias("last_update")))
    fact = requests.withColumn(end, F.date_add(F.col(start), F.col(length))).drop(length)
    return dim, fact


def settle(pending: DataFrame, arrivals: DataFrame, key: str, at, status_column: str = "status",
           arrived: str = "checked_in", missed: str = "cancelled") -> DataFrame:
    """Settle pending rows: ``arrived`` when ``arrivals`` holds the key, else
    ``missed``; stamped with ``at``."""
    seen = arrivals.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_arrived", F.lit(True))
    j = pending.join(seen, key, "left")
    status = F.when(F.col("_arrived"), F.lit(arrived)).otherwise(F.lit(missed))
    return j.withColumn(status_column, status).withColumn("last_update", local_time(at)).drop("_arrived")


def single_value_per_key(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """Keys whose rows name exactly one value of each of ``cols``, with that value."""
    aggs = []
    for c in cols:
        aggs += [F.count_distinct(c).alias(f"_n_{c}"), F.first(c, ignorenulls=True).alias(c)]
    agg = df.groupBy(key).agg(*aggs)
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(f"_n_{c}") == 1)
    return agg.where(cond).select(key, *cols)


def patch_attributes(current: DataFrame, patches: DataFrame, key: str, columns: Sequence[str], at,
                     changed_at: str = "last_update") -> DataFrame:
    """New source versions of ``current`` rows named by ``patches``: the patched
    columns take the patch value where it is not NULL, and ``changed_at`` is
    stamped with ``at``.  Rows without a patch are not returned."""
    p = patches.select(key, *[F.col(c).alias(f"_p_{c}") for c in columns])
    j = current.join(p, key)
    for c in columns:
        j = j.withColumn(c, F.coalesce(F.col(f"_p_{c}"), F.col(c)))
    return j.drop(*[f"_p_{c}" for c in columns]).withColumn(changed_at, local_time(at))


def reprice(current: DataFrame, deltas: DataFrame, key: str, price: str, delta: str, at,
            floor: float | None = None, changed_at: str = "last_update") -> DataFrame:
    """New source versions with ``price + delta``, not below ``floor`` when given."""
    j = current.join(deltas.select(key, delta), key)
    dtype = dict(current.dtypes)[price]
    new_price = F.col(price) + F.col(delta)
    if floor is not None:
        new_price = F.greatest(new_price, F.lit(floor))
    return (j.withColumn(price, new_price.cast(dtype)).drop(delta)
            .withColumn(changed_at, local_time(at)))
