"""Type 1 and type 2 dimension maintenance.

Type 2 histories are built in one window pass per key instead of one
statement per version level:

1. keep one event per key and instant (the latest load wins, then the
   greatest tracked values), collapsing re-delivered copies map-side;
2. compare each event's state (deleted, or live with its values) with its
   predecessor's and keep only the events that change it;
3. a kept live event opens a version that ends at the next kept event.

Incremental merges rebuild just the keys touched by the new rows from the
stage log, which makes late and replayed rows exact, and leave every other
key's versions as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.functions.dates import local_time
from innkeeper.operators.joins import distinct_keys
from innkeeper.operators.keys import with_hash_key
from innkeeper.specs import HistorySpec, OverwriteSpec

# End of a version that is still open.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_ACTIVE = "is_active"

_TS, _LIVE = "_ts", "_live"


def open_end() -> Column:
    return local_time(OPEN_END)


def history_columns(spec: HistorySpec) -> list[str]:
    return [spec.sk_column, spec.key, *spec.tracked, VALID_FROM, VALID_TO, IS_ACTIVE]


def one_event_per_instant(staged: DataFrame, spec: HistorySpec) -> DataFrame:
    """One event per (key, change time): greatest load time, then greatest
    tracked values in column order, then live over deleted."""
    live = F.col(spec.active_flag) if spec.active_flag else F.lit(True)
    winner = F.struct(F.col(spec.loaded_at).alias("_l"), *[F.col(c) for c in spec.tracked],
                      live.alias(_LIVE))
    agg = (staged.where(F.col(spec.key).isNotNull() & F.col(spec.changed_at).isNotNull())
           .groupBy(F.col(spec.key), F.col(spec.changed_at).alias(_TS))
           .agg(F.max(winner).alias("_w")))
    return agg.select(spec.key, _TS, *[F.col(f"_w.{c}").alias(c) for c in spec.tracked],
                      F.coalesce(F.col(f"_w.{_LIVE}"), F.lit(True)).alias(_LIVE))


def _shuffled(rows: DataFrame, within: tuple[str, ...]) -> DataFrame:
    return rows.repartition(*within) if within else rows


def deciding_rows(staged: DataFrame, spec: HistorySpec, within: tuple[str, ...] = ()) -> DataFrame:
    """The staged rows that decide the history, one per (key, change time), with
    the columns of ``staged`` that it needs.  Rows decided earlier can be
    joined by new ones and decided again; the history stays that of all rows.

    ``within`` names columns that depend on the key alone, such as its bucket.
    They are kept, and rows are shuffled by them only, so that the result can
    be written by them without another shuffle."""
    names = [spec.loaded_at, *spec.tracked, *([spec.active_flag] if spec.active_flag else [])]
    rows = staged.where(F.col(spec.key).isNotNull() & F.col(spec.changed_at).isNotNull())
    return (_shuffled(rows, within).groupBy(*within, spec.key, spec.changed_at).agg(F.max(F.struct(*names)).alias("_w"))
            .select(spec.key, spec.changed_at, *[F.col(f"_w.{c}").alias(c) for c in names], *within))


def build_history(staged: DataFrame, spec: HistorySpec, decided: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """The full type 2 history of every key in ``staged``.  Rows that are ``decided``
    (see :func:`deciding_rows`, also for ``within``) are not grouped again."""
    if decided:
        live = F.col(spec.active_flag) if spec.active_flag else F.lit(True)
        events = _shuffled(staged, within).select(
            *within, spec.key, F.col(spec.changed_at).alias(_TS), *spec.tracked, F.coalesce(live, F.lit(True)).alias(_LIVE))
    else:
        events = one_event_per_instant(staged, spec)
    by_key = Window.partitionBy(*within, spec.key).orderBy(_TS)
    state = F.struct(F.col(_LIVE), F.when(F.col(_LIVE), F.struct(*[F.col(c) for c in spec.tracked])))
    if not spec.revive:
        earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
        seen_live = F.max(F.col(_LIVE).cast("int")).over(earlier)
        events = events.withColumn("_kill", (~F.col(_LIVE) & (F.coalesce(seen_live, F.lit(0)) == 1)).cast("int"))
        events = events.withColumn("_dead", F.coalesce(F.max("_kill").over(earlier), F.lit(0)))
        events = events.where(F.col("_dead") == 0).drop("_kill", "_dead")
    prev = F.lag(state).over(by_key)
    changes = F.when(prev.isNull(), F.col(_LIVE)).otherwise(~prev.eqNullSafe(state))
    kept = events.withColumn("_change", changes).where("_change")
    nxt = F.lead(_TS).over(by_key)
    versions = (kept.withColumn("_next", nxt).where(F.col(_LIVE))
                .select(*within, spec.key, *spec.tracked, F.col(_TS).alias(VALID_FROM),
                        F.coalesce(F.col("_next"), open_end()).alias(VALID_TO),
                        F.col("_next").isNull().alias(IS_ACTIVE)))
    return with_hash_key(versions, spec.sk_column, spec.key, VALID_FROM).select(*history_columns(spec), *within)


def merge_history(existing: DataFrame, staged_log: DataFrame, new_rows: DataFrame,
                  spec: HistorySpec) -> DataFrame:
    """Merge ``new_rows`` into ``existing``.

    ``staged_log`` is every staged row of the dimension, ``new_rows``
    included.  Keys named by ``new_rows`` are rebuilt from the log; the
    versions of all other keys are carried over unchanged.  A version that
    survives keeps its surrogate key, because keys hash (key, valid_from).
    """
    touched = distinct_keys(new_rows, spec.key)
    rebuilt = build_history(staged_log.join(touched, spec.key, "left_semi"), spec)
    untouched = existing.join(touched, spec.key, "left_anti")
    return untouched.select(*history_columns(spec)).unionByName(rebuilt)


def continue_history(before: DataFrame, after: DataFrame, spec: HistorySpec) -> DataFrame:
    """``after`` with the surrogate keys that its versions have in ``before``, and the
    ``change`` per version: 'inserted', 'closed' or 'same'.  Versions that only
    ``before`` has are returned too, as 'removed'."""
    was = before.select(spec.key, VALID_FROM, F.col(spec.sk_column).alias("_sk"), F.struct(VALID_TO, IS_ACTIVE).alias("_was"))
    both = after.withColumn("_now", F.struct(VALID_TO, IS_ACTIVE)).join(was, [spec.key, VALID_FROM], "full")
    change = (F.when(F.col("_was").isNull(), "inserted").when(F.col("_now").isNull(), "removed")
              .when(F.col("_was") != F.col("_now"), "closed").otherwise("same"))
    return (both.withColumn("change", change).withColumn(spec.sk_column, F.coalesce("_sk", spec.sk_column))
            .select(*history_columns(spec), "change"))


def history_changes(before: DataFrame, after: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per version (key, valid_from): 'inserted', 'removed', 'closed' or 'same'."""
    b = before.select(spec.key, VALID_FROM, F.col(VALID_TO).alias("_bto"), F.col(IS_ACTIVE).alias("_bact"),
                      F.lit(True).alias("_inb"))
    a = after.select(spec.key, VALID_FROM, F.col(VALID_TO).alias("_ato"), F.col(IS_ACTIVE).alias("_aact"),
                     F.lit(True).alias("_ina"))
    j = b.join(a, [spec.key, VALID_FROM], "full")
    change = (F.when(F.col("_inb").isNull(), "inserted")
              .when(F.col("_ina").isNull(), "removed")
              .when(~F.col("_bto").eqNullSafe(F.col("_ato")) | ~F.col("_bact").eqNullSafe(F.col("_aact")), "closed")
              .otherwise("same"))
    return j.select(spec.key, VALID_FROM, change.alias("change"))


def latest_rows(staged: DataFrame, spec: OverwriteSpec) -> DataFrame:
    """Per key, the row with the greatest (order..., payload...), order columns
    included: later rows can be added to it and the latest taken again."""
    names = [*spec.order, *spec.payload]
    agg = staged.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.max(F.struct(*names)).alias("_w"))
    return agg.select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in names])


def latest_per_key(staged: DataFrame, spec: OverwriteSpec) -> DataFrame:
    """Type 1 state: key and payload of :func:`latest_rows`."""
    return latest_rows(staged, spec).select(spec.key, *spec.payload)


def advance_latest(before: DataFrame, new_rows: DataFrame, spec: OverwriteSpec, within: tuple[str, ...] = ()) -> DataFrame:
    """:func:`latest_rows` of ``before``, itself a result of it, and ``new_rows``,
    with the ``change`` per key: 'inserted', 'updated' or 'same'.  ``within`` is as
    for :func:`deciding_rows`; both tables have these columns."""
    names, payload = [*spec.order, *spec.payload], F.struct(*spec.payload)
    rows = before.select(*within, spec.key, *names, F.lit(True).alias("_old")).unionByName(
        new_rows.select(*within, spec.key, *names, F.lit(False).alias("_old")))
    agg = _shuffled(rows.where(F.col(spec.key).isNotNull()), within).groupBy(*within, spec.key).agg(
        F.max(F.struct(*names)).alias("_w"), F.max(F.when(F.col("_old"), payload)).alias("_was"))
    latest = agg.select(*within, spec.key, *[F.col(f"_w.{c}").alias(c) for c in names], "_was")
    change = F.when(F.col("_was").isNull(), "inserted").when(~F.col("_was").eqNullSafe(payload), "updated").otherwise("same")
    return latest.withColumn("change", change).drop("_was")


def upsert_latest(existing: DataFrame, new_rows: DataFrame, spec: OverwriteSpec) -> DataFrame:
    """Apply ``new_rows`` (all landed after ``existing`` was built) to a type 1
    dimension.  Returns the new dimension with a ``change`` column:
    'inserted', 'updated' (a payload value differs, NULL-safe) or 'unchanged'."""
    latest = latest_per_key(new_rows, spec)
    old = existing.select(spec.key, *[F.col(c).alias(f"_old_{c}") for c in spec.payload],
                          F.lit(True).alias("_old"))
    new = latest.select(spec.key, *spec.payload, F.lit(True).alias("_new"))
    j = old.join(new, spec.key, "full")
    differs = F.lit(False)
    for c in spec.payload:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (F.when(F.col("_old").isNull(), "inserted")
              .when(F.col("_new").isNull(), "unchanged")
              .when(differs, "updated").otherwise("unchanged"))
    values = [F.when(F.col("_new").isNotNull(), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c)
              for c in spec.payload]
    return j.select(spec.key, *values, change.alias("change"))


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key that is not deleted."""
    return history.where(F.col(IS_ACTIVE))


def versions_as_of(history: DataFrame, at) -> DataFrame:
    """Versions valid at ``at``: ``valid_from <= at < valid_to``."""
    t = local_time(at)
    return history.where((F.col(VALID_FROM) <= t) & (t < F.col(VALID_TO)))


def integrity_summary(history: DataFrame, spec: HistorySpec, table_name: str | None = None) -> DataFrame:
    """One row of checks for a type 2 history.

    Overlaps are found between neighbours in ``valid_from`` order (non-empty
    versions only): if any two versions of a key intersect, some adjacent pair
    does, so one window pass per key suffices.
    """
    nonempty = history.where(F.col(VALID_FROM) < F.col(VALID_TO))
    by_key = Window.partitionBy(spec.key).orderBy(VALID_FROM, VALID_TO)
    nxt = nonempty.withColumn("_nf", F.lead(VALID_FROM).over(by_key))
    overlap_keys = (nxt.where(F.col("_nf") < F.col(VALID_TO)).select(spec.key).distinct()
                    .agg(F.count(F.lit(1)).alias("overlapping_keys")))
    per_key = history.groupBy(spec.key).agg(F.count_if(F.col(IS_ACTIVE)).alias("_act"))
    multi = per_key.agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_act") > 1).alias("multi_active_keys"))
    per_sk = history.groupBy(spec.sk_column).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_sk.agg(F.count_if(F.col("_n") > 1).alias("duplicate_sks"))
    totals = history.agg(F.count(F.lit(1)).alias("versions"),
                         F.count_if(F.col(VALID_FROM) >= F.col(VALID_TO)).alias("empty_versions"))
    return totals.select(
        F.lit(table_name or spec.table).alias("table_name"), F.col("versions").cast("bigint"),
        F.lit(multi.select("keys").scalar()).cast("bigint").alias("keys"),
        F.lit(overlap_keys.scalar()).cast("bigint").alias("overlapping_keys"),
        F.lit(multi.select("multi_active_keys").scalar()).cast("bigint").alias("multi_active_keys"),
        F.col("empty_versions").cast("bigint"),
        F.lit(dup.scalar()).cast("bigint").alias("duplicate_sks"))


def change_counts(before: DataFrame, after: DataFrame, spec: HistorySpec, table_name: str | None = None) -> DataFrame:
    """Versions inserted, closed and removed between two builds of a history."""
    ch = history_changes(before, after, spec)
    agg = ch.agg(F.count_if(F.col("change") == "inserted").alias("inserted"),
                 F.count_if(F.col("change") == "closed").alias("closed"),
                 F.count_if(F.col("change") == "removed").alias("removed"))
    return agg.select(F.lit(table_name or spec.table).alias("table_name"),
                      F.col("inserted").cast("bigint"), F.col("closed").cast("bigint"),
                      F.col("removed").cast("bigint"), F.lit(0).cast("bigint").alias("updated"),
                      (F.col("inserted") + F.col("closed")).cast("bigint").alias("records_processed"))


def overwrite_change_counts(upserted: DataFrame, table_name: str) -> DataFrame:
    """Keys inserted and updated by a type 1 upsert (see :func:`upsert_latest`)."""
    agg = upserted.agg(F.count_if(F.col("change") == "inserted").alias("inserted"),
                       F.count_if(F.col("change") == "updated").alias("updated"))
    return agg.select(F.lit(table_name).alias("table_name"), F.col("inserted").cast("bigint"),
                      F.lit(0).cast("bigint").alias("closed"), F.lit(0).cast("bigint").alias("removed"),
                      F.col("updated").cast("bigint"),
                      (F.col("inserted") + F.col("updated")).cast("bigint").alias("records_processed"))
