"""Fact loading with point-in-time surrogate-key lookups.

A fact takes the version of each dimension that was valid when the fact was
recorded (``valid_from <= at < valid_to``, so a fact on a boundary takes the
later version).  The lookup is an equi-join on the business key with a range
residual: Spark hashes or sorts on the key and checks the range per match,
never a nested loop.  Facts that find no version are returned separately so
they can be retried once the dimension catches up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeeper.functions.dates import date_key
from innkeeper.functions.hashing import stable_key
from innkeeper.operators.asof import with_last_version
from innkeeper.operators.joins import HOT_KEY_ROWS, bounded, hot_keys, split_hot_left_join
from innkeeper.operators.keys import with_copy_ordinal
from innkeeper.operators.scd import VALID_FROM, VALID_TO
from innkeeper.session import written
from innkeeper.specs import FactSpec, HistorySpec, Lookup

MISSING = "missing"

# Histories up to this size are broadcast to the fact scan; larger ones are
# joined by shuffle, with the facts of hot business keys split over tasks.
LOOKUP_BROADCAST_ROWS = 2_000_000

# Facts of a key with more versions than this are joined to them by ranges of time.
LONG_HISTORY = 1_000


@dataclass
class FactLoad:
    """Loaded facts and the accepted rows that could not be resolved."""

    loaded: DataFrame
    unresolved: DataFrame
    resolved: DataFrame


def _left_join_versions(fact: DataFrame, versions: DataFrame, key: str, at: str, prefix: str, in_range: Column, version_rows: DataFrame) -> DataFrame:
    """``fact`` left-joined to its valid version, where there are too many versions to broadcast.

    Most keys have few versions, so that an equi-join compares each fact with
    few rows, and adaptive execution splits the facts of a hot key.  Only facts
    of keys with long histories take the dearer way by ranges of time.
    """
    long = written(hot_keys(version_rows, version_rows.columns[0], LONG_HISTORY).select("_hot_key"), "long-histories")
    same = F.col(key) == F.col(f"{prefix}_k")
    if long.isEmpty():
        return fact.join(versions, same & in_range, "left")
    is_long, long = F.col(key) == F.col("_hot_key"), F.broadcast(long)
    few = fact.join(long, is_long, "left_anti").join(versions, same & in_range, "left")
    found = with_last_version(fact.join(long, is_long, "left_semi"), versions.join(long, F.col(f"{prefix}_k") == F.col("_hot_key"), "left_semi"),
                              key, at, f"{prefix}_k", f"{prefix}_vf", "_version")
    valid = F.col(at) < F.col(f"_version.{prefix}_vt")
    return few.unionByName(found.select(*fact.columns, *[F.when(valid, F.col(f"_version.{c}")).alias(c) for c in versions.columns]))


def attach_version(fact: DataFrame, history: DataFrame, hist_spec: HistorySpec, lookup: Lookup,
                   at: str, boundary: str = "half_open", broadcast_rows: int | None = LOOKUP_BROADCAST_ROWS,
                   hot_rows: int | None = None, key_source: DataFrame | None = None,
                   version_rows: DataFrame | None = None) -> DataFrame:
    """Left-join ``fact`` to the version of ``history`` valid at ``fact[at]``.

    Adds ``hist_spec.sk_column`` (NULL when no version matches) and, when the
    lookup asks for it, the matched version's start.  ``boundary='closed'``
    matches ``valid_from <= at <= valid_to`` instead, which doubles facts on a
    boundary between two versions.

    ``broadcast_rows`` bounds the history size that is broadcast; ``0`` says
    the history is known to be larger, ``None`` that the caller already
    placed it (broadcast) and it is joined as given.  A larger history is
    joined by shuffle, and by ranges of time (see :func:`with_last_version`) for
    keys with more than :data:`LONG_HISTORY` versions.  Versions are counted on
    ``version_rows`` when given: a cheaper frame with the business key and at
    least as many rows per key.  With a closed boundary, or with ``hot_rows``,
    the facts of keys with more than ``hot_rows`` rows (default
    :data:`HOT_KEY_ROWS`) are split; keys are counted on ``key_source`` when
    given (see :func:`split_hot_left_join`).
    """
    prefix = f"_{lookup.name}"
    versions = history.select(F.col(hist_spec.key).alias(f"{prefix}_k"),
                              F.col(hist_spec.sk_column),
                              F.col(VALID_FROM).alias(f"{prefix}_vf"),
                              F.col(VALID_TO).alias(f"{prefix}_vt"))
    ts = F.col(at)
    upper = ts <= F.col(f"{prefix}_vt") if boundary == "closed" else ts < F.col(f"{prefix}_vt")
    in_range = (F.col(f"{prefix}_vf") <= ts) & upper
    small = None
    if broadcast_rows:
        small, _ = bounded(versions, broadcast_rows)
    if broadcast_rows is None or small is not None:
        placed = versions if small is None else F.broadcast(small)
        joined = fact.join(placed, (F.col(lookup.fact_key) == F.col(f"{prefix}_k")) & in_range, "left")
    elif boundary == "half_open" and hot_rows is None:
        counted = (history if version_rows is None else version_rows).select(hist_spec.key)
        joined = _left_join_versions(fact, versions, lookup.fact_key, at, prefix, in_range, counted)
    else:
        joined = split_hot_left_join(fact, versions, lookup.fact_key, f"{prefix}_k", in_range,
                                     HOT_KEY_ROWS if hot_rows is None else hot_rows, key_source)
    if lookup.valid_from_as:
        joined = joined.withColumnRenamed(f"{prefix}_vf", lookup.valid_from_as)
    return joined.drop(f"{prefix}_k", f"{prefix}_vf", f"{prefix}_vt")


def resolve(fact: DataFrame, spec: FactSpec, histories: dict[str, DataFrame],
            hist_specs: dict[str, HistorySpec], boundary: str = "half_open",
            checked: frozenset[str] = frozenset(), large: frozenset[str] = frozenset(),
            key_source: DataFrame | None = None, version_rows: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply every lookup of ``spec``; adds the surrogate keys and ``missing``,
    the comma-joined names of failed lookups (NULL when all succeed).
    Histories named in ``checked`` were already broadcast by the caller and
    are joined as given; those in ``large`` are known to be too big to
    broadcast; the others are size-checked here.  ``key_source`` (default
    ``fact``) is where hot lookup keys are counted: it must hold the fact's
    rows per key, as the accepted rows do before row ids are added.
    ``version_rows`` are, per history, as for :func:`attach_version`."""
    out = fact
    for lookup in spec.lookups:
        rows = (None if lookup.dimension in checked else 0 if lookup.dimension in large
                else LOOKUP_BROADCAST_ROWS)
        out = attach_version(out, histories[lookup.dimension], hist_specs[lookup.dimension], lookup,
                             spec.at, boundary, rows, key_source=fact if key_source is None else key_source,
                             version_rows=(version_rows or {}).get(lookup.dimension))
    failed = [F.when(F.col(hist_specs[lk.dimension].sk_column).isNull(), F.lit(lk.name))
              for lk in spec.lookups]
    missing = F.concat_ws(",", *failed) if failed else F.lit("")
    return out.withColumn(MISSING, F.when(missing != "", missing))


def with_date_keys(df: DataFrame, date_keys: tuple[tuple[str, str], ...]) -> DataFrame:
    for date_col, key_col in date_keys:
        df = df.withColumn(key_col, date_key(date_col))
    return df


def with_row_ids(df: DataFrame, row_id: str, identity: list[str], offsets: DataFrame | None = None) -> DataFrame:
    """A stable id per row, distinct for equal copies: a hash of the row and
    its ordinal among identical rows.  ``offsets`` (identity columns plus
    ``_offset``) counts copies already numbered by an earlier load, so copies
    split across increments continue the numbering instead of repeating it."""
    numbered = with_copy_ordinal(df, "_copy")
    if offsets is not None:
        numbered = (numbered.join(offsets, identity, "left")
                    .withColumn("_copy", F.col("_copy") + F.coalesce(F.col("_offset"), F.lit(0)))
                    .drop("_offset"))
    return numbered.withColumn(row_id, stable_key(numbered, *identity, "_copy")).drop("_copy")


def count_changes(before: DataFrame, after: DataFrame, row: list[str], versions: list[str]) -> DataFrame:
    """How two loads of a fact differ, as one row of ``inserted``, ``removed`` and
    ``updated``.

    Facts have no key, so loads are compared as multisets of the columns ``row``:
    copies that only one side has are inserted or removed; copies on both
    sides whose ``versions`` (starts of the versions looked up) differ are
    updated.
    """
    sides = [df.select(*row, F.struct(*versions).alias("_v"), F.lit(side).alias("_side")) for side, df in enumerate((before, after))]
    of = lambda side: F.col("_side") == side
    per_row = sides[0].unionByName(sides[1]).groupBy(*row).agg(
        F.count_if(of(0)).alias("_b"), F.count_if(of(1)).alias("_a"), F.max(F.when(of(0), F.col("_v"))).alias("_was"),
        F.max(F.when(of(1), F.col("_v"))).alias("_now"))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return per_row.agg(total(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("inserted"),
                       total(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("removed"),
                       total(F.when(F.col("_was") != F.col("_now"), F.least("_a", "_b"))).alias("updated"))


def load_facts(accepted: DataFrame, spec: FactSpec, histories: dict[str, DataFrame] | None = None,
               hist_specs: dict[str, HistorySpec] | None = None, output: list[str] | None = None,
               boundary: str = "half_open", ordinal_offsets: DataFrame | None = None,
               checked: frozenset[str] = frozenset(), large: frozenset[str] = frozenset(),
               version_rows: dict[str, DataFrame] | None = None) -> FactLoad:
    """Resolve and key ``accepted`` rows of a fact.

    ``output`` lists the fact table's columns in order; lookup keys, the
    timestamp used for the lookup and load stamps are dropped by omission.
    """
    base = (with_row_ids(accepted, spec.row_id, accepted.columns, ordinal_offsets) if spec.row_id
            else accepted)
    resolved = resolve(base, spec, histories or {}, hist_specs or {}, boundary, checked, large,
                       key_source=accepted, version_rows=version_rows)
    resolved = with_date_keys(resolved, spec.date_keys)
    ok = F.col(MISSING).isNull()
    loaded = resolved.where(ok)
    if output:
        loaded = loaded.select(*output)
    unresolved = resolved.where(~ok)
    return FactLoad(loaded=loaded, unresolved=unresolved, resolved=resolved)
