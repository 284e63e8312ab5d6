"""Row validation and referential checks that quarantine instead of failing.

Every row gets an array of the rules it breaks; accepted rows have none.  The
rules are evaluated in one projection, so validation is a single pass fused
into the scan.  Rejected rows keep all their values plus their reasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, NumericType

from innkeeper.operators.joins import checked_broadcast, distinct_keys
from innkeeper.session import written
from innkeeper.specs import ParentCheck, StageSpec

REASONS = "reasons"

# Rule names, in the order they are reported.
RULE_NULL = "null"
RULE_DATE = "date"
RULE_NEGATIVE = "negative"
RULE_ORPHAN = "orphan"

# Above this many missing parent keys the orphan marks are joined by shuffle
# rather than broadcast.
ORPHAN_BROADCAST_ROWS = 1_000_000


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _not_a_date(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return c.isNull()
    return c.isNull() | F.try_to_timestamp(c.cast("string")).isNull()


def _negative(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, NumericType):
        number = c
    else:
        number = F.col(name).cast("string").try_cast(DecimalType(38, 10))
    bad = number < 0
    if isinstance(dtype, (DoubleType, FloatType)):
        bad = bad | F.isnan(c)
    if not isinstance(dtype, NumericType):
        bad = bad | (c.isNotNull() & number.isNull())
    return F.coalesce(bad, F.lit(False))


def rule_checks(df: DataFrame, spec: StageSpec, orphan_flags: list[Column] | None = None) -> list[tuple[str, Column]]:
    """(rule, failing-condition) pairs for the spec's rules on ``df``."""
    checks: list[tuple[str, Column]] = []
    any_null = F.lit(False)
    for name in spec.columns:
        any_null = any_null | _is_missing(df, name)
    checks.append((RULE_NULL, any_null))
    if spec.date_columns:
        bad_date = F.lit(False)
        for name in spec.date_columns:
            bad_date = bad_date | _not_a_date(df, name)
        checks.append((RULE_DATE, bad_date))
    if spec.non_negative:
        neg = F.lit(False)
        for name in spec.non_negative:
            neg = neg | _negative(df, name)
        checks.append((RULE_NEGATIVE, neg))
    if spec.parents:
        orphan = F.lit(False)
        for flag in orphan_flags or []:
            orphan = orphan | flag
        checks.append((RULE_ORPHAN, orphan))
    return checks


def _orphan_marks(df: DataFrame, check: ParentCheck, parent: DataFrame, flag: str) -> DataFrame:
    """Mark rows whose ``check.column`` is present but absent from ``parent``.

    The child keys are de-duplicated first (map-side), anti-joined with the
    parent keys, and only the usually small set of missing keys is joined back
    to the rows; a hot child key therefore never meets a shuffle of its own.
    """
    child_keys = distinct_keys(df, check.column, "_k")
    parent_keys = distinct_keys(parent, check.parent_column, "_k")
    missing = written(child_keys.join(parent_keys, "_k", "left_anti").withColumn(flag, F.lit(True)), "missing-keys")
    missing = checked_broadcast(missing, ORPHAN_BROADCAST_ROWS)
    marked = df.join(missing, df[check.column] == missing["_k"], "left").drop("_k")
    return marked.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def with_reasons(df: DataFrame, spec: StageSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """``df`` plus an array column ``reasons`` naming every broken rule."""
    flags: list[str] = []
    for i, check in enumerate(spec.parents):
        flag = f"_orphan_{i}"
        df = _orphan_marks(df, check, (parents or {})[check.parent_table], flag)
        flags.append(flag)
    checks = rule_checks(df, spec, [F.col(f) for f in flags])
    reasons = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]),
                       lambda r: r.isNotNull())
    return df.withColumn(REASONS, reasons).drop(*flags)


@dataclass
class StageResult:
    """Accepted rows (input columns unchanged) and rejected rows with reasons."""

    accepted: DataFrame
    rejected: DataFrame
    checked: DataFrame


def validate(df: DataFrame, spec: StageSpec, parents: dict[str, DataFrame] | None = None) -> StageResult:
    """Split ``df`` into accepted and rejected rows by the spec's rules."""
    checked = with_reasons(df.select(*spec.columns), spec, parents)
    accepted = checked.where(F.size(REASONS) == 0).select(*spec.columns)
    rejected = checked.where(F.size(REASONS) > 0)
    return StageResult(accepted=accepted, rejected=rejected, checked=checked)


def reject_counts(checked: DataFrame, spec: StageSpec, table_name: str | None = None) -> DataFrame:
    """Rows failing each rule of the spec (zero counts included), one row per rule."""
    rules = [rule for rule, _ in rule_checks(checked, spec, [F.lit(False)] if spec.parents else None)]
    aggs = [F.count_if(F.array_contains(REASONS, rule)).alias(rule) for rule in rules]
    wide = checked.agg(*aggs)
    stack = ", ".join(f"'{rule}', `{rule}`" for rule in rules)
    return wide.select(F.lit(table_name or spec.table).alias("table_name"),
                       F.expr(f"stack({len(rules)}, {stack}) as (rule, rejected_rows)")) \
               .withColumn("rejected_rows", F.col("rejected_rows").cast("bigint"))


def orphan_report(child: DataFrame, table_name: str, column: str,
                  parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose key is present but missing from every parent row,
    counted per key value (repeats included)."""
    per_key = (child.where(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("orphan_rows")))
    parent_keys = distinct_keys(parent, parent_column, "key_value")
    return (per_key.join(parent_keys, "key_value", "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("key_column"),
                    F.col("key_value").cast("string"), F.col("orphan_rows").cast("bigint")))
