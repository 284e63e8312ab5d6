"""Summaries of facts that follow their fact by differences.

A summary holds the number of rows of a fact, and the sum of an amount, per
combination of keys.  Both can be added and subtracted, so rows that a fact
gained or lost since the last time change the summary without the others being
read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS, SUM = "n", "s"


@dataclass(frozen=True)
class Summary:
    """Rows of ``fact``, and their sum of ``amount`` if given, per ``keys``."""

    fact: str
    keys: tuple[str, ...]
    amount: str | None = None


def summarise(rows: DataFrame, keys: tuple[str, ...] | list[str], amount: str | None = None) -> DataFrame:
    """``keys``, the number of rows ``n`` and, given an ``amount``, its sum ``s``."""
    sums = [F.sum(amount).cast("decimal(28,2)").alias(SUM)] if amount else []
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS), *sums)


def add_up(summary: DataFrame, *keys: str) -> DataFrame:
    """A summary by fewer keys."""
    return summary.groupBy(*keys).agg(*[F.sum(c).cast(summary.schema[c].dataType).alias(c) for c in summary.columns if c in (ROWS, SUM)])


def advance(before: DataFrame | None, gained: DataFrame, lost: DataFrame, summary: Summary) -> DataFrame:
    """The summary after its fact ``gained`` and ``lost`` rows; groups without rows vanish."""
    plus, minus = (summarise(rows, summary.keys, summary.amount) for rows in (gained, lost))
    values = [c for c in plus.columns if c not in summary.keys]
    change = plus.unionByName(minus.select(*summary.keys, *[(-F.col(c)).alias(c) for c in values]))
    whole = change if before is None else before.unionByName(change)
    return add_up(whole, *summary.keys).where(F.col(ROWS) != 0).select(plus.columns)
