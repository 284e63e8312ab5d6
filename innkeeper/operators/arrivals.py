"""When rows landed, as against when they changed in the source.

A warehouse has two clocks: the source time of a change and the time its row
landed.  What a past run knew is decided by the second alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeeper.sources.extracts import increment


def known_at(rows: DataFrame, landed_at: str, run_at: dt.datetime) -> DataFrame:
    """The rows that had landed by ``run_at``.  Rows landing later never change
    the answer, so tables built from it are those of that time."""
    return increment(rows, landed_at, None, run_at)


def late_arrivals(rows: DataFrame, key: list[str] | None, changed_at: str, landed_at: str,
                  tolerance_hours: int = 1) -> DataFrame:
    """Per day: ``landed_rows``, ``late_rows`` and ``missed_rows``.

    A row is late when its source time lies more than ``tolerance_hours``
    before the hour it landed in.  It is missed when nothing with its ``key``
    and source time landed before, and a re-delivery otherwise.  Without a
    ``key``, all columns but the landing time are compared, NULLs being equal.
    Rows without a source time only count as landed.
    """
    same = [c for c in rows.columns if c != landed_at] if key is None else [*key, changed_at]
    day = F.col(landed_at).cast("date").alias("load_date")
    late = F.col(changed_at) < F.date_trunc("hour", landed_at).cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(tolerance_hours))
    landed = rows.groupBy(day).agg(F.count(F.lit(1)).alias("landed_rows"), F.count_if(late).alias("late_rows"), F.lit(0).cast("bigint").alias("missed_rows"))
    # Copies are counted before the first landing is sought, so a row delivered
    # very often travels once per task.
    counted = rows.where(F.col(changed_at).isNotNull()).groupBy(*same, landed_at).agg(F.count(F.lit(1)).alias("_n"))
    first = counted.groupBy(*same).agg(F.min(F.struct(landed_at, "_n")).alias("_first")).select(changed_at, "_first.*")
    missed = first.where(late).groupBy(day).agg(F.lit(0).cast("bigint").alias("landed_rows"), F.lit(0).cast("bigint").alias("late_rows"), F.sum("_n").alias("missed_rows"))
    return landed.unionByName(missed).groupBy("load_date").agg(*[F.sum(c).alias(c) for c in ("landed_rows", "late_rows", "missed_rows")])
